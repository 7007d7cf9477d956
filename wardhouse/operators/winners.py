"""Deterministic deduplication by key.

Rows are batched by the UTC minute of `load_ts`. The latest row in a batch is selected, with ties
broken by the smallest values in column order, nulls last, so the result never depends on row order.

Records are selected by aggregation rather than window ranking: each task reduces a key to one row
before the shuffle, the first and last records share one shuffle, and a query that needs only the
keys computes neither. The output stays partitioned and sorted by the keys, so joining on them
needs no further shuffle.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The sort key is the load time in microseconds, either reversed within its minute or negated. Each
# transform is its own inverse, so `load_ts` need not be sorted or shuffled separately.
_SORT_KEY_TEMPLATES = {
    "first": "{0} - 2 * pmod({0}, 60000000) + 59999999",
    "last": "-{0}",
}


def get_first_and_last_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest record from each key's first batch and from its last batch.

    The records are returned as `first` and `last` structs containing `columns` and `load_ts`.
    """
    tiebreakers = ", ".join(
        f"{column} IS NULL AS _{column}_last, {column}" for column in columns
    )

    def build_agg_expr(name: str, template: str) -> Column:
        sort_struct = f"struct({template.format('unix_micros(load_ts)')} AS _order, {tiebreakers})"
        return expr(f"min({sort_struct}) AS {name}")

    def build_output_expr(name: str, template: str) -> str:
        fields = ", ".join(f"{name}.{column} AS {column}" for column in columns)
        load_ts = f"timestamp_micros({template.format(f'{name}._order')})"
        return f"struct({fields}, {load_ts} AS load_ts) AS {name}"

    deduplicated = df.groupBy(*keys).agg(
        *starmap(build_agg_expr, _SORT_KEY_TEMPLATES.items())
    )
    return deduplicated.selectExpr(
        *keys, *starmap(build_output_expr, _SORT_KEY_TEMPLATES.items())
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `keys`, `columns` and `load_ts` from the latest record for each key."""
    latest_cols = [f"last.{column}" for column in (*columns, "load_ts")]
    return get_first_and_last_per_key(df, keys, columns).selectExpr(*keys, *latest_cols)
