"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, last, struct


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join in a form that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle
    and no downstream step relies on the join's partitioning. A plain join to an aggregate, or one
    followed by a groupBy on the same key, breaks these conditions and sends all rows of a hot key
    to one task. Also joining on a hash of the keys satisfies both, and gives the join a numeric
    leading sort key. Key filters are still pushed down to both sides, and Spark still broadcasts
    `lookup_df` if it is small at runtime. The hash appears only in the join condition, because a
    hash column would add incompressible bytes to every shuffled row.
    """
    left_schema = df.schema
    right_keys = [f"_right_key_{key}" for key in keys]
    right = lookup_df.selectExpr(
        *[f"{key} AS {right_key}" for key, right_key in zip(keys, right_keys)],
        f"* EXCEPT ({', '.join(keys)})",
    )
    # Cast to the left key types, since equal values of different types can hash differently.
    cast_keys = [
        f"try_cast(_right_key_{key} AS {left_schema[key].dataType.simpleString()})"
        for key in keys
    ]
    # Vary the seed so that a later join on the same keys gets its own shuffle for AQE to split.
    seed = crc32(repr((how, left_schema.names, lookup_df.columns)).encode())
    eq_operator = "<=>" if match_nulls else "="
    conditions = [
        f"hash('{seed}', {', '.join(keys)}) = hash('{seed}', {', '.join(cast_keys)})",
        *[
            f"{key} {eq_operator} {right_key}"
            for key, right_key in zip(keys, right_keys)
        ],
    ]
    return df.join(right, expr(" AND ".join(conditions)), how).drop(*right_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_by: Sequence[str],
    num_salts: int = 64,
) -> DataFrame:
    """Inner-join on `key`, salting `hot_keys` into `num_salts` buckets by a hash of `salt_by`.

    AQE detects skew by input size, so it misses a key whose few megabytes of input fan out into
    billions of joined rows. Only the `lookup_df` rows for hot keys are replicated.
    """
    salt_counts = hot_keys.selectExpr(key, f"{num_salts} AS _salts")
    salted = lookup_join(df, salt_counts, [key], "left").selectExpr(
        *df.columns, f"pmod(hash({', '.join(salt_by)}), coalesce(_salts, 1)) AS _salt"
    )
    replicated = lookup_df.join(salt_counts, key, "left").selectExpr(
        *lookup_df.columns, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return lookup_join(salted, replicated, [key, "_salt"]).drop("_salt")


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, date_col: str, forward: bool = False
) -> DataFrame:
    """Join each row to the latest `history` entry for its key on or before the row's date.

    With `forward`, use the earliest entry on or after that date. Unmatched rows get nulls.
    `history` must have at most one entry per key and date.

    The per-key window only processes distinct dates, so its size is bounded by the date range
    regardless of a key's row count, and no range join is needed.
    """
    value_cols = [column for column in history.columns if column not in (key, date_col)]
    entries = history.select(key, date_col, struct(*value_cols).alias("_entry"))
    lookup_dates = df.select(key, date_col).dropna().distinct()
    is_lookup_row = col("_entry").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(desc(date_col) if forward else asc(date_col), is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        union_all([entries.dropna(subset=[key, date_col]), lookup_dates])
        .withColumn("_answer", last("_entry", ignorenulls=True).over(running_window))
        .filter(is_lookup_row & col("_answer").isNotNull())
        .select(key, date_col, "_answer.*")
    )
    return lookup_join(df, matches, [key, date_col], "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
