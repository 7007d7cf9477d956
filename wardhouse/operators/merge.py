"""Merge operations as pure functions of an existing table and incoming rows.

The existing table is only ever filtered by the incoming keys. For a small batch, Spark broadcasts
those keys, so the table is scanned but not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wardhouse.operators.joins import lookup_join

INSERTED = "INSERTED"
UPDATED = "UPDATED"
KEPT = "KEPT"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

Update = Callable[[Column, Column], Column]

_BULK_THRESHOLD_RATIO = 0.1


def overwrite(_stored: Column, incoming: Column) -> Column:
    """Return the incoming value, even if it is null. This is the standard update rule."""
    return incoming


def is_bulk(incoming_count: int, existing_count: int) -> bool:
    """Check whether a batch is so large that filtering to affected rows costs more than using all."""
    return incoming_count >= _BULK_THRESHOLD_RATIO * existing_count


def find_new_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    source_batch: DataFrame | None = None,
) -> DataFrame:
    """Return the rows an insert-only merge would add. Rows with a null key are always new.

    Non-null keys must be unique in `incoming`, which is not shuffled if already partitioned by
    `key`. If the `source_batch` it came from is small, pass it to prefilter `existing` by its keys.
    """
    existing_keys = existing.select(key)
    if source_batch is not None:
        existing_keys = existing_keys.join(
            source_batch.select(key).distinct(), key, "left_semi"
        )
    unmatched = incoming.filter(isnotnull(key)).join(existing_keys, key, "left_anti")
    return incoming.filter(isnull(key)).unionByName(unmatched)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    update_rules: Mapping[str, Update],
) -> DataFrame:
    """Upsert `incoming` into `existing` and return the full table with each row's `action`.

    For matched rows, each column in `update_rules` is computed by applying its rule to the
    existing and incoming values. All other columns keep their existing values.
    """
    value_cols = [column for column in existing.columns if column != key]
    is_new = isnull("_old")

    def merge_column(column: str) -> Column:
        before = col(f"_old.{column}")
        after = col(column)
        on_match = (
            update_rules[column](before, after) if column in update_rules else before
        )
        return when(is_new, after).otherwise(on_match).alias(column)

    unchanged, matched = [
        existing.join(incoming.select(key), key, how) for how in ("anti", "semi")
    ]
    upserts = incoming.join(
        matched.select(key, struct(*value_cols).alias("_old")), key, "left"
    )
    action = when(is_new, INSERTED).otherwise(UPDATED)
    return unchanged.withColumn("action", lit(KEPT)).unionByName(
        upserts.select(key, *map(merge_column, value_cols), action.alias("action"))
    )


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from `old` to `new` with their `change_type`. Comparison is null-safe.

    Inserts and updates contain the new values; deletes contain the old values.
    """
    value_cols = [column for column in old.columns if column not in keys]
    before, after = col("_old"), col("_new")

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*keys).alias("_key"), struct(*value_cols).alias(alias))

    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        pack_structs(old, "_old")
        .join(pack_structs(new, "_new"), "_key", "full_outer")
        .filter(~before.eqNullSafe(after))
        .select(
            "_key",
            coalesce(after, before).alias("_row"),
            change_type.alias("change_type"),
        )
        .select("_key.*", "_row.*", "change_type")
    )


def find_changed_groups(old: DataFrame, new: DataFrame, group_col: str) -> DataFrame:
    """Return the `group_col` values whose rows differ between `old` and `new`.

    Only a row count and a sum of 64-bit row hashes per group are shuffled, so a changed group is
    missed with a probability of about 2^-64. Duplicate rows are counted separately.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = [expr for name in old.columns for expr in (isnull(name), col(name))]
    row_hash = xxhash64(*hash_inputs).cast("decimal(20,0)")

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            group_col, lit(sign).alias("_sign"), (row_hash * sign).alias("_digest")
        )

    return (
        select_signed_hashes(old, -1)
        .union(select_signed_hashes(new, 1))
        .groupBy(group_col)
        .agg(F.expr("sum(_sign) != 0 OR sum(_digest) != 0 AS _differs"))
        .filter("_differs")
        .select(group_col)
    )


def apply_changes(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes produced by `diff` to `existing`."""
    unchanged = lookup_join(
        existing, changes.select(*keys), keys, "left_anti", match_nulls=True
    )
    return unchanged.unionByName(
        changes.filter(col("change_type") != DELETE).drop("change_type")
    )
