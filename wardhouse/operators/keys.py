"""Surrogate key generation without a global sort or a central counter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

_NUM_KEY_BUCKETS = 1 << 16


def with_incremental_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, key: str, bucket_by: str | None = None
) -> DataFrame:
    """Add a `key` column to `new_rows` with unique values above the maximum key in `existing`.

    Rows are hashed into buckets and numbered within each bucket; bucket k assigns the offsets
    equal to k modulo the bucket count. Buckets fill evenly, so keys stay nearly dense over any
    number of loads. Assignment is deterministic, so a retried task produces the same keys. Rows
    with the same `bucket_by` value share a bucket, so their keys increase in column sort order.
    """
    columns = ", ".join(new_rows.columns)
    max_key = existing.selectExpr(f"coalesce(max({key}), 0)").scalar()
    row_index = f"bigint(row_number() OVER (PARTITION BY _lane ORDER BY {columns}) - 1)"
    return (
        new_rows.selectExpr(
            "*", f"pmod(xxhash64({bucket_by or columns}), {_NUM_KEY_BUCKETS}) AS _lane"
        )
        .selectExpr(
            f"{row_index} * {_NUM_KEY_BUCKETS} + _lane + 1 AS {key}", *new_rows.columns
        )
        .withColumn(key, max_key + col(key))
    )


def with_surrogate_keys(df: DataFrame, key: str) -> DataFrame:
    """Add unique positive surrogate keys for a full refresh, without a shuffle.

    The keys depend on row order, so either sort the input first or write the result immediately.
    """
    return df.select((monotonically_increasing_id() + 1).alias(key), "*")
