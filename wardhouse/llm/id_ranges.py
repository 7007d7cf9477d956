"""Partition a corpus into contiguous `doc_id` ranges.

Spark's range partitioning would read all texts a second time to sample its bounds, and does not
expose them. Here the bounds are computed from the id column alone, before any text is shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr


def compute_range_bounds(docs: DataFrame, rows_per_range: int) -> list[int]:
    """Return the maximum id of each range, in ascending order.

    Ranges are non-empty and have roughly equal row counts. There is at least one per core.
    """
    ids = docs.select("doc_id").dropna()
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_ranges = math.ceil(ids.count() / rows_per_range / num_cores) * num_cores
    if not num_ranges:
        return []
    percentiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges + 1))
    quantiles = expr(
        f"percentile_approx(doc_id, array({percentiles}), {max(10_000, 10 * num_ranges)})"
    )
    approx_bounds = ids.select(quantiles).first()[0][:-1]
    upper_bounds = (
        ids.select(get_range_index(approx_bounds).alias("range"), "doc_id")
        .groupBy("range")
        .max("doc_id")
    )
    return sorted(bound for _, bound in upper_bounds.collect())


def get_range_index(upper_bounds: Sequence[int]) -> Column:
    """Return the index of the first bound >= `doc_id` in sorted `upper_bounds`, or 0 for null."""
    sorted_bounds = np.array(upper_bounds, np.int64)

    def search(ids: pa.Array) -> pa.Array:
        filled_ids = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min)
        return pa.array(
            np.searchsorted(sorted_bounds, filled_ids.to_numpy()), pa.int32()
        )

    return arrow_udf(search, "int")("doc_id")
