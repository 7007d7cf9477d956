"""Approximate aggregates from fixed-size sketches, which shuffle only a few kilobytes per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from wardhouse.functions.clock import year_and_month
from wardhouse.operators.joins import union_all
from wardhouse.plans.operations import filter_charges, with_specialization

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_monthly_patient_sketches(
    appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Count appointments and build a HyperLogLog patient sketch per specialization and month."""
    # Hash the id first: sketches ignore the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("patient_id"), _HLL_LG_CONFIG_K)
    return (
        with_specialization(appointments.dropna(subset="patient_id"), doctors)
        .groupBy("specialization", *year_and_month("appointment_date"))
        .agg(count("*").alias("appointments"), sketch.alias("patients"))
    )


def estimate_distinct_patients(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, and per year (null `month`) by merging the sketches."""
    yearly_sketches = monthly_sketches.groupBy("specialization", "year").agg(
        F.sum("appointments").alias("appointments"),
        hll_union_agg("patients").alias("patients"),
    )
    return (
        union_all([monthly_sketches, yearly_sketches])
        .withColumn("approx_patients", hll_sketch_estimate("patients"))
        .drop("patients")
    )


def estimate_bill_percentiles(
    billing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count charges per month and estimate their percentiles, in columns named like `p90`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = [
        get("amounts", i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        filter_charges(billing)
        .groupBy(*year_and_month("billing_date"))
        .agg(
            count("*").alias("bills"),
            percentile_approx("amount", quantiles, _PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("year", "month", "bills", *estimates)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Find values that occur in at least `1 / inverse_support` of a column's non-null rows.

    A Misra-Gries summary yields at most `2 * inverse_support` candidates per column with no false
    negatives; nulls use only one counter regardless of their frequency. This bound allows the
    candidates to be broadcast to a second scan, which counts each candidate and groups all other
    values into a single bucket.
    """
    join_keys = ["column_name", "id_value"]
    frequent_items = df.freqItems(list(columns), support=0.5 / inverse_support).toDF(
        *columns
    )
    candidates = (
        frequent_items.unpivot([], list(columns), *join_keys)
        .withColumn("id_value", explode("id_value"))
        .withColumn("candidate", col("id_value"))
    )
    return (
        df.unpivot([], list(columns), *join_keys)
        .dropna()
        .join(broadcast(candidates), join_keys, "left")
        .groupBy("column_name", col("candidate").alias("id_value"))
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            isnotnull("id_value")
            & (col("approx_rows") * inverse_support >= col("total_rows"))
        )
    )
