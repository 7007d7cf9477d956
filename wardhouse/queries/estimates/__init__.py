"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import APPOINTMENTS, BILLING, DOCTORS
from wardhouse.plans import estimates
from wardhouse.queries.inputs import create_scratch_store, validated
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import PATIENT_SKETCHES


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and yearly distinct patients per specialization from stored sketches."""
    sketches = estimates.build_monthly_patient_sketches(
        validated(spark, data_dir, APPOINTMENTS), validated(spark, data_dir, DOCTORS)
    )
    return estimates.estimate_distinct_patients(
        create_scratch_store(spark).replace(PATIENT_SKETCHES, sketches)
    )


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly bill amount percentiles, for tuning the high-billing threshold."""
    return estimates.estimate_bill_percentiles(validated(spark, data_dir, BILLING))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter doctor and patient ids in appointments, such as front-desk accounts."""
    raw = ExtractReader(spark, data_dir).raw(APPOINTMENTS)
    return estimates.find_heavy_hitters(raw, ["doctor_id", "patient_id"])
