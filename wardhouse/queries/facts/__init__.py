"""Queries for the healthcare fact table, its variants and its changes."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.jobs import star
from wardhouse.plans import facts
from wardhouse.plans.cleaning import validate_keeping_duplicates
from wardhouse.queries.inputs import (
    RUN_AT,
    load_validated_tables,
    create_scratch_store,
    raw_feeds,
)
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import FACT_BY_BUSINESS_KEYS, FACT_CHANGES


def load_curated_star(
    spark: SparkSession, data_dir: str, as_of: date = RUN_AT.date()
) -> DataFrame:
    """Update the dimensions, rebuild the fact table on their keys and return it denormalized."""
    store = create_scratch_store(spark)
    validated = load_validated_tables(spark, data_dir)
    prior_dims = star.Dimensions(
        *map(ExtractReader(spark, data_dir).prior, star.DIMENSION_TABLES)
    )
    with store.transaction() as transaction:
        star.load_star(transaction, prior_dims, validated, as_of)
    keys = ("fact_sk", "patient_sk", "doctor_sk", "date_sk", "diagnosis_sk")
    attributes = (
        "patient_id",
        "city",
        "doctor_id",
        "specialization",
        "disease_name",
        "chronic_flag",
    )
    return star.read_denormalized_fact(store.snapshot()).select(
        *keys, *attributes, *facts.MEASURES
    )


def fact_healthcare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointments, no-shows and same-day billing by patient, doctor, day and disease."""
    fact = facts.fact_by_business_keys(load_validated_tables(spark, data_dir))
    return create_scratch_store(spark).replace(FACT_BY_BUSINESS_KEYS, fact)


def fact_without_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table at patient, doctor and day grain to avoid fan-out by disease."""
    return facts.build_fact_without_diagnosis(load_validated_tables(spark, data_dir))


def fact_keeping_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table without deduplication, for comparison with a legacy system."""
    return facts.build_fact_with_duplicate_counts(
        validate_keeping_duplicates(raw_feeds(spark, data_dir))
    )


def fact_allocated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each patient-day's billing across its fact rows to avoid double counting."""
    return facts.allocate_revenue(load_validated_tables(spark, data_dir))
