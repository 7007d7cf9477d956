"""Data quality reports on the feeds, merges and star schema."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import APPOINTMENTS, BILLING, FEEDS
from wardhouse.jobs.cleaning import log_errors
from wardhouse.plans import quality, reconciliation
from wardhouse.queries.inputs import (
    load_validated_tables,
    create_scratch_store,
    raw_feeds,
)
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import DIM_DOCTOR, DIM_PATIENT, ERROR_LOG


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw business column to detect missing, padded and overlong values."""
    return quality.profile_columns(raw_feeds(spark, data_dir))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting records."""
    return quality.find_duplicate_keys(raw_feeds(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level corrections that the insert-only merges ignore."""
    insert_only_feeds = [feed for feed in FEEDS if not feed.updated]
    return quality.find_ignored_corrections(
        raw_feeds(spark, data_dir, *insert_only_feeds)
    )


def defaulted_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted values in validated rows, including those not recorded in the error log."""
    return quality.count_defaulted_values(raw_feeds(spark, data_dir))


def error_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each invalid value in the stored error log, for follow-up with data providers."""
    store = create_scratch_store(spark)
    with store.transaction() as transaction:
        log_errors(transaction, raw_feeds(spark, data_dir))
    return quality.summarize_error_values(store.read(ERROR_LOG))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag for appointments and bills, to judge when monthly figures are final."""
    return quality.summarize_late_arrivals(
        raw_feeds(spark, data_dir, APPOINTMENTS, BILLING)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient and doctor ids in validated rows that are missing from their master feed."""
    return reconciliation.find_orphan_references(load_validated_tables(spark, data_dir))


def appointments_missing_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validated appointments excluded from the fact table, with the reason for each."""
    return reconciliation.find_appointments_missing_from_fact(
        load_validated_tables(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly billing with reported revenue, showing omitted and overcounted amounts."""
    return reconciliation.reconcile_revenue(load_validated_tables(spark, data_dir))


def dimension_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report business keys whose SCD history has gaps, overlaps, or not exactly one current row."""
    reader = ExtractReader(spark, data_dir)
    return reconciliation.find_scd_violations(
        reader.prior(DIM_PATIENT), reader.prior(DIM_DOCTOR)
    )
