"""Queries that clean raw rows and write the validated tables and error log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from wardhouse.feeds import APPOINTMENTS, BILLING, DOCTORS, MEDICAL, PATIENTS, Feed
from wardhouse.jobs import cleaning
from wardhouse.jobs.ledger import BatchJob, process_pending_rows
from wardhouse.plans.cleaning import reconcile_row_counts
from wardhouse.queries.inputs import create_scratch_store, raw_feeds
from wardhouse.schema import Table
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import CORRECTED_APPOINTMENTS, CORRECTED_BILLING, ERROR_LOG


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all five feeds and reconcile raw counts with dropped, validated and superseded rows."""
    store = create_scratch_store(spark)
    raw = raw_feeds(spark, data_dir)
    process_pending_rows(store, raw, cleaning.clean)
    snapshot = store.snapshot()
    validated = {feed: snapshot.read(feed.validated_table) for feed in raw}
    return reconcile_row_counts(raw, validated, snapshot.read(ERROR_LOG))


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated patients with their latest name, age and city and first-loaded gender."""
    return _merge_and_read_feed(spark, data_dir, PATIENTS)


def clean_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated doctors, keeping the first record per id."""
    return _merge_and_read_feed(spark, data_dir, DOCTORS)


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated appointments (first record per id) with invalid dates repaired."""
    return _merge_and_read_feed(spark, data_dir, APPOINTMENTS)


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated bills (first record per id) with invalid dates and amounts repaired."""
    return _merge_and_read_feed(spark, data_dir, BILLING)


def clean_medical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated medical records. A patient id is required; a record id is optional."""
    return _merge_and_read_feed(spark, data_dir, MEDICAL)


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw patients, appointments and bills that fail validation, with values as JSON."""
    errors = _run_job_and_read_table(
        spark, data_dir, cleaning.log_errors, ERROR_LOG, PATIENTS, APPOINTMENTS, BILLING
    )
    return errors.withColumn("record_data", to_json("record_data"))


def patient_catch_up_merge(
    spark: SparkSession,
    data_dir: str,
    backlog_start: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Merge the backlog of patient rows as one batch and return the merge outcome for each id."""
    store = create_scratch_store(spark)
    raw = ExtractReader(spark, data_dir).raw(PATIENTS)
    in_backlog = col("load_ts") >= backlog_start
    with store.transaction() as transaction:
        cleaning.merge_feed(transaction, PATIENTS, raw.filter(~in_backlog))
    with store.transaction() as transaction:
        return cleaning.catch_up(transaction, PATIENTS, raw.filter(in_backlog))


def appointment_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert appointments so that later status changes and corrections are applied."""
    job = cleaning.apply_appointment_corrections
    return _run_job_and_read_table(
        spark, data_dir, job, CORRECTED_APPOINTMENTS, APPOINTMENTS
    )


def billing_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bills, preserving cents, and report how much corrections changed each amount."""
    return _run_job_and_read_table(
        spark, data_dir, cleaning.apply_billing_corrections, CORRECTED_BILLING, BILLING
    )


def _merge_and_read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _run_job_and_read_table(
        spark, data_dir, cleaning.merge_feeds, feed.validated_table, feed
    )


def _run_job_and_read_table(
    spark: SparkSession, data_dir: str, job: BatchJob, table: Table, *feeds: Feed
) -> DataFrame:
    store = create_scratch_store(spark)
    process_pending_rows(store, raw_feeds(spark, data_dir, *feeds), job)
    return store.read(table)
