"""Load monitoring queries: ingestion status, pending data and per-batch consumption."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs import ledger
from wardhouse.plans import monitoring
from wardhouse.queries.inputs import create_scratch_store, raw_feeds
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import CONSUMED_FILES


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load progress and the number of pending landing files for each feed."""
    reader = ExtractReader(spark, data_dir)
    return monitoring.compute_ingest_status(reader.raw_feeds(), reader.staged_files())


def pending_feed_rows(
    spark: SparkSession,
    data_dir: str,
    last_run_at: datetime = datetime(2026, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Preview the raw rows the next cleaning run would process, without marking them consumed."""
    store = create_scratch_store(spark)
    raw = raw_feeds(spark, data_dir)
    store.replace(CONSUMED_FILES, monitoring.get_files_started_before(raw, last_run_at))
    return monitoring.list_feed_rows(ledger.get_pending_rows(store.snapshot(), raw))
