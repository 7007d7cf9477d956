"""Shared input readers and scratch storage for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import Feed
from wardhouse.plans.cleaning import RawRows, ValidatedTables, validate, validate_feeds
from wardhouse.sources.extract import ExtractReader
from wardhouse.sources.landing import LandingFolder
from wardhouse.sources.raw import RawTables
from wardhouse.sources.scratch import create_scratch_folder
from wardhouse.sources.store import TableStore

# Default run timestamp for time-dependent queries.
RUN_AT = datetime(2026, 10, 16, tzinfo=UTC)


def raw_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> RawRows:
    """Read the extract's raw rows for the given feeds, or for all five by default."""
    return ExtractReader(spark, data_dir).raw_feeds(*feeds)


def validated(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read and validate one feed from the extract without storing the result."""
    return validate(feed, ExtractReader(spark, data_dir).raw(feed))


def load_validated_tables(spark: SparkSession, data_dir: str) -> ValidatedTables:
    """Return validated rows for every feed. Evaluation is lazy, so unused feeds are never read."""
    return validate_feeds(raw_feeds(spark, data_dir))


def unpack_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Unpack the extract's archived landing folder to the file system."""
    return LandingFolder.restore(ExtractReader(spark, data_dir).staged_files())


def create_scratch_store(spark: SparkSession, num_buckets: int = 1) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, "store"), num_buckets)


def create_scratch_raw_tables(spark: SparkSession) -> RawTables:
    return RawTables(spark, create_scratch_folder(spark, "raw"))
