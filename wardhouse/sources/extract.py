"""Reader for Parquet warehouse extracts: one `<table>.parquet` per table in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import FEEDS, Feed
from wardhouse.schema import Table

_STAGED_FILES_COLUMNS = "path string, modified_at timestamp, content string"


class ExtractReader:
    """Reads the tables of an extract with their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(f"raw_{feed.name}", feed.raw_table.ddl)

    def raw_feeds(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Read the raw rows of the given feeds, defaulting to all five."""
        return {feed: self.raw(feed) for feed in feeds or FEEDS}

    def prior(self, dimension: Table) -> DataFrame:
        """Read a dimension's snapshot from before the extract's raw rows arrived."""
        return self._read(f"{dimension.name}_prior", dimension.ddl)

    def staged_files(self) -> DataFrame:
        """Read the archived landing folder: `path`, `modified_at` and `content` of each file."""
        return self._read("staged_files", _STAGED_FILES_COLUMNS)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._location}/{name}.parquet"
        )
