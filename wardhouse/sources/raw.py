"""Append-only raw tables, readable as a batch or as a stream.

Each load is written to a staging folder and then renamed to `<feed>/<number>/`, so its rows
(Parquet) and its list of source files (JSON) are published atomically.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import Feed
from wardhouse.schema import Table
from wardhouse.sources.folder import (
    NEVER_IGNORE_OLD_FILES,
    Folder,
    generate_staging_name,
)
from wardhouse.sources.parquet import create_table_writer

_LOADED_FILES = Table("raw", "loaded_files", {"path": "string", "reason": "string"})


class RawTables:
    """Manages one raw table per feed under a dedicated folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def create(self, feed: Feed) -> None:
        """Create an empty table for the feed, or validate the schema of the existing one."""
        schema_file = f"columns/{feed.name}.txt"
        ddl = feed.raw_table.ddl
        if not self.folder.exists(schema_file):
            self.folder.create_text(schema_file, ddl)
        elif (stored_ddl := self.folder.read_text(schema_file)) != ddl:
            raise ValueError(
                f"{feed.raw_table.path} is stored as ({stored_ddl}), not ({ddl})"
            )

    def read(self, feed: Feed) -> DataFrame:
        return self._read(feed.raw_table, feed.name, "parquet")

    def newest_load(self, feed: Feed) -> int:
        """Return the feed's latest load number (starting at 1), or 0 if it has no loads."""
        return int(self.folder.last_match(f"{feed.name}/*") or 0)

    def read_loads(self, feed: Feed, load_numbers: range) -> DataFrame:
        """Read the given loads without opening any other files."""
        if not load_numbers:
            return feed.raw_table.empty(self.spark)
        return (
            self.spark.read.schema(feed.raw_table.ddl)
            .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
            .parquet(
                *[
                    self.folder / _format_load_name(feed, number)
                    for number in load_numbers
                ]
            )
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream all of the feed's existing rows, then each new load as it is appended."""
        return (
            self.spark.readStream.schema(feed.raw_table.ddl)
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="*.parquet",
                **NEVER_IGNORE_OLD_FILES,
            )
            .parquet(self.folder.awaiting(feed.name))
        )

    def loaded_files(self, feed: Feed) -> DataFrame:
        """Return the `path` of every processed file, with a `reason` if it was unreadable."""
        return self._read(_LOADED_FILES, feed.name, "json")

    def append(
        self, feed: Feed, df: DataFrame, files_df: DataFrame | None = None
    ) -> None:
        """Append `df` as a new load, recording the source files listed in `files_df`."""
        staging_name = generate_staging_name()
        create_table_writer(feed.raw_table.conform(df)).parquet(
            self.folder / f"{staging_name}/rows"
        )
        if files_df is not None:
            _LOADED_FILES.conform(files_df).write.json(
                self.folder / f"{staging_name}/files"
            )
        self.folder.publish(
            staging_name, _format_load_name(feed, self.newest_load(feed) + 1)
        )

    def _read(self, table: Table, name: str, file_format: str) -> DataFrame:
        if not self.folder.exists(name):
            return table.empty(self.spark)
        return (
            self.spark.read.schema(table.ddl)
            .options(recursiveFileLookup=True, pathGlobFilter=f"*.{file_format}")
            .load(self.folder / name, file_format)
        )


def _format_load_name(feed: Feed, load_number: int) -> str:
    return f"{feed.name}/{load_number:012d}"
