"""Helpers for building small DataFrames and comparing results against reference SQL."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.extracts import COLUMNS
from wardhouse.feeds import FEEDS, Feed
from wardhouse.operators.hot_keys import BROADCAST_LIMIT_SETTING
from wardhouse.plans.cleaning import ValidatedTables, validate_feeds
from wardhouse.queries.definitions import definition

START = datetime(2025, 3, 1, 23, 0, tzinfo=UTC)

# DuckDB to Spark type names, where they differ. DuckDB widens integer sums to HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def at(days: int = 0, minutes: int = 0, seconds: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def frame(spark: SparkSession, ddl: str, records) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema)
    )


def raw(spark: SparkSession, feed: Feed, *records: tuple) -> DataFrame:
    """Build a raw DataFrame from tuples of field values with an optional trailing load time."""
    timestamped = [
        row if len(row) > len(feed.fields) else (*row, START) for row in records
    ]
    return frame(
        spark,
        feed.raw_table.ddl,
        [(*row, f"{row[-1]:%j%H%M%S}.csv") for row in timestamped],
    )


def validated(spark: SparkSession, **records_by_feed: list[tuple]) -> ValidatedTables:
    """Build the validated tables from raw records keyed by feed name."""
    return validate_feeds(
        {feed: raw(spark, feed, *records_by_feed.get(feed.name, [])) for feed in FEEDS}
    )


def to_multiset(records) -> Counter:
    """Convert rows to a multiset of tuples, normalizing timestamps to UTC."""
    return Counter(
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in records
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    return to_multiset((df.select(*columns) if columns else df).collect())


def run_reference_sql(
    query_name: str, extract_dir: str, raw_filter: str = "true"
) -> duckdb.DuckDBPyRelation:
    """Run the named reference query against an extract in DuckDB.

    `raw_filter` is a SQL predicate on each raw table. It can query the unfiltered table as `whole`.
    """
    connection = duckdb.connect(config={"threads": 2})
    for table in COLUMNS:
        cte = f"WITH whole AS (FROM '{extract_dir}/{table}.parquet')"
        condition = raw_filter if table.startswith("raw_") else "true"
        connection.execute(f"CREATE VIEW {table} AS {cte} FROM whole WHERE {condition}")
    return connection.sql(definition(query_name))


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, extract_dir: str
) -> None:
    expected = run_reference_sql(query_name, extract_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    actual_rows = rows(df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        not actual_rows - expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing: {list(expected_rows - actual_rows)[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive (AQE) plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def disable_broadcast_joins(spark: SparkSession):
    """Return a context manager that disables broadcasts to force large-table join strategies."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return configured(spark, thresholds)


def write_landing_file(
    landing_dir: Path, path: str, *lines: str, modified_at: datetime = START
) -> None:
    """Write a CSV file with a header and the given lines to a landing directory."""
    file = landing_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_file = landing_dir.with_name(f"{landing_dir.name}.draft")
    temp_file.write_text(
        "".join(f"{line}\n" for line in ("header", *lines)), encoding="utf-8"
    )
    os.utime(temp_file, (modified_at.timestamp(),) * 2)
    temp_file.rename(file)
