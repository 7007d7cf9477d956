"""Type 2 slowly changing dimensions (SCD2).

A version is valid from `start_date` (inclusive) to `end_date` (exclusive, null while open).
Incoming versions are numbered per business key by `version_no`. They are built from either a
snapshot or a series of observations, and the same merge handles both.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardhouse.functions.clock import to_utc_date
from wardhouse.operators.joins import union_all
from wardhouse.operators.keys import with_incremental_surrogate_keys


@dataclass(frozen=True)
class Scd2Config:
    """A dimension's surrogate key, business key, and the columns whose changes create a version."""

    surrogate_key: str
    business_key: str
    tracked: tuple[str, ...]

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by business key and ordered by `load_ts`."""
        return Window.partitionBy(self.business_key).orderBy("load_ts")


def build_versions_from_snapshot(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Build one open version per row, starting on `as_of`. Business keys must be unique."""
    return snapshot.withColumns(
        {
            "version_no": lit(1),
            "start_date": lit(as_of),
            "end_date": lit(None).cast("date"),
            "is_current": lit(True),
        }
    )


def build_versions_from_observations(
    observations: DataFrame, config: Scd2Config
) -> DataFrame:
    """Build a version for each business key's first observation and each tracked-column change.

    Observations are ordered by `load_ts`. Deduplicate them to one per key and batch first, so
    that a key's window is bounded by the number of batches however many duplicates it has.
    """
    window = config.timeline()
    tracked_values = struct(*config.tracked)
    return (
        observations.withColumn(
            "_changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("_changed")
        .withColumn("start_date", to_utc_date("load_ts"))
        .withColumns(
            {
                "version_no": row_number().over(window),
                "end_date": lead("start_date").over(window),
            }
        )
        .withColumn("is_current", col("end_date").isNull())
        .drop("_changed")
    )


def merge_versions(
    existing: DataFrame, versions: DataFrame, config: Scd2Config
) -> DataFrame:
    """Merge incoming versions into the dimension, preserving existing surrogate keys.

    A current row that differs from its key's first incoming version is closed on that version's
    start date. A current row that matches is reused for that version and takes its end date.
    Existing rows are evaluated independently, so keys with two current rows or none are handled
    too. Closed rows and keys without incoming versions pass through unchanged, and closed rows
    are not shuffled. Later versions of a business key get higher surrogate keys.
    """
    key = config.business_key
    tracked_cols = config.tracked
    first_versions = versions.filter("version_no = 1").select(
        key,
        struct(*tracked_cols).alias("_incoming"),
        col("start_date").alias("_starts"),
        col("end_date").alias("_ends"),
    )
    is_unchanged = struct(*tracked_cols).eqNullSafe(col("_incoming"))
    new_end_date = when(is_unchanged, col("_ends")).otherwise(col("_starts"))
    current = existing.filter("is_current")
    updated_current = current.join(first_versions, key, "left").withColumns(
        {
            "end_date": coalesce(new_end_date, "end_date"),
            "is_current": new_end_date.isNull(),
        }
    )

    reused_versions = (
        updated_current.filter(is_unchanged)
        .selectExpr(key, "1 AS version_no")
        .distinct()
    )
    new_versions = versions.join(
        reused_versions, [key, "version_no"], "left_anti"
    ).select(
        "version_no",
        *[column for column in existing.columns if column != config.surrogate_key]
    )
    return union_all(
        [
            existing.filter("NOT is_current"),
            updated_current.select(*existing.columns),
            with_incremental_surrogate_keys(
                new_versions, existing, config.surrogate_key, key
            ).drop("version_no"),
        ]
    )


def insert_missing_lookup_rows(
    existing: DataFrame, incoming: DataFrame, surrogate_key: str, key: str
) -> DataFrame:
    """Append the `incoming` rows whose `key` is missing from an unversioned dimension."""
    new_rows = incoming.join(existing.select(key).distinct(), key, "left_anti")
    return existing.unionByName(
        with_incremental_surrogate_keys(new_rows, existing, surrogate_key)
    )


def audit_versions(dimension: DataFrame, key: str) -> DataFrame:
    """Count `versions`, `current_rows`, and overlaps and gaps between consecutive versions per key.

    Versions are ordered by start date, then end date with nulls last. Within a start date, every
    version but the last has a successor with the same start, so an aggregate can count its
    overlaps and gaps. Only the last needs the window, which therefore has one row per start date.
    """
    start = col("start_date")
    end = col("end_date")
    last_end = col("last_end")
    next_start = col("next_start")
    by_start = dimension.groupBy(key, "start_date").agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_rows"),
        count_if(end.isNull() | (end > start)).alias("past_start"),
        count_if(end < start).alias("before_start"),
        when(count_if(end.isNull()) == 0, F.max(end)).alias("last_end"),
    )

    def flag_overlap(boundary: Column) -> Column:
        return (boundary.isNotNull() & coalesce(last_end > boundary, lit(True))).cast(
            "int"
        )

    def flag_gap(boundary: Column) -> Column:
        return coalesce(last_end < boundary, lit(False)).cast("int")

    overlaps = col("past_start") - flag_overlap(start) + flag_overlap(next_start)
    gaps = col("before_start") - flag_gap(start) + flag_gap(next_start)
    window = Window.partitionBy(key).orderBy(start)
    return (
        by_start.withColumn("next_start", lead(start).over(window))
        .groupBy(key)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("current_rows").alias("current_rows"),
            F.sum(overlaps).alias("overlap_count"),
            F.sum(gaps).alias("gap_count"),
        )
    )
