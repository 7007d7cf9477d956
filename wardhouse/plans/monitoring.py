"""Ingestion monitoring: load status, pending data and batch history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardhouse.functions.clock import truncate_to_minute
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.plans.cleaning import RawRows, violates_any_rule
from wardhouse.plans.ingestion import feed_of

_DELIVERY_KEY = ("source_file", "load_ts")


def deliveries(raw_tables: RawRows) -> DataFrame:
    """Count rows per delivery, the unit of ingestion identified by feed, file and load time."""
    load_metadata = union_all(
        df.select(lit(feed.name).alias("feed"), *_DELIVERY_KEY)
        for feed, df in raw_tables.items()
    )
    return load_metadata.groupBy("feed", *_DELIVERY_KEY).agg(
        count("*").alias("row_count")
    )


def get_files_started_before(raw_tables: RawRows, cutoff: datetime) -> DataFrame:
    """Return all deliveries of files that started loading before `cutoff`.

    This reconstructs the consumed-file log that runs up to that time would have written.
    """
    all_deliveries = deliveries(raw_tables)
    files = (
        all_deliveries.filter(col("load_ts") < cutoff)
        .select("feed", "source_file")
        .distinct()
    )
    return lookup_join(all_deliveries, files, files.columns, "left_semi")


def filter_unconsumed_rows(
    raw_df: DataFrame, consumed_deliveries: DataFrame
) -> DataFrame:
    """Return raw rows whose delivery has not been consumed. `raw_df` must have a `feed` column."""
    return lookup_join(
        raw_df, consumed_deliveries, ["feed", *_DELIVERY_KEY], "left_anti"
    )


def list_feed_rows(raw_tables: RawRows) -> DataFrame:
    """Union the feeds into one DataFrame of feed name, record id, source file and load time."""
    return union_all(
        df.select(
            lit(feed.name).alias("feed"),
            col(feed.key).alias("record_id"),
            *_DELIVERY_KEY
        )
        for feed, df in raw_tables.items()
    )


def compute_ingest_status(raw_tables: RawRows, landed_files: DataFrame) -> DataFrame:
    """Summarize the loaded rows, loaded files and landed files pending ingestion per feed."""
    loaded_df = (
        deliveries(raw_tables)
        .groupBy("feed", col("source_file").alias("path"))
        .agg(F.sum("row_count").alias("row_count"), F.max("load_ts").alias("load_ts"))
    )
    landed_df = landed_files.select(
        feed_of("path", list(raw_tables)).alias("feed"), "path", "modified_at"
    )
    pending_since = when(isnull("row_count"), col("modified_at"))
    all_feeds = landed_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([feed.name for feed in raw_tables])).alias("feed")
    )
    files = loaded_df.join(
        landed_df.dropna(subset="feed"), ["feed", "path"], "full_outer"
    )
    return (
        union_all([files, all_feeds])
        .groupBy("feed")
        .agg(
            zeroifnull(F.sum("row_count")).alias("loaded_rows"),
            count("row_count").alias("loaded_files"),
            F.max("load_ts").alias("last_load_ts"),
            count("modified_at").alias("landed_files"),
            count(pending_since).alias("pending_files"),
            F.min(pending_since).alias("oldest_pending_at"),
        )
    )


def batch_history(raw_tables: RawRows) -> DataFrame:
    """Count the rows, files, first-seen keys and error rows per batch and feed."""
    counts = []
    for feed, df in raw_tables.items():
        batched_df = df.withColumns(
            {"feed": lit(feed.name), "batch_start": truncate_to_minute("load_ts")}
        )
        file_counts = batched_df.groupBy("feed", "batch_start", "source_file").agg(
            count("*").alias("row_count"),
            count_if(violates_any_rule(feed)).alias("error_rows"),
        )
        first_batch_per_key = (
            batched_df.dropna(subset=feed.key)
            .groupBy("feed", feed.key)
            .agg(F.min("batch_start").alias("batch_start"))
        )
        counts += [file_counts.drop("source_file"), first_batch_per_key.drop(feed.key)]
    return (
        union_all(counts)
        .groupBy("batch_start", "feed")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("row_count").alias("file_count"),
            count_if(isnull("row_count")).alias("new_keys"),
            F.sum("error_rows").alias("error_rows"),
        )
    )
