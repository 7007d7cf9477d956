"""Feed quality reports: missing and invalid values, duplicates, corrections and late arrivals."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    trunc,
    variant_get,
    when,
)

from wardhouse.feeds import FEEDS, DateField, ErrorRule, Feed, TextField
from wardhouse.functions.clock import to_utc_date
from wardhouse.functions.measures import percentage
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.operators.winners import get_first_and_last_per_key
from wardhouse.plans.cleaning import RawRows, filter_keyed_rows, validate


def profile_columns(raw: RawRows) -> DataFrame:
    """Profile each raw business column: null, distinct and padded counts, max length and mode."""

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        value_counts = (
            df.select(posexplode(array(*feed.columns)).alias("place", "value"))
            .groupBy("place", "value")
            .agg(count("*").alias("n"))
        )
        # Ensure every column appears in the report, even when the feed is empty.
        placeholder_rows = df.sparkSession.range(
            len(feed.columns), numPartitions=1
        ).selectExpr("int(id) AS place", "0 AS n")
        agg_exprs = (
            "sum(n) AS row_count",
            "sum(if(value IS NULL, n, 0)) AS null_count",
            "count(value) AS distinct_count",
            "sum(if(value LIKE ' %' OR value LIKE '% ', n, 0)) AS padded_count",
            "max(length(value)) AS max_length",
            "min(struct(value IS NULL, -n, value)).value AS top_value",
            "max(if(value IS NULL, 0, n)) AS top_count",
        )
        return (
            union_all([value_counts, placeholder_rows])
            .groupBy("place")
            .agg(
                get(lit(feed.columns), "place").alias("column_name"),
                *map(expr, agg_exprs),
            )
            .drop("place")
        )

    return _union_feed_reports(raw, profile_feed)


def find_duplicate_keys(raw: RawRows) -> DataFrame:
    """Find duplicate keys, count their variants and flag conflicts with the same `load_ts`."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        df = df.dropna(subset=feed.key).withColumnRenamed(feed.key, "record_id")
        duplicate_keys = (
            df.groupBy("record_id")
            .agg(
                count("*").alias("row_count"),
                F.min("load_ts").alias("first_load_ts"),
                F.max("load_ts").alias("last_load_ts"),
            )
            .filter("row_count > 1")
        )
        variant = struct(*feed.attributes)
        has_conflict = count_distinct(variant, "load_ts") > count_distinct("load_ts")
        return (
            lookup_join(df, duplicate_keys, ["record_id"])
            .groupBy(*duplicate_keys.columns)
            .agg(
                count_distinct(variant).alias("variants"),
                has_conflict.alias("tied_conflict"),
            )
            .select(
                "record_id",
                "row_count",
                "variants",
                "tied_conflict",
                "first_load_ts",
                "last_load_ts",
            )
        )

    return _union_feed_reports(raw, build_report)


def find_ignored_corrections(raw: RawRows) -> DataFrame:
    """Find fields where a key's latest raw row differs from the row an insert-only merge keeps."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        comparisons = [
            struct(
                lit(col_name).alias("column_name"),
                col(f"first.{col_name}").alias("kept_value"),
                col(f"last.{col_name}").alias("newest_value"),
            )
            for col_name in feed.attributes
        ]
        return (
            get_first_and_last_per_key(
                filter_keyed_rows(feed, df), [feed.key], feed.attributes
            )
            .filter("first.load_ts < last.load_ts")
            .select(
                col(feed.key).alias("record_id"),
                inline(array(*comparisons)),
                col("last.load_ts").alias("newest_load_ts"),
            )
            .filter("kept_value IS DISTINCT FROM newest_value")
        )

    return _union_feed_reports(raw, build_report)


def count_defaulted_values(raw: RawRows) -> DataFrame:
    """Count validated rows that fall back to each field's default, and flag whether it's logged."""

    def build_report(feed: Feed, df: DataFrame) -> DataFrame:
        untyped_feed = replace(feed, fields=tuple(map(TextField, feed.columns)))
        checked_cols = {
            col_name for rule in feed.error_rules for col_name in rule.checked
        }
        field_stats = [
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("validated_rows"),
                count_if(field.parsed().isNull()).alias("defaulted_rows"),
                lit(field.name in checked_cols).alias("logged"),
            )
            for field in [*feed.typed_fields, *map(feed.field, feed.text_defaults)]
        ]
        totals = validate(untyped_feed, df).agg(array(*field_stats).alias("lines"))
        return totals.select(inline("lines"))

    defaulted_pct = percentage("defaulted_rows", "validated_rows")
    return _union_feed_reports(raw, build_report).withColumn(
        "defaulted_share", defaulted_pct
    )


def summarize_error_values(
    error_log: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count logged invalid raw values, most frequent first, with first and last seen times."""

    def extract_invalid_values(
        feed: Feed, rule: ErrorRule, json_key: str, col_name: str
    ) -> DataFrame:
        return (
            error_log.filter(col("table_name") == feed.table_name)
            .filter(col("error_type") == rule.error_type)
            .withColumn(col_name, variant_get("record_data", f"$.{json_key}", "string"))
            .filter(feed.field(col_name).parsed().isNull())
            .selectExpr(
                "table_name",
                f"'{col_name}' AS column_name",
                f"{col_name} AS value",
                "error_time",
            )
        )

    invalid_value_dfs = [
        extract_invalid_values(feed, rule, json_key, col_name)
        for feed in feeds
        for rule in feed.error_rules
        for json_key, col_name in rule.payload
        if col_name in rule.checked
    ]
    return (
        union_all(invalid_value_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(
            count("*").alias("row_count"),
            F.min("error_time").alias("first_seen"),
            F.max("error_time").alias("last_seen"),
        )
        .orderBy(desc("row_count"), "table_name", "column_name", "value")
    )


def summarize_late_arrivals(raw: RawRows) -> DataFrame:
    """Summarize the lag in days between event date and load date, per feed and event month.

    Each feed needs a date field. Percentiles are exact, computed from a histogram of one-day bins.
    """

    def count_by_event_and_load_date(feed: Feed, df: DataFrame) -> DataFrame:
        date_field = next(
            field for field in feed.fields if isinstance(field, DateField)
        )
        return (
            df.groupBy(date_field.name, to_utc_date("load_ts").alias("loaded"))
            .agg(count("*").alias("rows"))
            .select(date_field.parsed().alias("day"), "loaded", "rows")
            .dropna(subset="day")
        )

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, col("lag")))

    month_window = Window.partitionBy("feed", "event_month")
    histogram = (
        _union_feed_reports(raw, count_by_event_and_load_date)
        .groupBy(
            "feed",
            trunc("day", "month").alias("event_month"),
            datediff("loaded", "day").alias("lag"),
        )
        .agg(
            F.sum("rows").alias("rows"),
            expr("sum(if(loaded > last_day(day), rows, 0)) AS after_month"),
        )
        .withColumns(
            {
                "so_far": F.sum("rows").over(month_window.orderBy("lag")),
                "total": F.sum("rows").over(month_window),
            }
        )
    )
    return histogram.groupBy("feed", "event_month").agg(
        F.sum("rows").alias("row_count"),
        expr("sum(if(lag < 0, rows, 0)) AS early_rows"),
        F.sum("after_month").alias("after_month_rows"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def _union_feed_reports(
    raw: RawRows, report_fn: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(feed, df).select(lit(feed.name).alias("feed"), "*")
        for feed, df in raw.items()
    )
