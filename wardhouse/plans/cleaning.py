"""Validate and deduplicate raw rows, and build error log records."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    parse_json,
    struct,
    to_json,
    zeroifnull,
)

from wardhouse.feeds import ErrorRule, Feed
from wardhouse.functions.clock import truncate_to_minute
from wardhouse.operators.joins import union_all
from wardhouse.operators.merge import Update, overwrite
from wardhouse.operators.winners import get_latest_per_key, get_first_and_last_per_key

RawRows = Mapping[Feed, DataFrame]


class ValidatedTables(NamedTuple):
    """The five validated tables, named after their feeds."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    billing: DataFrame
    medical: DataFrame


def filter_accepted_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose required field is not null."""
    return raw_df.filter(f"{feed.required} IS NOT NULL")


def filter_keyed_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the accepted rows that also have a non-null merge key."""
    return raw_df.filter(f"{feed.required} IS NOT NULL AND {feed.key} IS NOT NULL")


def validate(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Build the validated table, equivalent to upserting each raw batch into an empty table.

    Batches are not replayed: updatable fields take their value from the key's last batch, and all
    other fields from its first batch. Accepted rows with a null key never match, so all of them
    are kept. Text is never trimmed or case-folded.
    """
    typed_df = _parse_typed_columns(feed, raw_df)
    updated_columns = {*feed.updated, "load_ts"} if feed.updated else set()
    columns = [*feed.attributes, "load_ts"]
    merged_df = get_first_and_last_per_key(
        filter_keyed_rows(feed, typed_df), [feed.key], _get_tie_breaker_columns(feed)
    ).selectExpr(
        feed.key,
        *[
            f"{'last' if name in updated_columns else 'first'}.{name}"
            for name in columns
        ],
    )
    if feed.required != feed.key:
        null_key_df = filter_accepted_rows(feed, typed_df).filter(f"{feed.key} IS NULL")
        merged_df = merged_df.union(null_key_df.selectExpr(feed.key, *columns))
    return _finalize_rows(feed, merged_df)


def validate_feeds(raw_tables: RawRows) -> ValidatedTables:
    return ValidatedTables(
        **{feed.name: validate(feed, df) for feed, df in raw_tables.items()}
    )


def validate_keeping_duplicates(raw_tables: RawRows) -> ValidatedTables:
    """Parse all accepted rows and apply defaults, without deduplicating."""
    typed_tables = {
        feed: _parse_typed_columns(feed, filter_accepted_rows(feed, df))
        for feed, df in raw_tables.items()
    }
    return ValidatedTables(
        **{feed.name: _finalize_rows(feed, df) for feed, df in typed_tables.items()}
    )


def validate_as_one_batch(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest row per key, as when a backlog is ingested in a single batch."""
    typed_df = _parse_typed_columns(feed, filter_keyed_rows(feed, raw_df))
    return _finalize_rows(
        feed, get_latest_per_key(typed_df, [feed.key], _get_tie_breaker_columns(feed))
    )


def validate_each_batch(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest row per key within each one-minute batch."""
    batched_df = _parse_typed_columns(feed, filter_keyed_rows(feed, raw_df)).withColumn(
        "batch", truncate_to_minute("load_ts")
    )
    return _finalize_rows(
        feed,
        get_latest_per_key(
            batched_df, [feed.key, "batch"], _get_tie_breaker_columns(feed)
        ),
    )


def validate_with_corrections(
    feed: Feed, raw_df: DataFrame, tracked_column: str
) -> DataFrame:
    """Return the latest row per key, with the original value of `tracked_column`.

    `first_<tracked_column>` holds the value that an insert-only merge would keep.
    """
    original_column = f"first_{tracked_column}"
    first_value = coalesce(
        f"first.{tracked_column}", lit(feed.text_defaults.get(tracked_column))
    )
    first_last_df = get_first_and_last_per_key(
        _parse_typed_columns(feed, filter_keyed_rows(feed, raw_df)),
        [feed.key],
        _get_tie_breaker_columns(feed),
    )
    return _finalize_rows(
        feed,
        first_last_df.select(feed.key, "last.*", first_value.alias(original_column)),
        original_column,
    )


def get_update_rules(feed: Feed) -> dict[str, Update]:
    """Return the per-column update rules that an upsert applies to matched rows."""
    return dict.fromkeys([*feed.updated, "load_ts"], overwrite)


def violates_any_rule(feed: Feed) -> Column:
    """Return a predicate for raw rows that violate any of the feed's error rules."""
    return reduce(
        operator.or_,
        [_violates_rule(feed, rule) for rule in feed.error_rules],
        lit(False),
    )


def error_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Build one error log row per raw row and violated rule. Requires at least one rule."""
    return union_all(
        raw_df.filter(_violates_rule(feed, rule)).select(
            lit(feed.table_name).alias("table_name"),
            lit(rule.error_type).alias("error_type"),
            _build_error_payload(rule).alias("record_data"),
            col("load_ts").alias("error_time"),
        )
        for rule in feed.error_rules
    )


def reconcile_row_counts(
    raw_tables: RawRows, validated: Mapping[Feed, DataFrame], errors: DataFrame
) -> DataFrame:
    """Count the raw, dropped, validated, superseded and error rows per feed."""
    counts = []
    for feed, df in raw_tables.items():
        table_name = lit(feed.table_name).alias("table_name")
        dropped_count = count_if(isnull(feed.required)).alias("dropped_rows")
        counts += [
            df.agg(table_name, count("*").alias("raw_rows"), dropped_count),
            validated[feed].agg(table_name, count("*").alias("validated_rows")),
        ]
    counts.append(errors.groupBy("table_name").agg(count("*").alias("error_rows")))
    measures = ("raw_rows", "dropped_rows", "validated_rows", "error_rows")
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
        .selectExpr(
            "table_name",
            "raw_rows",
            "dropped_rows",
            "validated_rows",
            "raw_rows - dropped_rows - validated_rows AS superseded_rows",
            "error_rows",
        )
    )


def _parse_typed_columns(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse numeric and date columns, keeping each raw string as `<name>_text`.

    This runs before deduplication. If it ran afterwards, Spark would inline the parsing
    expression into every downstream filter on the field.
    """
    if not feed.typed_fields:
        return raw_df
    text_exprs = [f"{field.name} AS {field.name}_text" for field in feed.typed_fields]
    parsed_columns = {field.name: field.cleaned() for field in feed.typed_fields}
    return raw_df.selectExpr("*", *text_exprs).withColumns(parsed_columns)


def _get_tie_breaker_columns(feed: Feed) -> list[str]:
    """Return tie-breaker columns for `_parse_typed_columns` output, with raw text taking priority."""
    typed_columns = [field.name for field in feed.typed_fields]
    return [
        f"{name}_text" if name in typed_columns else name for name in feed.attributes
    ] + typed_columns


def _finalize_rows(feed: Feed, df: DataFrame, *extra_columns: str) -> DataFrame:
    df = df.selectExpr(*feed.columns, "load_ts", *extra_columns)
    return df.fillna(feed.text_defaults) if feed.text_defaults else df


def _violates_rule(feed: Feed, rule: ErrorRule) -> Column:
    return reduce(
        operator.or_, [feed.field(name).parsed().isNull() for name in rule.checked]
    )


def _build_error_payload(rule: ErrorRule) -> Column:
    """Build a variant object of raw values. The JSON round trip drops null fields."""
    payload_columns = [col(field).alias(key) for key, field in rule.payload]
    return parse_json(to_json(struct(*payload_columns), {"ignoreNullFields": "true"}))
