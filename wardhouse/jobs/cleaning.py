"""Cleaning stage: log invalid values and merge raw rows into the validated tables."""

import operator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardhouse.feeds import APPOINTMENTS, BILLING, Feed, NumberField
from wardhouse.operators.joins import union_all
from wardhouse.operators.merge import is_bulk, find_new_rows, upsert
from wardhouse.plans.cleaning import (
    RawRows,
    ValidatedTables,
    error_rows,
    get_update_rules,
    validate,
    validate_as_one_batch,
    validate_with_corrections,
)
from wardhouse.schema import Table
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import materialize
from wardhouse.sources.store import Snapshot, Transaction
from wardhouse.tables import CORRECTED_APPOINTMENTS, CORRECTED_BILLING, ERROR_LOG

_APPOINTMENT_DELIVERIES = Table(
    "control",
    "appointment_deliveries",
    {"appointment_id": "string", "load_ts": "timestamp"},
)


def read_validated(snapshot: Snapshot, feeds: tuple[Feed, ...]) -> ValidatedTables:
    return ValidatedTables(
        **{feed.name: snapshot.read(feed.validated_table) for feed in feeds}
    )


def clean(transaction: Transaction, batch: RawRows) -> dict[Feed, DataFrame]:
    """Log the batch's errors and run `merge_feeds`. Logged rows still load if they have an ID."""
    steps = [partial(step, transaction, batch) for step in (merge_feeds, log_errors)]
    merged, _ = run_in_parallel(transaction.spark, steps)
    return merged


def log_errors(transaction: Transaction, batch: RawRows) -> None:
    error_dfs = [error_rows(feed, df) for feed, df in batch.items() if feed.error_rules]
    if error_dfs:
        transaction.append(ERROR_LOG, union_all(error_dfs))


def merge_feeds(transaction: Transaction, batch: RawRows) -> dict[Feed, DataFrame]:
    """Run `merge_feed` in parallel for each feed in the batch."""
    merge_tasks = [
        partial(merge_feed, transaction, feed, df) for feed, df in batch.items()
    ]
    return dict(zip(batch, run_in_parallel(transaction.spark, merge_tasks)))


def merge_feed(transaction: Transaction, feed: Feed, raw: DataFrame) -> DataFrame:
    """Merge raw rows into the feed's validated table and return the inserted or replaced rows.

    For insert-only tables, read only the key column and append the new rows. For other tables,
    read and rewrite only the buckets that contain the incoming keys.
    """
    table = feed.validated_table
    incoming = validate(feed, raw)
    if not feed.updated:
        if transaction.was_written(table):
            existing = transaction.read(table)
            small_batch = None if is_bulk(raw.count(), existing.count()) else raw
            incoming = find_new_rows(existing, incoming, feed.key, small_batch)
        return transaction.append(table, incoming)
    if transaction.was_written(table):
        incoming = transaction.scratch.materialize(incoming)
    buckets = transaction.buckets_of(table, incoming)
    existing = transaction.read(table, buckets)
    transaction.replace(
        table, upsert(existing, incoming, feed.key, get_update_rules(feed)), buckets
    )
    return incoming.unionByName(existing.join(incoming, feed.key, "left_semi"))


def catch_up(transaction: Transaction, feed: Feed, backlog: DataFrame) -> DataFrame:
    """Upsert a backlog as a single batch and return the table with the `action` for each key."""
    table = feed.validated_table
    incoming = validate_as_one_batch(feed, backlog)
    merged = upsert(transaction.read(table), incoming, feed.key, get_update_rules(feed))
    report = materialize(merged, "catch-up")
    transaction.replace(table, report)
    return report


def apply_appointment_corrections(transaction: Transaction, batch: RawRows) -> None:
    """Upsert each appointment's latest record, tracking its original status and delivery count."""
    feed = APPOINTMENTS.in_update_mode()
    raw = batch[APPOINTMENTS]
    join_keys = [feed.key, "load_ts"]
    deliveries = raw.select(join_keys).dropna().distinct()
    new_deliveries = deliveries.join(
        transaction.read(_APPOINTMENT_DELIVERIES), join_keys, "left_anti"
    )
    counts = (
        transaction.append(_APPOINTMENT_DELIVERIES, new_deliveries)
        .groupBy(feed.key)
        .count()
    )
    incoming = (
        validate_with_corrections(feed, raw, "status")
        .join(counts.toDF(feed.key, "deliveries"), feed.key, "left")
        .fillna({"deliveries": 0})
    )
    existing = transaction.read(CORRECTED_APPOINTMENTS)
    merged = upsert(
        existing,
        incoming,
        feed.key,
        {**get_update_rules(feed), "deliveries": operator.add},
    )
    transaction.replace(CORRECTED_APPOINTMENTS, merged)


def apply_billing_corrections(transaction: Transaction, batch: RawRows) -> None:
    """Upsert each bill's latest record, to the cent, with its adjustment from the first amount."""
    feed = BILLING.with_field(
        NumberField("amount", precision=12, scale=2)
    ).in_update_mode()
    incoming = validate_with_corrections(feed, batch[BILLING], "amount")
    existing = transaction.read(CORRECTED_BILLING).drop("adjustment")
    merged = upsert(existing, incoming, feed.key, get_update_rules(feed))
    transaction.replace(
        CORRECTED_BILLING,
        merged.withColumn("adjustment", col("amount") - col("first_amount")),
    )
