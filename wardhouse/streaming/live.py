"""Streaming queries that each maintain one live table. Each query needs its own store.

A micro-batch never rereads earlier input. Spark's state store tracks previously seen IDs, and
running totals are stored in tables where only the affected buckets are read and written. Totals
are bucketed by day because even a large batch spans only a few days.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.feeds import APPOINTMENTS, BILLING, FEEDS, PATIENTS
from wardhouse.jobs.cleaning import merge_feed
from wardhouse.plans import live
from wardhouse.settings import AnomalyLimits
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore, Transaction
from wardhouse.streaming.arrivals import Arrivals, start_on_arrivals
from wardhouse.streaming.runner import start, start_job
from wardhouse.streaming.sizing import tune_shuffle_partitions
from wardhouse.tables import (
    DOCTOR_DAYS,
    ERROR_RATES,
    MONTHLY_BILLING,
    OVERLOAD_ALERTS,
    PATIENT_CHANGES,
    PATIENT_DAYS,
    VISIT_BILL_MATCHES,
)


def start_new_appointments(
    raw: RawTables, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append new appointments to the validated table, ignoring later duplicates."""

    def process_batch(transaction: Transaction, arrivals: Arrivals) -> None:
        transaction.append(APPOINTMENTS.validated_table, arrivals[APPOINTMENTS])

    return start_on_arrivals(
        raw, store, "new_appointments", [APPOINTMENTS], process_batch, interval
    )


def start_patient_changes(
    raw: RawTables, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append every patient insert and update to `PATIENT_CHANGES`."""
    patients = PATIENTS.validated_table

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        existing_df = transaction.read(
            patients, transaction.buckets_of(patients, batch_df)
        )
        tune_shuffle_partitions(existing_df, batch_df)
        transaction.append(PATIENT_CHANGES, live.patient_changes(existing_df, batch_df))
        merge_feed(transaction, PATIENTS, batch_df)

    return start_job(
        raw.stream(PATIENTS), store, PATIENT_CHANGES.name, process_batch, interval
    )


def start_error_rates(
    raw: RawTables, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `ERROR_RATES` for the feeds that have error rules."""
    return start(
        live.error_rates(
            {feed: raw.stream(feed) for feed in FEEDS if feed.error_rules}
        ),
        store.folder,
        ERROR_RATES.name,
        lambda rates_df, _batch_id: store.replace(ERROR_RATES, rates_df),
        interval,
        output_mode="complete",
    )


def start_overload_alerts(
    raw: RawTables,
    store: TableStore,
    interval: str | None = None,
    limits: AnomalyLimits = AnomalyLimits(),
) -> StreamingQuery:
    """Append an alert to `OVERLOAD_ALERTS` when a doctor first exceeds the daily booking limit."""

    def process_batch(transaction: Transaction, arrivals: Arrivals) -> None:
        appointments_df = transaction.scratch.materialize(arrivals[APPOINTMENTS])
        buckets = transaction.buckets_of(DOCTOR_DAYS, appointments_df)
        existing_df = transaction.read(DOCTOR_DAYS, buckets)
        tune_shuffle_partitions(existing_df, appointments_df)
        transaction.append(
            OVERLOAD_ALERTS, live.overload_alerts(existing_df, appointments_df, limits)
        )
        transaction.replace(
            DOCTOR_DAYS, live.doctor_days(existing_df, appointments_df), buckets
        )

    return start_on_arrivals(
        raw, store, OVERLOAD_ALERTS.name, [APPOINTMENTS], process_batch, interval
    )


def start_visit_bill_matches(
    raw: RawTables, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain `VISIT_BILL_MATCHES` per patient-day, whether the visit or bill arrives first."""
    feeds = (APPOINTMENTS, BILLING)

    def process_batch(transaction: Transaction, arrivals: Arrivals) -> None:
        events_df = transaction.scratch.materialize(
            live.build_visit_and_bill_events(arrivals[APPOINTMENTS], arrivals[BILLING])
        )
        buckets = transaction.buckets_of(PATIENT_DAYS, events_df)
        existing_df = transaction.read(PATIENT_DAYS, buckets)
        tune_shuffle_partitions(existing_df, events_df)
        updated_df = transaction.replace(
            PATIENT_DAYS, live.patient_days(existing_df, events_df), buckets
        )
        transaction.replace(
            VISIT_BILL_MATCHES, live.visit_bill_matches(updated_df), buckets
        )

    return start_on_arrivals(
        raw, store, VISIT_BILL_MATCHES.name, feeds, process_batch, interval
    )


def start_monthly_billing(
    raw: RawTables,
    store: TableStore,
    interval: str | None = None,
    limits: AnomalyLimits = AnomalyLimits(),
) -> StreamingQuery:
    """Maintain `MONTHLY_BILLING`, counting each bill once. Late bills can update any month."""

    def process_batch(transaction: Transaction, arrivals: Arrivals) -> None:
        totals_df = live.monthly_billing(
            transaction.read(MONTHLY_BILLING), arrivals[BILLING], limits
        )
        transaction.replace(MONTHLY_BILLING, totals_df)

    return start_on_arrivals(
        raw, store, MONTHLY_BILLING.name, [BILLING], process_batch, interval
    )
