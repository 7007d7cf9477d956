"""Incremental updates to the live tables from a batch of new rows.

No historical rows are needed: each plan takes running totals or latest values, one row per key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from wardhouse.feeds import PATIENTS
from wardhouse.functions.clock import to_utc_date, year_and_month
from wardhouse.functions.measures import percentage
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.operators.merge import INSERT, UPDATE
from wardhouse.plans.cleaning import RawRows, violates_any_rule, validate_each_batch
from wardhouse.settings import AnomalyLimits

DOCTOR_DAY_KEY = ("doctor_id", "appointment_date")
VISIT_DAY_KEY = ("patient_id", "visit_date")


def patient_changes(patients: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Return the inserts and updates that new raw rows make to the validated `patients`.

    Each change record has the old and new values. Incoming rows are deduplicated to one per
    patient and minute before the window is applied.
    """
    tracked_columns = PATIENTS.updated
    incoming_df = validate_each_batch(PATIENTS, raw_patients).withColumn(
        "arrived", lit(True)
    )
    existing_df = patients.join(
        incoming_df.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        asc_nulls_first("arrived"), "load_ts"
    )
    return (
        union_all([existing_df, incoming_df])
        .withColumn("new", struct(*tracked_columns))
        .withColumn("old", lag("new").over(patient_window))
        .filter("arrived AND old IS DISTINCT FROM new")
        .select(
            "patient_id",
            "load_ts",
            when(isnull("old"), INSERT).otherwise(UPDATE).alias("change_type"),
            *[
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in tracked_columns
            ],
        )
    )


def error_rates(raw_tables: RawRows) -> DataFrame:
    """Compute total, error and missing-id row counts and the error rate per feed and load date."""
    flagged_df = union_all(
        df.select(
            lit(feed.table_name).alias("table_name"),
            to_utc_date("load_ts").alias("load_date"),
            violates_any_rule(feed).alias("logged"),
            isnull(feed.key).alias("keyless"),
        )
        for feed, df in raw_tables.items()
    )
    return (
        flagged_df.groupBy("table_name", "load_date")
        .agg(
            count("*").alias("row_count"),
            count_if("logged").alias("error_rows"),
            count_if("keyless").alias("missing_id_rows"),
        )
        .withColumn("error_rate", percentage("error_rows", "row_count"))
    )


def doctor_days(existing_counts: DataFrame, new_appointments: DataFrame) -> DataFrame:
    """Add new appointments to the running `booked` count per doctor and day."""
    increments = new_appointments.select(*DOCTOR_DAY_KEY, lit(1).alias("booked"))
    return (
        existing_counts.unionByName(increments)
        .groupBy(*DOCTOR_DAY_KEY)
        .agg(F.sum("booked").alias("booked"))
    )


def overload_alerts(
    existing_counts: DataFrame, new_appointments: DataFrame, limits: AnomalyLimits
) -> DataFrame:
    """Return an alert for each doctor-day that the new appointments push over the limit.

    `existing_counts` is the `doctor_days` result from before these appointments were added.
    """
    limit = limits.doctor_day_appointments
    # The limit can only be crossed within the first limit + 1 load timestamps. Spark applies this
    # rank filter before the shuffle, so each task sends at most that many rows for a skewed day.
    load_window = Window.partitionBy(*DOCTOR_DAY_KEY).orderBy("load_ts")
    running_counts = (
        new_appointments.groupBy(*DOCTOR_DAY_KEY, "load_ts")
        .agg(count("*").alias("added"))
        .withColumn("step", row_number().over(load_window))
        .filter(col("step") <= limit + 1)
        .withColumn("added_so_far", F.sum("added").over(load_window))
    )
    total = zeroifnull("booked") + col("added_so_far")
    return (
        lookup_join(
            running_counts, existing_counts, DOCTOR_DAY_KEY, "left", match_nulls=True
        )
        .filter((total > limit) & (total - col("added") <= limit))
        .select(
            *DOCTOR_DAY_KEY,
            col("load_ts").alias("raised_at"),
            total.alias("appointments_at_alert"),
        )
    )


def build_visit_and_bill_events(
    appointments: DataFrame, billing: DataFrame
) -> DataFrame:
    """Convert each appointment and bill into an increment to its patient-day totals."""
    visits = appointments.withColumnsRenamed(
        {"appointment_date": "visit_date", "load_ts": "first_visit_at"}
    ).selectExpr(*VISIT_DAY_KEY, "1 AS appointments", "first_visit_at")
    bills = billing.withColumnsRenamed(
        {"billing_date": "visit_date", "load_ts": "first_bill_at"}
    ).selectExpr(*VISIT_DAY_KEY, "1 AS bills", "amount AS billed", "first_bill_at")
    return union_all([visits, bills]).dropna(subset="patient_id")


def patient_days(existing_totals: DataFrame, events: DataFrame) -> DataFrame:
    """Add events from `build_visit_and_bill_events` to the running totals per patient and day.

    Both event types are summed in one aggregation, so appointments are never joined to bills.
    """
    return (
        existing_totals.unionByName(events)
        .groupBy(*VISIT_DAY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("appointments", "bills", "billed")],
            *[F.min(name).alias(name) for name in ("first_visit_at", "first_bill_at")],
        )
    )


def visit_bill_matches(daily_totals: DataFrame) -> DataFrame:
    """Return `patient_days` rows with both an appointment and a bill, and when they first matched."""
    matched_df = daily_totals.filter("appointments > 0 AND bills > 0")
    return matched_df.withColumn(
        "matched_at", greatest("first_visit_at", "first_bill_at")
    )


def monthly_billing(
    existing_totals: DataFrame, new_bills: DataFrame, limits: AnomalyLimits
) -> DataFrame:
    """Add new bills to the running monthly totals."""
    increments = new_bills.select(
        *year_and_month("billing_date"),
        lit(1).alias("bills"),
        col("amount").alias("billed"),
        (col("amount") > limits.bill_amount).cast("bigint").alias("high_bills"),
        col("load_ts").alias("last_load_ts"),
    )
    return (
        existing_totals.unionByName(increments)
        .groupBy("year", "month")
        .agg(
            *[F.sum(name).alias(name) for name in ("bills", "billed", "high_bills")],
            F.max("last_load_ts").alias("last_load_ts"),
        )
    )
