"""Scheduling and billing reports built from validated appointments and bills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping_id,
    row_number,
    struct,
    year,
)

from wardhouse.feeds import COMPLETED, NO_SHOW
from wardhouse.functions.clock import year_and_month
from wardhouse.functions.measures import REVENUE_TYPE, percentage
from wardhouse.operators.joins import as_of_join, lookup_join


def with_specialization(
    df: DataFrame, doctors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the doctor's specialization. By default, rows with no matching doctor are dropped."""
    return lookup_join(
        df, doctors.select("doctor_id", "specialization"), ["doctor_id"], how
    )


def filter_charges(billing: DataFrame) -> DataFrame:
    """Return bills with a positive amount, excluding refunds and amounts defaulted to 0."""
    return billing.filter("amount > 0")


def find_schedule_conflicts(appointments: DataFrame) -> DataFrame:
    """Find dates on which a patient has more than one appointment."""
    counts_by_doctor = (
        appointments.dropna(subset="patient_id")
        .groupBy("patient_id", "appointment_date", "doctor_id")
        .agg(count("*").alias("booked"), F.min("appointment_id").alias("first_id"))
    )
    return (
        counts_by_doctor.groupBy("patient_id", "appointment_date")
        .agg(
            F.sum("booked").alias("appointments"),
            count("doctor_id").alias("doctors"),
            expr("bool_or(doctor_id IS NOT NULL AND booked > 1) AS same_doctor_twice"),
            F.min("first_id").alias("first_appointment_id"),
        )
        .filter("appointments > 1")
    )


def find_duplicate_charges(billing: DataFrame) -> DataFrame:
    """Find duplicate charges by patient, date and amount, with the id of the earliest one."""
    charge_keys = ["patient_id", "billing_date", "amount"]
    charges = filter_charges(billing).dropna(subset="patient_id")
    originals = (
        charges.groupBy(*charge_keys)
        .agg(
            count("*").alias("bills"),
            F.min(struct("load_ts", "billing_id")).alias("earliest"),
        )
        .filter("bills > 1")
        .selectExpr(*charge_keys, "earliest.billing_id AS original_billing_id")
    )
    return (
        lookup_join(charges, originals, charge_keys)
        .filter("billing_id != original_billing_id")
        .select("billing_id", "original_billing_id", *charge_keys)
    )


def find_unbilled_visits(
    appointments: DataFrame, billing: DataFrame, within_days: int = 14
) -> DataFrame:
    """Find completed appointments with no charge to the patient within `within_days` days."""
    visits = (
        appointments.filter(col("status") == COMPLETED)
        .dropna(subset="patient_id")
        .select("appointment_id", "patient_id", "doctor_id", "appointment_date")
    )
    charge_dates = (
        filter_charges(billing)
        .selectExpr("patient_id", "billing_date AS appointment_date")
        .distinct()
        .withColumn("next_bill_date", col("appointment_date"))
    )
    days_to_bill = datediff("next_bill_date", "appointment_date")
    return as_of_join(
        visits, charge_dates, "patient_id", "appointment_date", forward=True
    ).filter(days_to_bill.isNull() | (days_to_bill > within_days))


def build_specialization_rollup(
    appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Roll up appointment, patient and no-show counts by specialization, year and month.

    `depth` is the number of grouping columns that apply to a row (0 for the grand total).
    """
    rollup_cols = ("specialization", "year", "month")
    return (
        with_specialization(appointments, doctors)
        .select(
            "specialization",
            *year_and_month("appointment_date"),
            "patient_id",
            "status"
        )
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("appointments"),
            count_distinct("patient_id").alias("patients"),
            count_if(col("status") == NO_SHOW).alias("no_shows"),
        )
        .select("depth", *rollup_cols, "appointments", "patients", "no_shows")
        .withColumn("no_show_rate", percentage("no_shows", "appointments"))
    )


def find_top_no_show_doctors(
    appointments: DataFrame,
    doctors: DataFrame,
    top_n: int = 5,
    min_appointments: int = 20,
) -> DataFrame:
    """Return the `top_n` doctors by no-show rate for each specialization and year."""
    yearly_counts = (
        appointments.groupBy("doctor_id", year("appointment_date").alias("year"))
        .agg(
            count("*").alias("appointments"),
            count_if(col("status") == NO_SHOW).alias("no_shows"),
        )
        .filter(col("appointments") >= min_appointments)
    )
    rank_window = Window.partitionBy("specialization", "year").orderBy(
        expr("no_shows / appointments").desc(), desc("appointments"), "doctor_id"
    )
    return (
        yearly_counts.join(doctors, "doctor_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "specialization",
            "year",
            "place",
            "doctor_id",
            "doctor_name",
            "appointments",
            "no_shows",
        )
        .withColumn("no_show_rate", percentage("no_shows", "appointments"))
    )


def compute_daily_activity(visits: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate a fact table without diagnoses by day, zero-filling days with no activity."""
    daily_totals = visits.groupBy("date_sk").agg(
        F.sum("appointment_count").alias("appointments"),
        F.sum("no_show_count").alias("no_shows"),
        count_distinct("doctor_id").alias("doctors"),
    )
    return dim_date.join(daily_totals, "date_sk", "left").fillna(0)


def compute_revenue_by_specialization(
    allocated_fact: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Sum monthly revenue per specialization, using allocated amounts to avoid double counting."""
    revenue_by_doctor = allocated_fact.groupBy(
        "doctor_id",
        expr("int(date_sk div 10000) AS year"),
        expr("int(date_sk div 100 % 100) AS month"),
    ).agg(F.sum("allocated_amount").alias("revenue"))
    return (
        with_specialization(revenue_by_doctor, doctors)
        .groupBy("specialization", "year", "month")
        .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    )
