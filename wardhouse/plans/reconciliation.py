"""Warehouse checks for orphan references, dropped rows, double counting and SCD violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from wardhouse.feeds import APPOINTMENTS, BILLING, MEDICAL, Feed
from wardhouse.functions.clock import date_key, year_and_month
from wardhouse.functions.measures import MONEY_TYPE
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.operators.scd import audit_versions
from wardhouse.plans.cleaning import ValidatedTables
from wardhouse.plans.facts import PATIENT_DAY_KEY, aggregate_fact_over_diagnoses
from wardhouse.settings import Calendar


def find_orphan_references(validated: ValidatedTables) -> DataFrame:
    """Find patient and doctor ids in validated rows that are missing from their master feed."""

    def find_orphans(key: str, master_df: DataFrame, *child_feeds: Feed) -> DataFrame:
        references = union_all(
            getattr(validated, feed.name).select(
                lit(feed.table_name).alias("table_name"), key, "load_ts"
            )
            for feed in child_feeds
        )
        return (
            references.dropna(subset=key)
            .groupBy("table_name", key)
            .agg(count("*").alias("row_count"), F.min("load_ts").alias("first_load_ts"))
            .join(master_df, key, "left_anti")
            .select(
                "table_name",
                lit(key).alias("column_name"),
                col(key).alias("missing_id"),
                "row_count",
                "first_load_ts",
            )
        )

    patient_orphans = find_orphans(
        "patient_id", validated.patients, APPOINTMENTS, BILLING, MEDICAL
    )
    return patient_orphans.unionByName(
        find_orphans("doctor_id", validated.doctors, APPOINTMENTS)
    )


def find_appointments_missing_from_fact(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Find appointments excluded from the fact table, each with the first applicable reason."""
    appointments = validated.appointments
    for key, master_df in (
        ("doctor_id", validated.doctors),
        ("patient_id", validated.patients),
    ):
        known_ids = master_df.select(key, lit(True).alias(f"known_{key}"))
        appointments = lookup_join(appointments, known_ids, [key], "left")
    reason = (
        when(isnull("patient_id"), "NULL_PATIENT")
        .when(isnull("known_patient_id"), "UNKNOWN_PATIENT")
        .when(isnull("doctor_id"), "NULL_DOCTOR")
        .when(isnull("known_doctor_id"), "UNKNOWN_DOCTOR")
        .when(~calendar.covers("appointment_date"), "OUTSIDE_CALENDAR")
    )
    return appointments.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        reason.alias("reason"),
    ).dropna(subset="reason")


def reconcile_revenue(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Reconcile monthly revenue in the views: `billed` - `unmatched` + `overstated` = `reported`."""
    daily_billing = (
        validated.billing.withColumn("date_sk", date_key("billing_date"))
        .groupBy(*PATIENT_DAY_KEY)
        .agg(
            count("*").alias("bills"),
            F.sum("amount").alias("total"),
            F.min("billing_date").alias("billing_date"),
        )
    )
    daily_fact_counts = (
        aggregate_fact_over_diagnoses(validated, calendar)
        .groupBy(*PATIENT_DAY_KEY)
        .agg(F.sum("fact_rows").alias("fact_rows"))
    )
    total = col("total")
    fact_rows = col("fact_rows")
    return (
        daily_billing.join(daily_fact_counts, list(PATIENT_DAY_KEY), "left")
        .groupBy(*year_and_month("billing_date"))
        .agg(
            F.sum("bills").alias("bills"),
            F.sum(total).alias("billed"),
            F.sum(when(fact_rows.isNotNull(), total).otherwise(0)).alias("matched"),
            F.sum(when(fact_rows.isNull(), total).otherwise(0)).alias("unmatched"),
            zeroifnull(F.sum(total.try_cast(MONEY_TYPE) * fact_rows))
            .cast("double")
            .alias("reported"),
        )
        .withColumn("overstated", col("reported") - col("matched"))
    )


def find_scd_violations(dim_patient: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Find business keys whose SCD history has overlaps, gaps, or not exactly one current row."""
    dimensions = (
        ("PATIENT", dim_patient, "patient_id"),
        ("DOCTOR", dim_doctor, "doctor_id"),
    )
    return union_all(
        audit_versions(dim_df, key)
        .withColumnRenamed(key, "business_id")
        .select(lit(name).alias("dimension"), "*")
        for name, dim_df, key in dimensions
    ).filter("current_rows != 1 OR overlap_count > 0 OR gap_count > 0")
