"""The patient, doctor, diagnosis and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    dayofmonth,
    first,
    lit,
    month,
    year,
)

from wardhouse.feeds import PATIENTS, Feed
from wardhouse.functions.clock import date_key
from wardhouse.operators.scd import (
    Scd2Config,
    insert_missing_lookup_rows,
    merge_versions,
    build_versions_from_observations,
    build_versions_from_snapshot,
)
from wardhouse.plans.cleaning import validate_each_batch
from wardhouse.settings import Calendar

PATIENT_VERSIONING = Scd2Config("patient_sk", "patient_id", tracked=("city", "age"))
DOCTOR_VERSIONING = Scd2Config("doctor_sk", "doctor_id", tracked=("specialization",))


def merge_patients(
    dim_patient: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Merge a patient snapshot into the SCD2 dimension, effective on `as_of`.

    A change to name or gender alone does not create a version.
    """
    versions = build_versions_from_snapshot(_with_integer_age(patients), as_of)
    return merge_versions(dim_patient, versions, PATIENT_VERSIONING)


def patient_versions(raw_patients: DataFrame, feed: Feed = PATIENTS) -> DataFrame:
    """Build the SCD2 history that loading the dimension after every batch would produce."""
    observations = _with_integer_age(validate_each_batch(feed, raw_patients))
    initial_values = {
        name: first(name).over(PATIENT_VERSIONING.timeline())
        for name in feed.never_updated
    }
    versions = build_versions_from_observations(observations, PATIENT_VERSIONING)
    return versions.withColumns(initial_values)


def merge_doctors(dim_doctor: DataFrame, doctors: DataFrame, as_of: date) -> DataFrame:
    """Merge a doctor snapshot into the SCD2 dimension, effective on `as_of`.

    A name change alone does not create a version.
    """
    return merge_versions(
        dim_doctor, build_versions_from_snapshot(doctors, as_of), DOCTOR_VERSIONING
    )


def merge_diagnoses(
    dim_diagnosis: DataFrame, medical: DataFrame, unique: bool = True
) -> DataFrame:
    """Add a row to the diagnosis lookup for each new disease.

    The row takes the disease's maximum chronic flag, so `YES` has precedence over `NO`. If
    `unique` is false, one row is added per distinct disease and flag.
    """
    disease_flags = medical.selectExpr("disease AS disease_name", "chronic_flag")
    if unique:
        diseases = disease_flags.groupBy("disease_name").agg(
            F.max("chronic_flag").alias("chronic_flag")
        )
    else:
        diseases = disease_flags.distinct()
    return insert_missing_lookup_rows(
        dim_diagnosis, diseases, "diagnosis_sk", "disease_name"
    )


def calendar_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    full_date = date_add(lit(calendar.start), col("id").cast("int"))
    return (
        spark.range(calendar.days, numPartitions=1)
        .select(full_date.alias("full_date"))
        .select(
            date_key("full_date").alias("date_sk"),
            "full_date",
            dayofmonth("full_date").alias("day"),
            month("full_date").alias("month"),
            year("full_date").alias("year"),
            dayname("full_date").alias("weekday"),
        )
    )


def _with_integer_age(patients: DataFrame) -> DataFrame:
    return patients.withColumn("age", col("age").try_cast("bigint"))
