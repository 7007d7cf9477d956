"""Clinical reports on patients, diseases and admissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
    lit,
    row_number,
)

from wardhouse.feeds import CHRONIC, COMPLETED, INPATIENT, SEVERE, UNKNOWN
from wardhouse.functions.measures import percentage
from wardhouse.operators.cooccurrence import count_cooccurring_pairs
from wardhouse.operators.joins import as_of_join, lookup_join
from wardhouse.sources.scratch import materialize


def with_patient_version(appointments: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the patient's city and age as of each appointment date, and their current city."""
    effective_versions = versions.filter(
        "end_date IS NULL OR end_date > start_date"
    ).selectExpr(
        "patient_id",
        "start_date AS appointment_date",
        "version_no",
        "city AS city_then",
        "age AS age_then",
    )
    current_cities = versions.filter("is_current").selectExpr(
        "patient_id", "city AS city_now"
    )
    visits = appointments.select("appointment_id", "patient_id", "appointment_date")
    versioned_visits = as_of_join(
        visits, effective_versions, "patient_id", "appointment_date"
    )
    return lookup_join(versioned_visits, current_cities, ["patient_id"], "left")


def compute_disease_prevalence(patients: DataFrame, medical: DataFrame) -> DataFrame:
    """Compute total, chronic and severe patient counts and prevalence per city and disease."""
    cases = medical.groupBy("patient_id", "disease").agg(
        bool_or(col("chronic_flag") == CHRONIC).alias("chronic"),
        bool_or(col("severity") == SEVERE).alias("severe"),
    )
    cases_by_city = (
        lookup_join(cases, patients.select("patient_id", "city"), ["patient_id"])
        .groupBy("city", "disease")
        .agg(
            count("*").alias("patients"),
            count_if("chronic").alias("chronic_patients"),
            count_if("severe").alias("severe_patients"),
        )
    )
    resident_counts = patients.groupBy("city").agg(count("*").alias("residents"))
    return (
        cases_by_city.join(resident_counts, "city")
        .withColumn("prevalence", percentage("patients", "residents"))
        .drop("residents")
    )


def flag_readmissions(appointments: DataFrame, within_days: int = 30) -> DataFrame:
    """Return each patient's admission dates, flagging those followed by another in `within_days`.

    A window partition holds one patient's distinct dates, so its size is bounded by the date range.
    """
    admission_window = Window.partitionBy("patient_id").orderBy("admission_date")
    return (
        appointments.filter(
            (col("visit_type") == INPATIENT) & (col("status") == COMPLETED)
        )
        .dropna(subset="patient_id")
        .selectExpr("patient_id", "appointment_date AS admission_date")
        .distinct()
        .withColumns(
            {
                "admission_no": row_number().over(admission_window),
                "days_to_next": datediff(
                    lead("admission_date").over(admission_window), "admission_date"
                ),
            }
        )
        .withColumn(
            "readmitted", coalesce(col("days_to_next") <= within_days, lit(False))
        )
    )


def compute_disease_cooccurrence(medical: DataFrame) -> DataFrame:
    """Return disease pairs that co-occur in at least two patients, with their `lift`."""
    known_diagnoses = medical.filter(col("disease") != UNKNOWN)
    cases = materialize(
        known_diagnoses.select("patient_id", "disease").distinct(), "cases"
    )
    patient_counts = cases.groupBy("disease").agg(count("*").alias("patients"))
    population = cases.select(count_distinct("patient_id")).scalar()

    pairs = count_cooccurring_pairs(cases, "patient_id", "disease").toDF(
        "disease_a", "disease_b", "patients_both"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            patient_counts.toDF(f"disease_{side}", f"patients_{side}"),
            [f"disease_{side}"],
        )
    count_product = col("patients_a").cast("double") * col("patients_b")
    return pairs.withColumn(
        "lift", col("patients_both").cast("double") * population / count_product
    )
