"""The healthcare fact table and its variants.

The grain is patient, doctor, day and diagnosis. A visit's measures repeat for each of the
patient's diseases, and a patient's daily billing repeats for each doctor seen, so summing the fact
table directly overstates visits and revenue. `build_fact_without_diagnosis` and `allocate_revenue`
correct for this.

Appointments and bills are aggregated by day before any join, and diseases are joined to patients
first, so the fan-out join runs last and its output is never shuffled. That join is salted for
patients with many diseases.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from wardhouse.feeds import NO_SHOW, Feed
from wardhouse.functions.clock import date_key
from wardhouse.functions.measures import MONEY_TYPE
from wardhouse.operators.hot_keys import with_group_totals
from wardhouse.operators.joins import lookup_join, salted_join, union_all
from wardhouse.plans.cleaning import ValidatedTables
from wardhouse.settings import Calendar

VISIT_KEY = ("patient_id", "doctor_id", "date_sk")
FACT_KEY = (*VISIT_KEY, "disease_name")
MEASURES = ("appointment_count", "no_show_count", "billing_amount")
PATIENT_DAY_KEY = ("patient_id", "date_sk")

# An id with more diagnoses than this is probably shared by many people and has many visits too.
_DIAGNOSIS_SKEW_THRESHOLD = 32

# Writes an intermediate DataFrame to a table and returns that table, like `Scratch.materialize`.
Materialize = Callable[[DataFrame], DataFrame]


def fact_by_business_keys(
    validated: ValidatedTables,
    calendar: Calendar = Calendar(),
    materialize: Materialize | None = None,
) -> DataFrame:
    """Build the fact table keyed by patient id, doctor id, day and disease name."""
    visits = _aggregate_visits(
        validated, validated.doctors.select("doctor_id"), calendar
    )
    patients = validated.patients.select("patient_id")
    diseases = _get_patient_diseases(validated.medical)
    return _join_diagnoses(visits, patients, diseases, materialize).select(
        *FACT_KEY, *MEASURES
    )


def build_fact_by_surrogate_keys(
    validated: ValidatedTables,
    dim_patient: DataFrame,
    dim_doctor: DataFrame,
    dim_diagnosis: DataFrame,
    calendar: Calendar = Calendar(),
    ids_repeat: bool = False,
    materialize: Materialize | None = None,
) -> DataFrame:
    """Build the fact table using the surrogate keys of the current dimension versions.

    Set `ids_repeat` if the appointments were not deduplicated; it costs a distinct count.
    """
    patients = dim_patient.filter("is_current").select("patient_id", "patient_sk")
    doctors = dim_doctor.filter("is_current").select("doctor_id", "doctor_sk")
    diagnoses = lookup_join(
        _get_patient_diseases(validated.medical), dim_diagnosis, ["disease_name"]
    )
    visits = _aggregate_visits(validated, doctors, calendar, ids_repeat)
    return _join_diagnoses(
        visits, patients, diagnoses.drop("disease_name"), materialize
    ).select("patient_sk", "doctor_sk", "date_sk", "diagnosis_sk", *MEASURES)


def build_fact_without_diagnosis(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the fact table at patient, doctor and day grain, counting each appointment once."""
    visits = _aggregate_visits(
        validated, validated.doctors.select("doctor_id"), calendar
    )
    return lookup_join(visits, validated.patients, ["patient_id"], "left_semi")


def aggregate_fact_over_diagnoses(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute the `fact_rows` count and measure totals per patient, doctor and day.

    The individual fact rows are never generated, so the cost per patient is O(visits + diseases)
    rather than O(visits * diseases).
    """
    disease_counts = (
        _get_patient_diseases(validated.medical).groupBy("patient_id").count()
    )
    patients = validated.patients.join(disease_counts, "patient_id", "left").selectExpr(
        "patient_id", "coalesce(count, 1) AS fact_rows"
    )
    visits = _aggregate_visits(
        validated, validated.doctors.select("doctor_id"), calendar
    )
    return lookup_join(visits, patients, ["patient_id"]).selectExpr(
        *VISIT_KEY, "fact_rows", *[f"{name} * fact_rows AS {name}" for name in MEASURES]
    )


def build_fact_with_duplicate_counts(
    tables: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the fact table for an initial load without deduplication, counting each row's `copies`.

    `tables` must still contain their duplicates. Such a load has one dimension row per source
    patient or doctor row, and per disease and flag. Their counts are multiplied here to avoid a
    many-to-many join of the duplicates.
    """

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(count_column))

    disease_flags = tables.medical.selectExpr(
        "disease AS disease_name", "chronic_flag"
    ).distinct()
    diagnoses = lookup_join(
        _get_patient_diseases(tables.medical),
        count_by_key(disease_flags, "disease_name", "flags"),
        ["disease_name"],
    )
    patient_counts = count_by_key(tables.patients, "patient_id", "patient_rows")
    doctor_counts = count_by_key(tables.doctors, "doctor_id", "doctor_rows")
    visits = _aggregate_visits(tables, doctor_counts, calendar, ids_repeat=True)
    return _join_diagnoses(visits, patient_counts, diagnoses).selectExpr(
        *FACT_KEY,
        *MEASURES,
        "patient_rows * doctor_rows * coalesce(flags, 1) AS copies",
    )


def allocate_revenue(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Split each patient-day's billing evenly over its fact rows, to the cent.

    The remainder goes to the row with the smallest doctor id and disease name. A patient-day has
    one row per doctor and disease combination, so both are counted before the fan-out.
    """

    def with_count_and_min(
        df: DataFrame, group_keys: Sequence[str], column: str
    ) -> DataFrame:
        group_stats = df.groupBy(*group_keys).agg(
            count(column).alias(f"{column}s"), F.min(column).alias(f"first_{column}")
        )
        return lookup_join(df, group_stats, group_keys)

    visits = _aggregate_visits(
        validated, validated.doctors.select("doctor_id"), calendar
    )
    visits = with_count_and_min(visits, PATIENT_DAY_KEY, "doctor_id")
    diseases = with_count_and_min(
        _get_patient_diseases(validated.medical), ["patient_id"], "disease_name"
    )
    return (
        _join_diagnoses(visits, validated.patients.select("patient_id"), diseases)
        .selectExpr(
            "*",
            "doctor_ids * coalesce(disease_names, 1) AS shares",
            "bigint(billing_amount * 100) AS cents",
            "doctor_id = first_doctor_id AND disease_name <=> first_disease_name AS is_first",
        )
        .selectExpr(
            *FACT_KEY,
            "billing_amount",
            "shares",
            f"CAST((cents div shares + if(is_first, cents % shares, 0)) * 0.01 AS {MONEY_TYPE})"
            " AS allocated_amount",
        )
    )


def allocate_revenue_to_visits(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute the `allocate_revenue` totals per visit without generating a row per disease."""
    disease_counts = (
        _get_patient_diseases(validated.medical).groupBy("patient_id").count()
    )
    patients = validated.patients.join(disease_counts, "patient_id", "left").selectExpr(
        "patient_id", "coalesce(count, 1) AS diseases"
    )
    visits = _aggregate_visits(
        validated, validated.doctors.select("doctor_id"), calendar
    )
    aggregations = {"doctors": count("*"), "first_doctor": F.min("doctor_id")}
    visits_with_totals = with_group_totals(
        visits, PATIENT_DAY_KEY, "doctor_id", **aggregations
    )
    visits_with_shares = lookup_join(
        visits_with_totals, patients, ["patient_id"]
    ).selectExpr(
        "*", "doctors * diseases AS shares", "bigint(billing_amount * 100) AS cents"
    )
    allocated_cents = "(cents div shares) * diseases + if(doctor_id = first_doctor, cents % shares, 0)"
    return visits_with_shares.selectExpr(
        *VISIT_KEY,
        f"CAST(({allocated_cents}) * 0.01 AS {MONEY_TYPE}) AS allocated_amount",
    )


def find_affected_patients(
    validated: ValidatedTables, merged_rows: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Find patients whose fact rows may have changed after merging `merged_rows` into `validated`."""

    def get_patient_ids(df: DataFrame) -> DataFrame:
        if "patient_id" not in df.columns:
            df = lookup_join(
                validated.appointments,
                df.select("doctor_id"),
                ["doctor_id"],
                "left_semi",
            )
        return df.select("patient_id")

    return union_all(map(get_patient_ids, merged_rows.values())).distinct()


def filter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    return lookup_join(df, patients, ["patient_id"], "left_semi")


def filter_validated_by_patients(
    validated: ValidatedTables, patients: DataFrame
) -> ValidatedTables:
    """Filter the validated tables to the inputs for the given patients' fact rows."""
    return ValidatedTables._make(
        filter_by_patients(df, patients) if "patient_id" in df.columns else df
        for df in validated
    )


def _aggregate_visits(
    validated: ValidatedTables,
    doctors: DataFrame,
    calendar: Calendar,
    ids_repeat: bool = False,
) -> DataFrame:
    """Aggregate measures by patient, doctor and calendar day, with one row per match in `doctors`.

    The billing amount is 0 if there are no bills, and null if it overflows its type. A single
    shuffle by patient and day serves both the aggregation and the billing join, and spreads a
    skewed patient id across partitions. Queries that read no amount skip the billing scan.
    """
    appointment_count = count_distinct("appointment_id") if ids_repeat else count("*")
    visits = (
        validated.appointments.filter(calendar.covers("appointment_date"))
        .withColumn("date_sk", date_key("appointment_date"))
        .withColumn("missed", col("status") == NO_SHOW)
        .repartition(*PATIENT_DAY_KEY)
        .groupBy(*VISIT_KEY)
        .agg(
            appointment_count.alias("appointment_count"),
            count_if("missed").alias("no_show_count"),
        )
    )
    daily_billing = (
        validated.billing.filter(calendar.covers("billing_date"))
        .groupBy("patient_id", date_key("billing_date").alias("date_sk"))
        .agg(F.sum("amount").alias("total"))
    )
    visits_with_billing = visits.join(
        daily_billing, list(PATIENT_DAY_KEY), "left"
    ).withColumn("billing_amount", zeroifnull("total").try_cast(MONEY_TYPE))
    return lookup_join(
        visits_with_billing.selectExpr(*VISIT_KEY, *MEASURES), doctors, ["doctor_id"]
    )


def _get_patient_diseases(medical: DataFrame) -> DataFrame:
    return medical.selectExpr("patient_id", "disease AS disease_name").distinct()


def _join_diagnoses(
    visits: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    materialize: Materialize | None = None,
) -> DataFrame:
    """Expand each visit of a known patient to one row per diagnosis, or one row if there are none.

    With `materialize`, Spark knows how small the set of skewed keys is before it shuffles the
    visits to look them up.
    """
    maybe_materialize = materialize or (lambda df: df)
    diagnoses = maybe_materialize(diagnoses)
    patient_diagnoses = patients.join(diagnoses, "patient_id", "left")
    skewed_keys = maybe_materialize(
        diagnoses.groupBy("patient_id")
        .count()
        .filter(f"count > {_DIAGNOSIS_SKEW_THRESHOLD}")
    )
    return salted_join(
        visits, patient_diagnoses, "patient_id", skewed_keys, ["doctor_id", "date_sk"]
    )
