"""Star schema stage: update the dimensions, then load the fact table with their surrogate keys."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardhouse.feeds import Feed
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.keys import (
    with_surrogate_keys,
    with_incremental_surrogate_keys,
)
from wardhouse.operators.merge import find_changed_groups
from wardhouse.operators.scd import merge_versions
from wardhouse.plans import dimensions
from wardhouse.plans.cleaning import ValidatedTables
from wardhouse.plans.facts import (
    build_fact_by_surrogate_keys,
    filter_validated_by_patients,
    filter_by_patients,
)
from wardhouse.plans.kpis import StarSchema
from wardhouse.session import run_in_parallel
from wardhouse.settings import Calendar
from wardhouse.sources.store import Snapshot, Transaction
from wardhouse.tables import (
    DIM_DATE,
    DIM_DIAGNOSIS,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_HEALTHCARE,
)

DIMENSION_TABLES = (DIM_PATIENT, DIM_DOCTOR, DIM_DIAGNOSIS)


class Dimensions(NamedTuple):
    """One DataFrame for each table in `DIMENSION_TABLES`."""

    patient: DataFrame
    doctor: DataFrame
    diagnosis: DataFrame


def read_dimensions(snapshot: Snapshot) -> Dimensions:
    return Dimensions(*map(snapshot.read, DIMENSION_TABLES))


def read_star(snapshot: Snapshot) -> StarSchema:
    return StarSchema(
        *map(snapshot.read, (FACT_HEALTHCARE, DIM_PATIENT, DIM_DOCTOR, DIM_DATE))
    )


def read_stored_calendar(snapshot: Snapshot) -> Calendar | None:
    """Return the calendar used to build the stored fact table, if any."""
    if DIM_DATE.name not in snapshot.marks:
        return None
    start, days = snapshot.marks[DIM_DATE.name].split()
    return Calendar(date.fromisoformat(start), int(days))


def load_star(
    transaction: Transaction,
    existing_dims: Dimensions,
    validated: ValidatedTables,
    as_of: date,
    calendar: Calendar = Calendar(),
    keep_duplicates: bool = False,
) -> None:
    """Merge the validated tables into `existing_dims`, write the results and load the fact table.

    Use `keep_duplicates` for an initial load from `validate_keeping_duplicates`. It reproduces the
    star schema of a warehouse without deduplication, for reconciliation after a migration.
    """
    merged_dims = Dimensions(
        dimensions.merge_patients(existing_dims.patient, validated.patients, as_of),
        dimensions.merge_doctors(existing_dims.doctor, validated.doctors, as_of),
        dimensions.merge_diagnoses(
            existing_dims.diagnosis, validated.medical, unique=not keep_duplicates
        ),
    )
    write_tasks = [
        partial(transaction.replace, *args)
        for args in zip(DIMENSION_TABLES, merged_dims)
    ]
    run_in_parallel(transaction.spark, write_tasks)
    load_fact(transaction, validated, calendar, ids_repeat=keep_duplicates)


def merge_patient_batches(
    transaction: Transaction,
    feed: Feed,
    raw_patients: DataFrame,
    patients: DataFrame,
    min_date: date,
) -> DataFrame:
    """Return the patient dimension merged with the SCD versions from each batch of new raw rows.

    Immutable fields, such as gender, come from the validated `patients`, because they may have
    been loaded long before these rows. Start and end dates before `min_date` are clamped to it.
    """
    immutable_attrs = patients.select(feed.key, *feed.never_updated)
    versions = dimensions.patient_versions(raw_patients, feed).drop(*feed.never_updated)
    clamped_dates = {
        name: expr(f"if({name} < DATE '{min_date}', DATE '{min_date}', {name})")
        for name in ("start_date", "end_date")
    }
    versions = transaction.scratch.materialize(
        versions.withColumns(clamped_dates).join(immutable_attrs, feed.key)
    )
    return merge_versions(
        transaction.read(DIM_PATIENT), versions, dimensions.PATIENT_VERSIONING
    )


def load_fact(
    transaction: Transaction,
    validated: ValidatedTables,
    calendar: Calendar = Calendar(),
    affected_patients: DataFrame | None = None,
    ids_repeat: bool = False,
) -> None:
    """Overwrite the fact table, and the date dimension if the calendar is new or has changed.

    The dimensions are read back from storage, so every foreign key references a persisted row.
    If given, `affected_patients` must list every patient whose rows may have changed since the last
    load. With an unchanged calendar the load is then incremental: other patients' rows keep their
    keys, and buckets with no affected patients are not rewritten.
    """
    calendar_unchanged = read_stored_calendar(transaction) == calendar
    if not calendar_unchanged:
        transaction.replace(
            DIM_DATE, dimensions.calendar_days(transaction.spark, calendar)
        )
        transaction.mark(DIM_DATE.name, f"{calendar.start} {calendar.days}")
    if calendar_unchanged and affected_patients is not None:
        _update_fact_incrementally(transaction, validated, affected_patients, calendar)
    else:
        dims = read_dimensions(transaction)
        materialize = transaction.scratch.materialize
        fact = build_fact_by_surrogate_keys(
            validated, *dims, calendar, ids_repeat, materialize
        )
        if transaction.gathers_buckets:
            # Sort so that surrogate keys are deterministic if a task is retried mid-shuffle.
            fact = fact.sortWithinPartitions(*fact.columns)
        transaction.replace(FACT_HEALTHCARE, with_surrogate_keys(fact, "fact_sk"))


def find_changed_patient_keys(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each `patient_sk` whose fact rows differ between two snapshots, ignoring `fact_sk`."""
    old, new = [
        snapshot.read(FACT_HEALTHCARE).drop("fact_sk") for snapshot in (before, after)
    ]
    return find_changed_groups(old, new, "patient_sk")


def read_denormalized_fact(
    snapshot: Snapshot, patient_keys: DataFrame | None = None
) -> DataFrame:
    """Read the fact table joined to the business keys and main attributes of its dimensions.

    If `patient_keys` is given, return only the rows with a matching `patient_sk`.
    """
    patient, doctor, diagnosis = read_dimensions(snapshot)
    fact = snapshot.read(FACT_HEALTHCARE)
    if patient_keys is not None:
        fact, patient = [
            lookup_join(df, patient_keys, ["patient_sk"], "left_semi")
            for df in (fact, patient)
        ]
    fact = lookup_join(
        fact, patient.select("patient_sk", "patient_id", "age", "city"), ["patient_sk"]
    )
    fact = lookup_join(
        fact, doctor.select("doctor_sk", "doctor_id", "specialization"), ["doctor_sk"]
    )
    return lookup_join(fact, diagnosis, ["diagnosis_sk"], "left")


def _update_fact_incrementally(
    transaction: Transaction,
    validated: ValidatedTables,
    affected_patients: DataFrame,
    calendar: Calendar,
) -> None:
    patient, doctor, diagnosis = read_dimensions(transaction)
    # Materialize both DataFrames so Spark has size statistics to decide on a broadcast join.
    affected_patients = transaction.scratch.materialize(affected_patients)
    versions = transaction.scratch.materialize(
        filter_by_patients(patient, affected_patients)
    )
    buckets = transaction.buckets_of(FACT_HEALTHCARE, versions)
    unchanged = lookup_join(
        transaction.read(FACT_HEALTHCARE, buckets),
        versions,
        ["patient_sk"],
        "left_anti",
    )
    validated_subset = filter_validated_by_patients(validated, affected_patients)
    recomputed = build_fact_by_surrogate_keys(
        validated_subset,
        versions,
        doctor,
        diagnosis,
        calendar,
        materialize=transaction.scratch.materialize,
    )
    keyed = with_incremental_surrogate_keys(
        recomputed, transaction.read(FACT_HEALTHCARE), "fact_sk"
    )
    transaction.replace(FACT_HEALTHCARE, unchanged.unionByName(keyed), buckets)
