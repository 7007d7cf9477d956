"""Reports for scheduling, billing and clinical staff."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import APPOINTMENTS, BILLING, DOCTORS, MEDICAL, PATIENTS
from wardhouse.plans import clinical, facts, networks, operations
from wardhouse.plans.dimensions import calendar_days, patient_versions
from wardhouse.queries.inputs import load_validated_tables, validated
from wardhouse.settings import Calendar
from wardhouse.sources.extract import ExtractReader


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients booked more than once on the same day."""
    return operations.find_schedule_conflicts(validated(spark, data_dir, APPOINTMENTS))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that duplicate another bill's patient, date and amount under a different ID."""
    return operations.find_duplicate_charges(validated(spark, data_dir, BILLING))


def unbilled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed appointments with no bill in the following two weeks."""
    return operations.find_unbilled_visits(
        validated(spark, data_dir, APPOINTMENTS), validated(spark, data_dir, BILLING)
    )


def specialization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up appointment, patient and no-show counts by specialization, year and month."""
    return operations.build_specialization_rollup(
        validated(spark, data_dir, APPOINTMENTS), validated(spark, data_dir, DOCTORS)
    )


def top_no_show_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five doctors with the highest no-show rate per specialization and year."""
    return operations.find_top_no_show_doctors(
        validated(spark, data_dir, APPOINTMENTS), validated(spark, data_dir, DOCTORS)
    )


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments, no-shows and doctors per calendar day, including inactive days."""
    visits = facts.build_fact_without_diagnosis(load_validated_tables(spark, data_dir))
    return operations.compute_daily_activity(visits, calendar_days(spark, Calendar()))


def revenue_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per specialization without the double counting in the KPI views."""
    tables = load_validated_tables(spark, data_dir)
    return operations.compute_revenue_by_specialization(
        facts.allocate_revenue_to_visits(tables), tables.doctors
    )


def appointments_with_patient_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each appointment to the patient version valid on its date (point-in-time join)."""
    versions = patient_versions(ExtractReader(spark, data_dir).raw(PATIENTS))
    return clinical.with_patient_version(
        validated(spark, data_dir, APPOINTMENTS), versions
    )


def disease_prevalence_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient counts, chronic and severe cases, and prevalence per city and disease."""
    return clinical.compute_disease_prevalence(
        validated(spark, data_dir, PATIENTS), validated(spark, data_dir, MEDICAL)
    )


def inpatient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each inpatient admission is followed by a readmission within 30 days."""
    return clinical.flag_readmissions(validated(spark, data_dir, APPOINTMENTS))


def disease_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of diseases that co-occur in the same patients, with their lift."""
    return clinical.compute_disease_cooccurrence(validated(spark, data_dir, MEDICAL))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs that are duplicate registrations of the same person."""
    return networks.resolve_patient_identities(
        ExtractReader(spark, data_dir).raw(PATIENTS)
    )


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by the strength of inbound patient flow from other doctors."""
    return networks.rank_doctors_by_referrals(
        validated(spark, data_dir, APPOINTMENTS), validated(spark, data_dir, DOCTORS)
    )
