"""Queries that merge, rebuild and repair the dimension tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import DOCTORS, MEDICAL, PATIENTS
from wardhouse.jobs.repair import repair_dimensions
from wardhouse.jobs.star import DIMENSION_TABLES, Dimensions
from wardhouse.operators.keys import with_surrogate_keys
from wardhouse.plans import dimensions
from wardhouse.queries.inputs import RUN_AT, create_scratch_store, validated
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import DIM_DIAGNOSIS, DIM_DOCTOR, DIM_PATIENT, DIM_PATIENT_HISTORY


def dim_patient_merge(
    spark: SparkSession, data_dir: str, as_of: date = RUN_AT.date()
) -> DataFrame:
    """Run an SCD Type 2 merge on the patient dimension, tracking city and age changes."""
    existing = ExtractReader(spark, data_dir).prior(DIM_PATIENT)
    merged = dimensions.merge_patients(
        existing, validated(spark, data_dir, PATIENTS), as_of
    )
    return create_scratch_store(spark).replace(DIM_PATIENT, merged)


def dim_doctor_merge(
    spark: SparkSession, data_dir: str, as_of: date = RUN_AT.date()
) -> DataFrame:
    """Run an SCD Type 2 merge on the doctor dimension, tracking specialization changes."""
    existing = ExtractReader(spark, data_dir).prior(DIM_DOCTOR)
    merged = dimensions.merge_doctors(
        existing, validated(spark, data_dir, DOCTORS), as_of
    )
    return create_scratch_store(spark).replace(DIM_DOCTOR, merged)


def dim_diagnosis_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new diseases into the diagnosis dimension."""
    existing = ExtractReader(spark, data_dir).prior(DIM_DIAGNOSIS)
    merged = dimensions.merge_diagnoses(existing, validated(spark, data_dir, MEDICAL))
    return create_scratch_store(spark).replace(DIM_DIAGNOSIS, merged)


def dim_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full patient history as if the dimension had been loaded after every batch."""
    versions = dimensions.patient_versions(ExtractReader(spark, data_dir).raw(PATIENTS))
    return create_scratch_store(spark).replace(
        DIM_PATIENT_HISTORY, with_surrogate_keys(versions, "patient_sk")
    )


def repair_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the existing dimensions and map each old surrogate key to the surviving key."""
    prior_dims = Dimensions(
        *map(ExtractReader(spark, data_dir).prior, DIMENSION_TABLES)
    )
    with create_scratch_store(spark).transaction() as transaction:
        return repair_dimensions(transaction, prior_dims)
