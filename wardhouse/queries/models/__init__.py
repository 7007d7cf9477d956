"""Queries that train models on the extract's earlier rows and score its later rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.feeds import PATIENTS
from wardhouse.models import bill_amount, demand, linkage, no_show, segments
from wardhouse.queries.inputs import load_validated_tables
from wardhouse.settings import Calendar
from wardhouse.sources.extract import ExtractReader
from wardhouse.sources.scratch import materialize

_SCORING_START_DATE = date(2026, 1, 1)


def no_show_model(
    spark: SparkSession, data_dir: str, score_from: date = _SCORING_START_DATE
) -> DataFrame:
    """Train on appointments before `score_from` and predict no-show probability for the rest."""
    validated = load_validated_tables(spark, data_dir)
    labelled = no_show.get_labelled_appointments(
        validated.appointments, validated.patients, validated.doctors
    )
    labelled = materialize(labelled, "appointments")
    is_holdout = col("appointment_date") >= score_from
    model = no_show.NoShowModel.fit(labelled.filter(~is_holdout))
    return model.score(labelled.filter(is_holdout)).select(
        "appointment_id", "no_show", "probability"
    )


def bill_amount_model(
    spark: SparkSession, data_dir: str, score_from: date = _SCORING_START_DATE
) -> DataFrame:
    """Train on bills before `score_from`; predict amounts and flag high outliers for the rest."""
    validated = load_validated_tables(spark, data_dir)
    features = bill_amount.build_charge_features(
        validated.billing, validated.appointments, validated.doctors
    )
    features = materialize(features, "bills")
    is_holdout = col("billing_date") >= score_from
    model = bill_amount.BillAmountModel.fit(features.filter(~is_holdout))
    return model.score(features.filter(is_holdout)).select(
        "billing_id", "amount", "expected_amount", "unusual"
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four segments by visits, no-shows, billing and diseases."""
    return segments.with_segments(
        segments.patient_measures(load_validated_tables(spark, data_dir))
    )


def appointment_demand_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily appointments per specialization for the calendar's held-out final days."""
    validated = load_validated_tables(spark, data_dir)
    calendar = Calendar()
    training_period = Calendar(calendar.start, calendar.days - horizon_days)
    return demand.forecast(
        demand.aggregate_daily_demand(validated.appointments, validated.doctors),
        training_period,
        horizon_days,
    )


def keyless_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching patient, with a confidence score, for each row without an id."""
    return linkage.suggest_patients(ExtractReader(spark, data_dir).raw(PATIENTS))
