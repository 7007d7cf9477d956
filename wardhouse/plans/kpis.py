"""The KPI views over the star.

They sum fact rows as they are, so a visit counts once per disease of its patient and a day's
bills once per doctor seen. Each view totals the fact per key before it joins a dimension, which
leaves one row of even the busiest doctor or patient to shuffle.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first, expr, when

from wardhouse.functions.measures import REVENUE_TYPE, percentage
from wardhouse.operators.joins import lookup_join
from wardhouse.plans.cleaning import ValidatedTables
from wardhouse.plans.dimensions import calendar_days
from wardhouse.plans.facts import fact_by_business_keys, aggregate_fact_over_diagnoses
from wardhouse.settings import Calendar, RiskBands


class StarSchema(NamedTuple):
    """The fact and the dimensions that the views join it to.

    `summary` is a coarser table with the same sums as the fact. Views that only sum prefer it.
    """

    fact: DataFrame
    dim_patient: DataFrame
    dim_doctor: DataFrame
    dim_date: DataFrame
    summary: DataFrame | None = None


def build_transient_star(
    validated: ValidatedTables, calendar: Calendar = Calendar()
) -> StarSchema:
    """The star of a single load, for reporting without a stored warehouse.

    After one load every id has exactly one version, so the id can be its own key.
    """
    keys = {
        "patient_id": "patient_sk",
        "doctor_id": "doctor_sk",
        "disease_name": "diagnosis_sk",
    }
    return StarSchema(
        fact=fact_by_business_keys(validated, calendar).withColumnsRenamed(keys),
        dim_patient=validated.patients.withColumn("patient_sk", col("patient_id")),
        dim_doctor=validated.doctors.withColumn("doctor_sk", col("doctor_id")),
        dim_date=calendar_days(validated.patients.sparkSession, calendar),
        summary=aggregate_fact_over_diagnoses(validated, calendar).withColumnsRenamed(
            keys
        ),
    )


def patient_360(star: StarSchema) -> DataFrame:
    """Visits (missed ones included), revenue and no-shows per patient."""
    return _aggregate_by_dimension(
        star, star.dim_patient, "patient_sk", "patient_id", "name"
    ).select(
        "patient_id",
        "name",
        col("visits").alias("total_visits"),
        col("revenue").alias("total_revenue"),
        col("missed").alias("total_no_shows"),
        percentage("missed", "visits").alias("no_show_rate"),
    )


def risk_index(star: StarSchema, bands: RiskBands = RiskBands()) -> DataFrame:
    """Each patient's risk band by visits and revenue."""
    visits = col("visits")
    revenue = col("revenue")
    level = (
        when(
            (visits > bands.high_above_visits) | (revenue > bands.high_above_revenue),
            "HIGH",
        )
        .when(visits >= bands.medium_from_visits, "MEDIUM")
        .otherwise("LOW")
    )
    totals = _aggregate_by_dimension(
        star, star.dim_patient, "patient_sk", "patient_id", "name"
    )
    return totals.select("patient_id", "name", level.alias("risk_level"))


def revenue(star: StarSchema) -> DataFrame:
    """Revenue per calendar month, in date order."""
    totals = _aggregate_by_dimension(star, star.dim_date, "date_sk", "year", "month")
    return totals.selectExpr("year", "month", "revenue AS total_revenue").orderBy(
        "year", "month"
    )


def noshows(star: StarSchema) -> DataFrame:
    """No-show rate per doctor name, highest first. Namesakes are counted together."""
    return (
        _aggregate_by_dimension(star, star.dim_doctor, "doctor_sk", "doctor_name")
        .select(
            "doctor_name",
            col("visits").alias("total_appointments"),
            "missed",
            percentage("missed", "visits").alias("no_show_rate"),
        )
        .orderBy(desc_nulls_first("no_show_rate"), "doctor_name")
    )


def patient_detail(star: StarSchema) -> DataFrame:
    """Every fact row with its patient's name."""
    names = star.dim_patient.select("patient_sk", "name")
    return lookup_join(star.fact, names, ["patient_sk"]).select(
        "name", "appointment_count", "billing_amount"
    )


def billing_risk(star: StarSchema, bands: RiskBands = RiskBands()) -> DataFrame:
    """Every fact row as a high or low billing risk, with its patient's name."""
    risk = when(col("billing_amount") > bands.high_above_day_billing, "HIGH").otherwise(
        "LOW"
    )
    return patient_detail(star).select("name", risk.alias("risk"))


def revenue_by_month(star: StarSchema) -> DataFrame:
    """Revenue per month of the year, all years together."""
    totals = _aggregate_by_dimension(star, star.dim_date, "date_sk", "month")
    return totals.selectExpr("month", "revenue AS rev")


def missed_by_doctor(star: StarSchema) -> DataFrame:
    """Missed appointments per doctor name."""
    totals = _aggregate_by_dimension(star, star.dim_doctor, "doctor_sk", "doctor_name")
    return totals.select("doctor_name", "missed")


def publish_views(
    star: StarSchema, bands: RiskBands = RiskBands(), names: Iterable[str] | None = None
) -> None:
    """Make the named KPI views, or all of them, available to SQL in the star's session."""
    views = {
        "kpi_patient_360": patient_360,
        "kpi_risk_index": partial(risk_index, bands=bands),
        "kpi_revenue": revenue,
        "kpi_noshows": noshows,
        "kpi_patient_detail": patient_detail,
        "kpi_billing_risk": partial(billing_risk, bands=bands),
        "kpi_revenue_by_month": revenue_by_month,
        "kpi_missed_by_doctor": missed_by_doctor,
    }
    for name in names or views:
        views[name](star).createOrReplaceTempView(name)


def _aggregate_by_dimension(
    star: StarSchema, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """`visits`, `missed` and `revenue` per combination of the dimension's attributes."""
    fact = star.fact if star.summary is None else star.summary
    measures = fact.selectExpr(
        key,
        "appointment_count AS visits",
        "no_show_count AS missed",
        "billing_amount AS revenue",
    )
    sums = [
        expr("sum(visits) AS visits"),
        expr("sum(missed) AS missed"),
        expr(f"CAST(sum(revenue) AS {REVENUE_TYPE}) AS revenue"),
    ]
    return (
        measures.groupBy(key)
        .agg(*sums)
        .join(dimension, key)
        .groupBy(*attributes)
        .agg(*sums)
    )
