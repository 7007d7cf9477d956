"""KPI queries. Each loads the star schema from the extract, then publishes and reads its view."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.jobs.star import load_star, read_dimensions, read_star
from wardhouse.plans.kpis import publish_views
from wardhouse.queries.inputs import RUN_AT, load_validated_tables, create_scratch_store


def kpi_patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, revenue, no-shows and no-show rate per patient."""
    return _query_kpi_view(spark, data_dir, "kpi_patient_360")


def kpi_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each patient as high, medium or low risk based on visits and revenue."""
    return _query_kpi_view(spark, data_dir, "kpi_risk_index")


def kpi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month in chronological order."""
    return _query_kpi_view(spark, data_dir, "kpi_revenue")


def kpi_noshows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctor names by no-show rate."""
    return _query_kpi_view(spark, data_dir, "kpi_noshows")


def kpi_patient_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient name, appointments and billing for each fact row."""
    return _query_kpi_view(spark, data_dir, "kpi_patient_detail")


def kpi_billing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient name and billing risk (high or low) for each fact row."""
    return _query_kpi_view(spark, data_dir, "kpi_billing_risk")


def kpi_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal revenue by month of year, aggregated across all years."""
    return _query_kpi_view(spark, data_dir, "kpi_revenue_by_month")


def kpi_missed_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed appointments per doctor name."""
    return _query_kpi_view(spark, data_dir, "kpi_missed_by_doctor")


def _query_kpi_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    store = create_scratch_store(spark)
    validated = load_validated_tables(spark, data_dir)
    with store.transaction() as transaction:
        load_star(transaction, read_dimensions(transaction), validated, RUN_AT.date())
    publish_views(read_star(store.snapshot()), names=[view_name])
    return spark.table(view_name)
