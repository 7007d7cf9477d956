"""Tests for query plan properties that only matter at scale and that other tests would miss."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import to_multiset, get_physical_plan, rows, validated
from wardhouse.feeds import APPOINTMENTS, PATIENTS
from wardhouse.operators.joins import lookup_join
from wardhouse.plans import facts, kpis, live, operations
from wardhouse.queries.facts import fact_without_diagnosis
from wardhouse.queries.inputs import load_validated_tables, raw_feeds
from wardhouse.queries.kpis import kpi_noshows
from wardhouse.queries.monitoring import ingest_status
from wardhouse.queries.reports import top_no_show_doctors
from wardhouse.settings import AnomalyLimits
from wardhouse.tables import DOCTOR_DAYS


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, small_extract
):
    plan = get_physical_plan(load_validated_tables(spark, small_extract).patients)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_key_filter_is_pushed_down_to_both_sides_of_lookup_join(
    spark, small_extract, how
):
    appointments, patients = raw_feeds(
        spark, small_extract, APPOINTMENTS, PATIENTS
    ).values()
    joined = lookup_join(
        appointments, patients.select("patient_id", "city"), ["patient_id"], how
    )
    assert (
        get_physical_plan(joined.filter("patient_id = 'P1'")).count(
            "EqualTo(patient_id,P1)"
        )
        == 2
    )


def test_existence_check_scans_only_id_columns(spark, small_extract):
    scans = get_scanned_columns(fact_without_diagnosis(spark, small_extract))
    assert len(scans) == 4
    assert {"patient_id"} in scans
    assert {"doctor_id"} in scans


def test_unused_tables_and_columns_are_pruned(spark, small_extract):
    assert not any(
        "billing_id" in scan
        for scan in get_scanned_columns(kpi_noshows(spark, small_extract))
    )
    assert not any(
        "content" in scan
        for scan in get_scanned_columns(ingest_status(spark, small_extract))
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, small_extract):
    appointments = load_validated_tables(spark, small_extract).appointments
    alerts = live.overload_alerts(
        DOCTOR_DAYS.empty(spark), appointments, AnomalyLimits()
    )
    for ranked in (alerts, top_no_show_doctors(spark, small_extract)):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(ranked))


@pytest.fixture
def crowded_patient(spark):
    """Build one patient with 200,000 visits and 200,000 diseases, too many pairs to materialize."""
    base_df = spark.range(200_000).select(
        lit("P1").alias("patient_id"), expr("string(id) AS n")
    )
    return validated(
        spark,
        patients=[("P1", None, None, None, None)],
        billing=[("B1", "P1", "2025-03-07", "70")],
    )._replace(
        doctors=base_df.selectExpr("n AS doctor_id", "'GENERAL' AS specialization"),
        appointments=base_df.selectExpr(
            "patient_id",
            "n AS doctor_id",
            "DATE '2025-03-07' AS appointment_date",
            "n AS status",
        ),
        medical=base_df.selectExpr("patient_id", "n AS disease"),
    )


def test_views_avoid_join_fanout_between_visits_and_diseases(crowded_patient):
    totals = kpis.patient_360(kpis.build_transient_star(crowded_patient))
    assert rows(totals, "total_visits") == to_multiset([(200_000**2,)])


def test_revenue_by_specialization_avoids_disease_fanout(crowded_patient):
    allocated = facts.allocate_revenue_to_visits(crowded_patient)
    totals = operations.compute_revenue_by_specialization(
        allocated, crowded_patient.doctors
    )
    assert rows(totals) == to_multiset([("GENERAL", 2025, 3, 70)])
