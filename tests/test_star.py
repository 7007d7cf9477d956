"""Tests for the fact table, KPI views and anomaly rules on manually verified synthetic data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, to_multiset, raw, rows, validated
from wardhouse.feeds import FEEDS
from wardhouse.jobs import star
from wardhouse.plans import facts, kpis
from wardhouse.plans.cleaning import validate_keeping_duplicates
from wardhouse.queries.inputs import raw_feeds
from wardhouse.queries.kpis import kpi_noshows, kpi_revenue
from wardhouse.settings import Calendar
from wardhouse.tables import FACT_BY_BUSINESS_KEYS

DAY = "2025-03-07"
DOCTORS = [("D1", "Dr Orn", "Urology"), ("D2", "Dr Orn", "Oncology")]


def patient(key):
    return key, f"Name {key}", "F", "40", "Velmora"


def visit(key, patient_id, doctor_id="D1", day=DAY, status="COMPLETED"):
    return str(key), patient_id, doctor_id, day, status, "OUTPATIENT"


@pytest.fixture
def busy_day(spark):
    """Build a patient with two diseases who sees two doctors and gets two bills on one day."""
    return validated(
        spark,
        patients=[patient("P1")],
        doctors=DOCTORS,
        appointments=[
            visit(1, "P1"),
            visit(2, "P1", status="NO_SHOW"),
            visit(3, "P1", "D2"),
            visit(4, "P1", "unknown"),
            visit(5, "unknown"),
            visit(6, "P1", day="2026-09-27"),
        ],
        billing=[
            ("B1", "P1", DAY, "60"),
            ("B2", "P1", DAY, "40.6"),
            ("B3", "P1", "2025-03-08", "9"),
        ],
        medical=[
            (f"R{n}", "P1", disease, "LOW", "NO")
            for n, disease in enumerate(["Flu", "Flu", "Gout"])
        ],
    )


def test_fact_repeats_measures_per_disease_and_bills_per_doctor(busy_day):
    assert rows(facts.fact_by_business_keys(busy_day)) == to_multiset(
        ("P1", doctor, 20250307, disease, appointment_count, no_show_count, 101)
        for doctor, appointment_count, no_show_count in [("D1", 2, 1), ("D2", 1, 0)]
        for disease in ("Flu", "Gout")
    )


def test_extended_calendar_includes_later_appointments(busy_day):
    assert (20260927,) in rows(
        facts.build_fact_without_diagnosis(busy_day, Calendar(days=1_001)), "date_sk"
    )


def test_views_sum_repeated_measures_and_group_doctors_by_name(spark, busy_day):
    kpis.publish_views(kpis.build_transient_star(busy_day))
    assert rows(spark.sql("SELECT * FROM kpi_noshows")) == to_multiset(
        [("Dr Orn", 6, 2, Decimal("33.33"))]
    )
    assert rows(spark.sql("SELECT * FROM kpi_revenue")) == to_multiset([(2025, 3, 404)])


@pytest.mark.parametrize(
    ("amount", "shares"),
    [("1", ["0.34", "0.33", "0.33"]), ("-2", ["-0.68", "-0.66", "-0.66"])],
)
def test_allocation_assigns_rounding_remainder_to_first_row(spark, amount, shares):
    tables = validated(
        spark,
        patients=[patient("P1")],
        doctors=DOCTORS,
        appointments=[visit(1, "P1")],
        billing=[("B1", "P1", DAY, amount)],
        medical=[(disease, "P1", disease, "LOW", "NO") for disease in "abc"],
    )
    allocated = facts.allocate_revenue(tables)
    expected = zip("abc", map(Decimal, shares))
    assert rows(allocated, "disease_name", "allocated_amount") == to_multiset(expected)


def test_risk_band_boundaries(spark):
    cases = {
        "P1": (3, 5_000, "LOW", "LOW"),
        "P2": (4, 5_001, "MEDIUM", "HIGH"),
        "P3": (8, 10_000, "MEDIUM", "HIGH"),
        "P4": (9, -1, "HIGH", "LOW"),
        "P5": (1, 10_001, "HIGH", "HIGH"),
        "P6": (1, 10**10, "LOW", "LOW"),
    }
    tables = validated(
        spark,
        patients=list(map(patient, cases)),
        doctors=DOCTORS,
        appointments=[
            visit((key, n), key) for key, case in cases.items() for n in range(case[0])
        ],
        billing=[(key, key, DAY, str(case[1])) for key, case in cases.items()],
    )
    star_schema = kpis.build_transient_star(tables)
    assert rows(kpis.risk_index(star_schema)) == to_multiset(
        (key, f"Name {key}", case[2]) for key, case in cases.items()
    )
    assert rows(kpis.billing_risk(star_schema)) == to_multiset(
        (f"Name {key}", case[3]) for key, case in cases.items()
    )


def test_ranked_views_are_sorted(spark, small_extract):
    months = [
        (row.year, row.month) for row in kpi_revenue(spark, small_extract).collect()
    ]
    rates = [row.no_show_rate for row in kpi_noshows(spark, small_extract).collect()]
    assert months == sorted(months)
    assert rates == sorted(rates, reverse=True)


def test_load_without_deduplication_matches_computed_duplicate_counts(spark, store):
    rows_by_feed = {
        "patients": [patient("P1")] * 2,
        "doctors": DOCTORS * 3,
        "appointments": [visit(1, "P1", status="NO_SHOW")] * 2,
        "billing": [("B1", "P1", DAY, "70")] * 2,
        "medical": [("R1", "P1", "Flu", "LOW", flag) for flag in ("YES", "NO")],
    }
    tables = validate_keeping_duplicates(
        {feed: raw(spark, feed, *rows_by_feed[feed.name]) for feed in FEEDS}
    )
    with store.transaction() as transaction:
        empty_dims = star.read_dimensions(transaction)
        star.load_star(
            transaction, empty_dims, tables, date(2027, 1, 1), keep_duplicates=True
        )

    fact_row = ("P1", "D1", 20250307, "Flu", 1, 2, 140)
    stored_fact = FACT_BY_BUSINESS_KEYS.conform(
        star.read_denormalized_fact(store.snapshot())
    )
    assert rows(stored_fact) == to_multiset([fact_row] * 12)
    assert rows(facts.build_fact_with_duplicate_counts(tables)) == to_multiset(
        [(*fact_row, 12)]
    )
