"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import expr

from tests.support import to_multiset, run_reference_sql, frame, get_physical_plan, rows
from wardhouse.plans import estimates
from wardhouse.queries.estimates import (
    approx_bill_quantiles,
    approx_distinct_patients,
    approx_dominant_ids,
)


def test_distinct_patient_counts_are_within_error_bound(spark, any_extract):
    exact = {
        row[:4]: row[4]
        for row in run_reference_sql("exact_distinct_patients", any_extract).fetchall()
    }
    estimated = {
        row[:4]: row[4]
        for row in approx_distinct_patients(spark, any_extract).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(3, 0.05 * count)
        for group, count in exact.items()
    )


def test_large_monthly_sketches_roll_up_to_year_without_double_counting(spark):
    appointments = spark.range(600_000).selectExpr(
        "string(id % 100003) AS patient_id",
        "'D1' AS doctor_id",
        "make_date(2025, 1 + id % 12, 1) AS appointment_date",
    )
    doctors = frame(
        spark, "doctor_id string, specialization string", [("D1", "Urology")]
    )
    sketches = estimates.build_monthly_patient_sketches(appointments, doctors)
    results = estimates.estimate_distinct_patients(sketches).collect()
    assert len(results) == 13
    for row in results:
        exact_count = 100_003 if row.month is None else 50_000
        assert abs(row.approx_patients - exact_count) <= 0.05 * exact_count


def test_bill_quantiles_are_within_rank_error_bound(spark, any_extract):
    amounts = defaultdict(list)
    charges = (
        run_reference_sql("clean_billing", any_extract)
        .filter("amount > 0")
        .order("amount")
    )
    for day, amount in charges.project("billing_date, amount").fetchall():
        amounts[day.year, day.month].append(amount)
    monthly_quantiles = approx_bill_quantiles(spark, any_extract).collect()
    assert {row[:2]: row.bills for row in monthly_quantiles} == {
        key: len(bills) for key, bills in amounts.items()
    }
    for row in monthly_quantiles:
        tolerance = 0.002 * row.bills + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts[row[:2]], estimate) + 1
            max_rank = bisect_right(amounts[row[:2]], estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.bills <= max_rank + tolerance


def test_quantiles_are_within_error_bound_for_high_volume_month(spark):
    bills = spark.range(1, 500_001).selectExpr(
        "DATE '2025-03-07' AS billing_date", "double(id) AS amount"
    )
    row = estimates.estimate_bill_percentiles(bills).first()
    assert all(
        abs(row[f"p{percent}"] - 5_000 * percent) <= 1_000 for percent in (50, 90, 99)
    )


def test_finds_heavy_hitter_in_high_cardinality_column(spark):
    value_expr = "if(id % 200 = 0, 'enough', if(id % 400 = 1, 'too rare', string(id)))"
    df = (
        spark.range(200_000)
        .select(expr(value_expr).alias("v"))
        .union(frame(spark, "v string", [(None,)]))
    )
    assert rows(estimates.find_heavy_hitters(df, ["v"])) == to_multiset(
        [("v", "enough", 1_000, 200_000)]
    )


def test_heavy_hitter_detection_ignores_nulls(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 4000 = 0 THEN 'enough' WHEN id % 20 = 0 THEN string(id) END AS sparse",
        "string(NULL) AS empty",
    )
    heavy_hitters = estimates.find_heavy_hitters(df, ["sparse", "empty"])
    assert rows(heavy_hitters) == to_multiset([("sparse", "enough", 100, 20_000)])


def test_dominant_ids_query_uses_two_scans_for_all_columns(spark, small_extract):
    assert (
        get_physical_plan(approx_dominant_ids(spark, small_extract)).count("FileScan")
        == 2
    )
