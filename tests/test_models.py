"""Tests for model accuracy on held-out data and behaviour on synthetic edge cases."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests import extracts
from tests.support import at, run_reference_sql, frame, raw, validated
from wardhouse.feeds import PATIENTS
from wardhouse.models import bill_amount, demand, linkage, no_show, segments
from wardhouse.queries import models
from wardhouse.settings import Calendar
from wardhouse.sources.extract import ExtractReader

SCORING_DATE = "DATE '2026-01-01'"
MEASURE_SCHEMA = "visits bigint, no_shows bigint, billed double, diseases bigint"


@pytest.fixture(params=["awkward_extract", "empty_extract"])
def odd_extract(request):
    return request.getfixturevalue(request.param)


def test_no_show_model_meets_auc_and_calibration_thresholds(spark, medium_extract):
    scored = models.no_show_model(spark, medium_extract).toPandas()
    positives = scored.no_show.sum()
    negatives = (~scored.no_show).sum()
    rank_sum = scored.probability.rank()[scored.no_show].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.62
    assert abs(scored.probability.mean() - scored.no_show.mean()) <= 0.03


def test_no_show_model_learns_from_visit_type_and_patient_history(spark):
    history = {
        ("unreliable", "OUTPATIENT"): ["NO_SHOW"] * 16 + ["COMPLETED"] * 4,
        ("reliable", "OUTPATIENT"): ["COMPLETED"] * 20,
        (None, "INPATIENT"): ["COMPLETED"] * 39 + ["NO_SHOW"],
    }
    visits = [
        (f"{patient}{n}", patient, None, "2025-03-07", status, visit_type)
        for (patient, visit_type), statuses in history.items()
        for n, status in enumerate(statuses)
    ]
    upcoming = [*history, ("stranger", "OUTPATIENT")]
    visits += [
        (f"{patient}", patient, None, "2026-03-06", "SCHEDULED", visit_type)
        for patient, visit_type in upcoming
    ]
    patients, doctors, appointments, *_ = validated(spark, appointments=visits)

    model = no_show.NoShowModel.fit(
        no_show.get_labelled_appointments(appointments, patients, doctors)
    )
    scheduled = no_show.with_features(
        appointments.where("status = 'SCHEDULED'"), patients, doctors
    )
    scores = {
        row.patient_id: row.probability for row in model.score(scheduled).collect()
    }
    assert scores["unreliable"] > scores["stranger"] > scores["reliable"] > scores[None]
    assert scores["stranger"] == pytest.approx(0.4, abs=0.05)


def test_every_held_out_appointment_is_scored(spark, odd_extract):
    scored = models.no_show_model(spark, odd_extract).collect()
    held_out = run_reference_sql("clean_appointments", odd_extract).filter(
        f"appointment_date >= {SCORING_DATE} AND status IN ('COMPLETED', 'NO_SHOW')"
    )
    assert sorted(row[:2] for row in scored) == sorted(
        held_out.project("appointment_id, status = 'NO_SHOW'").fetchall()
    )
    assert all(0 < row.probability < 1 for row in scored)


def test_held_out_labels_do_not_leak_into_models(spark, tmp_path_factory):
    def get_predictions(test_status: str, test_amount: str) -> list[float]:
        visits = [("2025-03-07", "NO_SHOW", "50"), ("2025-03-08", "COMPLETED", "900")]
        visits += [
            ("2026-03-07", test_status, "0"),
            ("2026-03-08", "SCHEDULED", test_amount),
        ]
        tables = {
            "raw_appointments": [
                (day, "P1", "D1", day, status, None, at(), "f")
                for day, status, _ in visits
            ],
            "raw_billing": [
                (day, "P1", day, amount, at(), "f") for day, _, amount in visits
            ],
        }
        extract = extracts.write(tmp_path_factory.mktemp("leak"), tables)
        return [
            model(spark, extract).first()[2]
            for model in (models.no_show_model, models.bill_amount_model)
        ]

    assert get_predictions("NO_SHOW", "10") == pytest.approx(
        get_predictions("COMPLETED", "99999")
    )


def test_bill_amount_model_outperforms_mean_baseline(spark, medium_extract):
    scored = models.bill_amount_model(spark, medium_extract).toPandas()
    training = run_reference_sql("clean_billing", medium_extract).filter(
        f"amount > 0 AND billing_date < {SCORING_DATE}"
    )
    ((mean_log_amount,),) = training.aggregate("avg(ln(amount))").fetchall()
    log_rmse = np.sqrt(np.mean(np.log(scored.amount / scored.expected_amount) ** 2))
    assert log_rmse <= 0.85 * np.sqrt(
        np.mean((np.log(scored.amount) - mean_log_amount) ** 2)
    )
    assert scored.unusual.any()
    assert (scored.unusual == (scored.amount > 5 * scored.expected_amount)).all()


def test_every_held_out_charge_is_scored_once(spark, odd_extract):
    scored = models.bill_amount_model(spark, odd_extract).collect()
    held_out = run_reference_sql("clean_billing", odd_extract).filter(
        f"amount > 0 AND billing_date >= {SCORING_DATE}"
    )
    assert sorted(row[:2] for row in scored) == sorted(
        held_out.project("billing_id, amount").fetchall()
    )
    assert all(0 < row.expected_amount < math.inf for row in scored)


def test_unusual_bill_flag_depends_on_visit_type(spark):
    typical_amounts = {"INPATIENT": 8_000, "OUTPATIENT": 200}
    amounts = {
        "2025-03-07": typical_amounts,
        "2026-03-07": dict.fromkeys(typical_amounts, 9_000),
    }
    bills = [
        (day + visit_type, visit_type, day, str(amounts[day][visit_type]))
        for day in amounts
        for visit_type in typical_amounts
    ]
    visits = [
        (key, visit_type, None, day, "COMPLETED", visit_type)
        for key, visit_type, day, _ in bills
    ]
    tables = validated(spark, billing=bills, appointments=visits)
    charges = bill_amount.build_charge_features(
        tables.billing, tables.appointments, tables.doctors
    )

    model = bill_amount.BillAmountModel.fit(
        charges.where(f"billing_date < {SCORING_DATE}")
    )
    scored = model.score(charges.where(f"billing_date >= {SCORING_DATE}")).orderBy(
        "billing_id"
    )
    assert [(row.expected_amount, row.unusual) for row in scored.collect()] == [
        (pytest.approx(8_000, rel=0.02), False),
        (pytest.approx(200, rel=0.02), True),
    ]


def test_model_trained_on_single_bill_predicts_its_amount(spark):
    tables = validated(spark, billing=[("B1", None, "2025-03-07", "400")])
    bills = bill_amount.build_charge_features(
        tables.billing, tables.appointments, tables.doctors
    )
    scored = bill_amount.BillAmountModel.fit(bills).score(bills)
    assert scored.first().expected_amount == pytest.approx(400)


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_segments_are_compact(spark, request, extract):
    patients = models.patient_segments(
        spark, request.getfixturevalue(extract)
    ).toPandas()
    features = np.log1p(patients[list(segments.MEASURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(patients.segment).mean()
    distances = pd.DataFrame(
        {
            n: ((features - centroid) ** 2).sum(axis=1)
            for n, centroid in centroids.iterrows()
        }
    )
    within_cluster_distances = distances.to_numpy()[
        np.arange(len(patients)), patients.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.idxmin(axis=1) == patients.segment).mean() >= 0.95
    assert within_cluster_distances.sum() <= 0.45 * (features**2).sum().sum()


def test_every_patient_has_correct_measures_and_valid_segment(spark, odd_extract):
    patients = models.patient_segments(spark, odd_extract).collect()
    assert sorted(row[:5] for row in patients) == sorted(
        run_reference_sql("patient_measures", odd_extract).fetchall()
    )
    assert {row.segment for row in patients} <= {0, 1, 2, 3}


def test_segmentation_recovers_four_synthetic_clusters(spark):
    clusters = [
        (1, 0, 100, 0),
        (40, 0, 90_000, 1),
        (40, 20, 100, 2),
        (1, 0, 90_000, 12),
    ]
    patients = [
        (v + n % 2, m, float(b + n), d) for v, m, b, d in clusters for n in range(20)
    ]
    segmented = segments.with_segments(frame(spark, MEASURE_SCHEMA, patients)).collect()
    assert len({(row.diseases, row.segment) for row in segmented}) == 4
    assert {row.segment for row in segmented} == {0, 1, 2, 3}


@pytest.mark.parametrize("visits", [[3, 3, 3], [3, 3, 9]])
def test_patients_with_identical_measures_share_segment(spark, visits):
    measures = frame(spark, MEASURE_SCHEMA, [(n, 0, 0.1, 1) for n in visits])
    segmented = segments.with_segments(measures).collect()
    assert len({(row.visits, row.segment) for row in segmented}) == len(set(visits))


def test_forecast_outperforms_mean_baseline(spark, medium_extract):
    forecasts = models.appointment_demand_forecast(spark, medium_extract).toPandas()
    training = run_reference_sql("specialized_appointments", medium_extract).filter(
        "appointment_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-29'"
    )
    means = dict(training.aggregate("specialization, count(*) / 972").fetchall())
    assert len(forecasts) == 28 * len(means)
    assert forecasts.forecast_date.min() == date(2026, 8, 30)
    assert forecasts.forecast_date.max() == date(2026, 9, 26)
    baseline_sse = ((forecasts.actual - forecasts.specialization.map(means)) ** 2).sum()
    assert ((forecasts.actual - forecasts.forecast) ** 2).sum() <= 0.85 * baseline_sse


def test_forecast_actuals_match_reference_counts(spark, odd_extract):
    appointments = run_reference_sql("specialized_appointments", odd_extract)
    counts = Counter(
        appointments.project("specialization, appointment_date").fetchall()
    )
    training_specializations = {
        name for name, day in counts if date(2024, 1, 1) <= day <= date(2026, 8, 29)
    }
    forecasts = models.appointment_demand_forecast(spark, odd_extract).collect()
    assert Counter(row.specialization for row in forecasts) == dict.fromkeys(
        training_specializations, 28
    )
    assert all(row.actual == counts[row[:2]] and row.forecast >= 0 for row in forecasts)


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    mondays = [("Urology", date(2025, 3, day), 10) for day in (3, 10, 17)]
    future = [("Urology", date(2025, 3, 25), 99), ("Oncology", date(2025, 3, 25), 99)]
    daily = frame(
        spark, "specialization string, day date, appointments bigint", mondays + future
    )
    forecasts = demand.forecast(daily, Calendar(date(2025, 3, 3), 21), days_ahead=2)
    assert sorted(forecasts.collect()) == [
        ("Urology", date(2025, 3, 24), 0, pytest.approx(10)),
        ("Urology", date(2025, 3, 25), 99, 0),
    ]


def test_linkage_recovers_masked_ids_with_calibrated_confidence(spark, medium_extract):
    raw_patients = (
        ExtractReader(spark, medium_extract)
        .raw(PATIENTS)
        .dropna(subset="patient_id")
        .distinct()
    )
    is_masked = pmod(xxhash64("patient_id", "load_ts"), lit(12)) == 0
    masked_patients = raw_patients.withColumns(
        {
            "source_file": col("patient_id"),
            "patient_id": when(~is_masked, col("patient_id")),
        }
    )
    unmasked_ids = set(masked_patients.select("patient_id").toPandas().patient_id)
    linked = linkage.suggest_patients(masked_patients).toPandas()
    is_correct = linked.suggested_patient_id == linked.source_file
    has_match = linked.suggested_patient_id.notna()

    assert len(linked) == raw_patients.where(is_masked).count()
    assert is_correct[linked.source_file.isin(unmasked_ids)].mean() >= 0.85
    assert (
        abs(linked.confidence[has_match].mean() - is_correct[has_match].mean()) <= 0.08
    )
    assert (
        linked.confidence[is_correct].mean()
        > linked.confidence[has_match & ~is_correct].mean() + 0.1
    )


def test_linkage_disambiguates_duplicate_names_and_leaves_unidentifiable_rows_unmatched(
    spark,
):
    patients = raw(
        spark,
        PATIENTS,
        ("P1", "Ana Vell", "F", "40", "Velmora", at()),
        ("P2", "Ana Vell", "F", "70", "Velmora", at()),
        ("P3", "Newborn", "F", "0", "Velmora", at()),
        (None, " ANA VELL", "female", "72", "Velmora", at(days=400)),
        (None, "Ana Vell", None, "1e30", None, at()),
        (None, "Newborn", "F", "0", "Velmora", at()),
        (None, None, None, None, None, at()),
    )
    by_age = {row.age: row for row in linkage.suggest_patients(patients).collect()}
    assert (by_age["72"].suggested_patient_id, by_age["72"].candidates) == ("P2", 1)
    assert (by_age["1e30"].matched_on, by_age["1e30"].candidates) == ("name", 2)
    assert by_age["72"].confidence > by_age["1e30"].confidence > 0
    assert [by_age[age][-4:] for age in ("0", None)] == [(None, 0, None, 0)] * 2


def test_linkage_matches_misspelt_name_only_if_all_other_fields_match(spark):
    patients = raw(
        spark,
        PATIENTS,
        ("P1", "Ana Vell", "F", "40", "Velmora", at()),
        (None, "Ana Vel", "F", "40", "Velmora", at()),
        (None, "Anna Vell", "F", "41", "Velmora", at()),
        (None, "Anne Vell", "F", "70", "Velmora", at()),
    )
    linked = linkage.suggest_patients(patients).collect()
    assert {row.name: (row.suggested_patient_id, row.matched_on) for row in linked} == {
        "Ana Vel": ("P1", "first_name, gender, city, birth_year"),
        "Anna Vell": ("P1", "last_name, gender, city, birth_year"),
        "Anne Vell": (None, None),
    }
