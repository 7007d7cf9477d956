"""Tests for SCD Type 2 history, lookups and the date dimension. All personal data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_matches_reference_sql,
    at,
    to_multiset,
    frame,
    raw,
    rows,
    validated,
)
from wardhouse.feeds import PATIENTS
from wardhouse.operators.scd import audit_versions
from wardhouse.plans import dimensions
from wardhouse.queries import dimensions as queries
from wardhouse.queries.facts import load_curated_star
from wardhouse.settings import Calendar
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import DIM_DIAGNOSIS, DIM_DOCTOR, DIM_PATIENT


def assert_unique(df, key_col):
    keys = [value for (value,) in df.select(key_col).collect()]
    assert None not in keys
    assert len(set(keys)) == len(keys)


def mask_new_surrogate_keys(df, extract_dir, *tables):
    """Set surrogate keys above the previously stored maximum to null, as the reference SQL does."""
    for table in tables:
        key_col = next(iter(table.columns))
        max_key = (
            ExtractReader(df.sparkSession, extract_dir)
            .prior(table)
            .agg(F.max(key_col))
            .first()[0]
        )
        df = df.withColumn(key_col, when(col(key_col) <= max_key, col(key_col)))
    return df


@pytest.mark.parametrize(
    ("query", "table", "definition"),
    [
        (queries.dim_patient_merge, DIM_PATIENT, "merged_patient_versions"),
        (queries.dim_doctor_merge, DIM_DOCTOR, "merged_doctor_versions"),
        (queries.dim_diagnosis_merge, DIM_DIAGNOSIS, "merged_diagnoses"),
    ],
)
def test_merge_preserves_surrogate_keys_and_assigns_higher_keys_to_new_rows(
    spark, any_extract, query, table, definition
):
    merged = query(spark, any_extract)
    assert_unique(merged, merged.columns[0])
    assert_matches_reference_sql(
        mask_new_surrogate_keys(merged, any_extract, table), definition, any_extract
    )


def test_rebuilt_patient_history_matches_reference_sql(spark, any_extract):
    history = queries.dim_patient_history(spark, any_extract)
    assert_unique(history, "patient_sk")
    assert_matches_reference_sql(
        history.drop("patient_sk"), "patient_versions", any_extract
    )


def test_star_schema_load_matches_reference_sql(spark, any_extract):
    fact = load_curated_star(spark, any_extract)
    assert_unique(fact, "fact_sk")
    masked = mask_new_surrogate_keys(
        fact.drop("fact_sk"), any_extract, DIM_PATIENT, DIM_DOCTOR, DIM_DIAGNOSIS
    )
    assert_matches_reference_sql(masked, "star_rows", any_extract)


def test_successive_runs_leave_one_current_version_and_stable_keys(spark, store):
    runs = [
        ("Ana", "A"),
        ("Ana", "B"),
        ("Renamed", "B"),
        ("Renamed", "C"),
        ("Renamed", "A"),
    ]
    keys = set()
    for day, (name, city) in enumerate(runs, 1):
        patients = validated(spark, patients=[("P1", name, "F", "40", city)]).patients
        merged = dimensions.merge_patients(
            store.read(DIM_PATIENT), patients, date(2025, 1, day)
        )
        stored = store.replace(DIM_PATIENT, merged)
        previous_keys = keys
        keys = set(rows(stored, "patient_sk", "start_date"))
        assert previous_keys <= keys
    assert rows(
        stored, "name", "city", "start_date", "end_date", "is_current"
    ) == to_multiset(
        [
            ("Ana", "A", date(2025, 1, 1), date(2025, 1, 2), False),
            ("Ana", "B", date(2025, 1, 2), date(2025, 1, 4), False),
            ("Renamed", "C", date(2025, 1, 4), date(2025, 1, 5), False),
            ("Renamed", "A", date(2025, 1, 5), None, True),
        ]
    )


def test_same_day_changes_create_zero_length_version(spark):
    updates = [
        ("P1", "Ana", "F", "40", city, at(minutes=n)) for n, city in enumerate("AAB")
    ]
    day = at().date()
    versions = dimensions.patient_versions(raw(spark, PATIENTS, *updates))
    assert rows(versions, "city", "start_date", "end_date") == to_multiset(
        [("A", day, day), ("B", day, None)]
    )


def test_audit_counts_overlaps_and_gaps(spark):
    jan_1, jan_2, jan_3 = [date(2025, 1, day) for day in (1, 2, 3)]
    versions = frame(
        spark,
        "id string, start_date date, end_date date, is_current boolean",
        [
            *[
                ("sound", jan_1, jan_2, False),
                ("sound", jan_2, jan_2, False),
                ("sound", jan_2, None, True),
            ],
            *[("gap", jan_1, jan_2, False), ("gap", jan_3, None, True)],
            *[("tripled", jan_1, None, True)] * 3,
        ],
    )
    assert rows(audit_versions(versions, "id")) == to_multiset(
        [("sound", 3, 1, 0, 0), ("gap", 2, 1, 0, 1), ("tripled", 3, 3, 2, 0)]
    )


def test_date_dimension_covers_default_range(spark):
    days = sorted(dimensions.calendar_days(spark, Calendar()).collect())
    assert len(days) == 1_000
    assert days[0] == (20240101, date(2024, 1, 1), 1, 1, 2024, "Mon")
    assert days[-1] == (20260926, date(2026, 9, 26), 26, 9, 2026, "Sat")
