"""Tests for validation and merging. All personal data and invalid values are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json, variant_get

from tests.support import assert_matches_reference_sql, at, to_multiset, raw, rows
from wardhouse.feeds import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    MEDICAL,
    PATIENTS,
    DateField,
    ErrorRule,
    NumberField,
)
from wardhouse.jobs import cleaning
from wardhouse.jobs.ledger import process_pending_rows, get_pending_rows
from wardhouse.plans.cleaning import error_rows, validate
from wardhouse.sources.extract import ExtractReader
from wardhouse.tables import CORRECTED_APPOINTMENTS, CORRECTED_BILLING, ERROR_LOG

_TEXTS = st.sampled_from([None, "a", "B", "Ａ", "\U0001d400"])
_RAW_ROW = st.tuples(
    st.sampled_from([None, "P1", "P2", "P3"]),
    _TEXTS,
    _TEXTS,
    st.sampled_from([None, "1", "2"]),
    _TEXTS,
    st.builds(at, minutes=st.integers(0, 2), seconds=st.sampled_from([0, 59])),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(_RAW_ROW, min_size=20, max_size=40))
def test_full_validation_matches_incremental_per_minute_merges(spark, records):
    def sort_key(row):
        return -row[-1].timestamp(), [
            (value is None, value or "") for value in row[:-1]
        ]

    expected = {}
    for minute in range(3):
        batch = sorted(
            (row for row in records if row[0] and row[-1].minute == minute),
            key=sort_key,
        )
        latest_by_key = {row[0]: row for row in reversed(batch)}
        for key, name, gender, age, city, load_ts in latest_by_key.values():
            gender = expected[key][2] if key in expected else gender
            expected[key] = (
                key,
                name or "UNKNOWN",
                gender,
                int(age or 0),
                city or "UNKNOWN",
                load_ts,
            )

    assert rows(validate(PATIENTS, raw(spark, PATIENTS, *records))) == to_multiset(
        expected.values()
    )


def test_update_overwrites_valid_values_with_defaults_but_preserves_gender(
    spark, store
):
    first = ("P1", "Ana Vell", None, "40", "Velmora", at())
    second = ("P1", None, "F", "forty", None, at(days=1))
    for records in ([first], [first, second]):
        process_pending_rows(
            store, {PATIENTS: raw(spark, PATIENTS, *records)}, cleaning.clean
        )
    assert rows(store.read(PATIENTS.validated_table)) == to_multiset(
        [("P1", "UNKNOWN", None, 0, "UNKNOWN", at(days=1))]
    )
    errors = store.read(ERROR_LOG)
    assert dict(errors.dtypes)["record_data"] == "variant"
    assert rows(
        errors.select(variant_get("record_data", "$.age", "string"))
    ) == to_multiset([("forty",)])


def test_null_key_medical_rows_are_processed_exactly_once_across_runs(spark, store):
    null_key_row = (None, "P1", None, None, None, at())
    first_batch = [null_key_row, null_key_row, ("R1", None, "Gout", "LOW", "NO", at())]
    second_batch = [("R1", "P2", "Flu", "HIGH", "NO", at(days=1))]

    assert process_pending_rows(
        store, {MEDICAL: raw(spark, MEDICAL, *first_batch)}, cleaning.clean
    )
    raw_by_feed = {MEDICAL: raw(spark, MEDICAL, *first_batch, *second_batch)}
    assert [
        get_pending_rows(store.snapshot(), raw_by_feed)[MEDICAL].count() for _ in "12"
    ] == [1, 1]
    assert process_pending_rows(store, raw_by_feed, cleaning.clean)
    assert not process_pending_rows(store, raw_by_feed, cleaning.clean)

    assert store.snapshot().version == 2
    defaulted = (None, "P1", "UNKNOWN", "LOW", "NO", at())
    assert rows(store.read(MEDICAL.validated_table)) == to_multiset(
        [defaulted, defaulted, *second_batch]
    )


def test_rows_stay_pending_when_the_job_fails(spark, store):
    def clean_then_fail(transaction, batch):
        cleaning.clean(transaction, batch)
        raise RuntimeError("stopped")

    bills = {BILLING: raw(spark, BILLING, ("B1", "P1", "2025-03-01", "waived"))}
    with pytest.raises(RuntimeError):
        process_pending_rows(store, bills, clean_then_fail)
    assert process_pending_rows(store, bills, cleaning.clean)
    assert store.read(ERROR_LOG).count() == 1


def test_backlog_merge_is_idempotent(spark, store):
    backlog = raw(
        spark,
        PATIENTS,
        ("P1", "Ana", "F", "1", "Velmora", at()),
        ("P1", "Ana", "X", "2", "Velmora", at(days=1)),
    )
    for action in ("INSERTED", "UPDATED"):
        with store.transaction() as transaction:
            merged = cleaning.catch_up(transaction, PATIENTS, backlog)
            assert rows(merged, "action") == to_multiset([(action,)])
        assert rows(
            store.read(PATIENTS.validated_table), "gender", "age"
        ) == to_multiset([("X", 2)])


@pytest.mark.parametrize(
    ("feed", "job", "table", "definition"),
    [
        (
            APPOINTMENTS,
            cleaning.apply_appointment_corrections,
            CORRECTED_APPOINTMENTS,
            "appointment_status_upsert",
        ),
        (
            BILLING,
            cleaning.apply_billing_corrections,
            CORRECTED_BILLING,
            "billing_corrections_upsert",
        ),
    ],
)
def test_incremental_corrections_match_reference_sql(
    spark, store, awkward_extract, feed, job, table, definition
):
    raw_df = ExtractReader(spark, awkward_extract).raw(feed)
    for input_df in (raw_df.filter(col("load_ts") < at(days=60)), raw_df, raw_df):
        process_pending_rows(store, {feed: input_df}, job)
    assert_matches_reference_sql(store.read(table), definition, awkward_extract)


def test_feed_supports_custom_decimal_scale_and_date_formats(spark):
    feed = BILLING.with_field(NumberField("amount", 12, 2)).with_field(
        DateField("billing_date", ("d.M.yyyy",))
    )
    bills = validate(feed, raw(spark, feed, ("B1", "P1", "7.3.2025", "10.505")))
    assert rows(bills, "billing_date", "amount") == to_multiset(
        [(date(2025, 3, 7), Decimal("10.51"))]
    )


def test_feed_supports_custom_error_rules(spark):
    rule = ErrorRule(
        "MISSING_ID", checked=("doctor_id",), payload=(("name", "doctor_name"),)
    )
    feed = replace(DOCTORS, error_rules=(rule,))
    errors = error_rows(
        feed, raw(spark, feed, (None, "Dr Orn", None), ("D1", None, None))
    )
    assert rows(
        errors.select("table_name", "error_type", to_json("record_data"))
    ) == to_multiset([("DOCTORS", "MISSING_ID", '{"name":"Dr Orn"}')])
