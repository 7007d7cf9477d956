"""Tests for how much data the jobs shuffle, sort and write. All rows are synthetic."""

import re
from contextlib import contextmanager
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    at,
    to_multiset,
    frame,
    get_physical_plan,
    raw,
    rows,
    validated,
    disable_broadcast_joins,
)
from wardhouse.feeds import APPOINTMENTS, BILLING, DOCTORS, PATIENTS
from wardhouse.jobs import cleaning, ledger
from wardhouse.models.linkage import suggest_patients
from wardhouse.operators import merge
from wardhouse.operators.joins import lookup_join
from wardhouse.plans import facts
from wardhouse.plans.cleaning import validate
from wardhouse.sources.scratch import Scratch
from wardhouse.sources.store import TableStore
from wardhouse.streaming import live
from wardhouse.tables import (
    CONSUMED_FILES,
    FACT_HEALTHCARE,
    RETRACTED_FILES,
    VISIT_BILL_MATCHES,
)


@pytest.fixture(autouse=True)
def large_tables(spark):
    with disable_broadcast_joins(spark):
        yield


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write in the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def shuffles(plan: str) -> list[str]:
    """Return the partitioning keys of each hash-partitioned exchange in the plan."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


def test_intermediate_tables_are_split_into_files_for_parallel_reads(spark):
    with Scratch(spark, "test") as scratch:
        files = scratch.materialize(spark.range(500_000, numPartitions=1)).inputFiles()
        row_counts = [pq.read_metadata(urlparse(file).path).num_rows for file in files]
    assert sorted(row_counts) == [100_000, 200_000, 200_000]


@pytest.mark.parametrize("day", [0, -30_000])
def test_deduplication_shuffles_by_id_only_and_preserves_load_timestamp(spark, day):
    timestamps = [at(day, seconds=second) for second in (0, 59.999999, 60)]
    bills = [
        ("B1", "P1", "2025-03-07", str(amount), ts)
        for amount, ts in enumerate(timestamps)
    ]
    deduplicated = validate(BILLING, raw(spark, BILLING, *bills))
    assert shuffles(get_physical_plan(deduplicated)) == ["billing_id"]
    assert rows(deduplicated, "amount", "load_ts") == to_multiset(
        [(1.0, timestamps[1])]
    )


def test_incoming_rows_join_new_ids_without_extra_shuffle(spark, raw_tables, store):
    visit = ("A1", "P1", "D1", "2025-03-07", None, None)
    raw_tables.append(APPOINTMENTS, raw(spark, APPOINTMENTS, visit))
    raw_tables.append(BILLING, raw(spark, BILLING, ("B1", "P1", "2025-03-07", "5")))
    with written_plans() as plans:
        live.start_visit_bill_matches(raw_tables, store).awaitTermination()
    id_shuffles = [
        keys
        for plan in plans.values()
        for keys in shuffles(plan)
        if "billing_id" in keys
    ]
    assert len(id_shuffles) == 2
    assert rows(
        store.read(VISIT_BILL_MATCHES), "appointments", "billed"
    ) == to_multiset([(1, 5.0)])


def test_visit_aggregation_and_billing_join_share_one_shuffle(spark):
    tables = validated(
        spark,
        patients=[("P1", None, None, None, None)],
        doctors=[("D1", None, None)],
        appointments=[
            (key, "P1", "D1", "2025-03-07", "NO_SHOW", None) for key in ("A1", "A2")
        ],
        billing=[("B1", "P1", "2025-03-07", "70")],
    )
    with Scratch(spark, "test") as scratch:
        fact = facts.fact_by_business_keys(tables, materialize=scratch.materialize)
        assert not any(
            "patient_id, doctor_id" in keys
            for keys in shuffles(get_physical_plan(fact))
        )
        assert rows(fact) == to_multiset([("P1", "D1", 20250307, None, 2, 2, 70)])


def test_linkage_materializes_only_one_row_per_patient(spark):
    known_patients = [(f"P{n}", f"Ana Vell{n}", "F", "40", "Velmora") for n in range(5)]
    patients = raw(
        spark, PATIENTS, *known_patients, (None, "Ana Vell3", "F", "41", "Velmora")
    )
    with written_plans() as plans:
        linked = suggest_patients(patients)
    assert sum(spark.read.parquet(path).count() for path in plans) == len(
        known_patients
    )
    assert rows(linked, "suggested_patient_id", "matched_on") == to_multiset(
        [("P3", "name, gender, city, birth_year")]
    )


def test_diff_shuffles_by_key_without_extra_hash(spark):
    old, new = [
        frame(spark, "k int, v int", [(None, value), (1, 1)]) for value in (1, 2)
    ]
    changes = merge.diff(old, new, ["k"])
    assert shuffles(get_physical_plan(changes)) == ["_key", "_key"]
    assert rows(changes) == to_multiset([(None, 2, "UPDATE")])


def test_each_lookup_join_shuffles_separately_without_extra_columns(spark):
    events, first_lookup, second_lookup = [
        spark.range(9, numPartitions=2).selectExpr("id AS k", f"id + {n} AS v{n}")
        for n in range(3)
    ]
    shuffle_keys = shuffles(
        get_physical_plan(
            lookup_join(lookup_join(events, first_lookup, ["k"]), second_lookup, ["k"])
        )
    )
    assert [keys.startswith("hash(") for keys in shuffle_keys] == [True] * 4


@pytest.mark.parametrize(("buckets", "expected"), [(16, []), (64, ["bucket"])])
def test_write_repartitions_only_for_high_bucket_counts(
    spark, tmp_path, buckets, expected
):
    df = spark.range(40).selectExpr(
        *[f"id AS {name}" for name in FACT_HEALTHCARE.columns]
    )
    with written_plans() as plans:
        stored = TableStore(spark, str(tmp_path), buckets).replace(FACT_HEALTHCARE, df)
    assert [shuffles(plan) for plan in plans.values()] == [expected]
    assert rows(stored) == rows(df)


@pytest.mark.parametrize(("stored", "most_shuffles"), [(2, 3), (100, 4)])
def test_merge_shuffles_new_rows_once(spark, store, stored, most_shuffles):
    for name, ids in (("old", range(stored)), ("new", (0, stored))):
        doctors = raw(spark, DOCTORS, *[(f"D{n}", name, None) for n in ids])
        with store.transaction() as transaction, written_plans() as plans:
            inserted = cleaning.merge_feed(transaction, DOCTORS, doctors)
    (shuffle_keys,) = map(shuffles, plans.values())
    assert set(shuffle_keys) == {"doctor_id"} and len(shuffle_keys) <= most_shuffles
    assert rows(inserted, "doctor_id", "doctor_name") == to_multiset(
        [(f"D{stored}", "new")]
    )


@pytest.mark.parametrize(
    ("consumed", "retracted", "joined"),
    [((), (), 0), ((0, 1), (), 0), ((0, 2), (3,), 3), (range(5), (), 5)],
)
def test_raw_rows_join_ledger_only_where_pending_and_processed_ranges_overlap(
    spark, store, consumed, retracted, joined
):
    files = [("doctors", f"{day}.csv", at(day), 1) for day in range(5)]
    for table, days in ((CONSUMED_FILES, consumed), (RETRACTED_FILES, retracted)):
        store.replace(table, frame(spark, table.ddl, [files[day] for day in days]))
    patcher = patch.object(ledger, "outstanding", wraps=ledger.outstanding)
    with store.transaction() as transaction, patcher as outstanding_spy:
        pending = ledger.materialize_outstanding(
            transaction, frame(spark, CONSUMED_FILES.ddl, files)
        )
        assert rows(pending) == to_multiset(
            files[day] for day in {*range(5)} - {*consumed, *retracted}
        )
        join_inputs = [call.args[1] for call in outstanding_spy.call_args_list]
        assert (
            sum(df.count() for df in join_inputs if df.columns == pending.columns)
            == joined
        )


def test_find_changed_groups_compares_duplicate_counts_and_null_positions(spark):
    common = [
        ("same", 1, 2),
        ("same", None, None),
        ("repeats", 1, 1),
        ("repeats", 2, 2),
    ]
    old = [*common, ("repeats", 1, 1), ("nulls", 1, None), ("gone", 1, 1), (None, 1, 1)]
    new = [
        ("repeats", 2, 2),
        ("nulls", None, 1),
        ("come", 1, 1),
        (None, 1, 2),
        *reversed(common),
    ]
    snapshots = [
        frame(spark, "g string, a int, b int", values) for values in (old, new)
    ]
    expected = ["repeats", "nulls", "gone", "come", None]
    assert rows(merge.find_changed_groups(*snapshots, "g")) == to_multiset(
        zip(expected)
    )
