"""Tests for skewed joins, as-of joins, merges and surrogate keys."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from tests.support import to_multiset, frame, get_physical_plan, rows
from wardhouse.operators.joins import as_of_join, lookup_join, salted_join
from wardhouse.operators.keys import with_incremental_surrogate_keys
from wardhouse.operators.merge import (
    apply_changes,
    diff,
    overwrite,
    find_new_rows,
    upsert,
)


@pytest.fixture
def large_scale(spark):
    """Return a session that simulates large data: no auto-broadcast and tiny AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_when_plain_join_cannot(large_scale, how):
    events = large_scale.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS payload"
    )
    totals = large_scale.range(60_000).groupBy(expr("id div 2 AS k")).count()

    def aggregate_by_key(joined):
        return joined.groupBy("k").agg(*map(F.max, joined.columns[1:]))

    lookup_result = aggregate_by_key(lookup_join(events, totals, ["k"], how))
    plain_result = aggregate_by_key(events.join(totals, "k", how))
    assert rows(lookup_result) == rows(plain_result)
    assert "skew=true" in get_physical_plan(lookup_result)
    assert "skew=true" not in get_physical_plan(plain_result)


def test_salted_join_distributes_hot_key_and_matches_plain_join(large_scale):
    large_scale.conf.set("spark.sql.adaptive.enabled", "false")
    visits = large_scale.range(600).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS visit"
    )
    details = large_scale.range(150).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS detail"
    )
    joined = salted_join(
        visits, details, "k", large_scale.range(1).toDF("k"), ["visit"]
    )
    assert rows(joined) == rows(visits.join(details, "k"))
    rows_per_task = rows(joined.select(spark_partition_id()))
    assert max(rows_per_task.values()) < 0.2 * rows_per_task.total()


def test_lookup_join_matches_equal_keys_of_different_types(spark):
    left = frame(spark, "k int, x double", [(1, 0.0), (2, 1.0)])
    right = frame(
        spark, "k bigint, x float, v int", [(1, -0.0, 7), (2**32 + 2, 1.0, 8)]
    )
    assert rows(lookup_join(left, right, ["k", "x"], "left")) == to_multiset(
        [(1, 0.0, 7), (2, 1.0, None)]
    )


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    left = frame(spark, "k string", [("a",), (None,)])
    right = frame(spark, "k string, v int", [("a", 1), (None, 2)])
    assert rows(lookup_join(left, right, ["k"], "left")) == to_multiset(
        [("a", 1), (None, None)]
    )
    assert rows(
        lookup_join(left, right, ["k"], "left", match_nulls=True)
    ) == to_multiset([("a", 1), (None, 2)])


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_lookup(spark, forward):
    rng = random.Random(3)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(12)]
    entries = {
        (rng.choice(["a", "b", None]), rng.choice(days)): rng.choice([n, None])
        for n in range(12)
    }
    lookups = [
        (rng.choice(["a", "b", "c", None]), rng.choice([*days, None]))
        for _ in range(150)
    ]

    def find_expected_value(key, day):
        if key is None or day is None:
            return None
        candidates = [
            d for k, d in entries if k == key and (d >= day if forward else d <= day)
        ]
        return (
            entries[key, (min if forward else max)(candidates)] if candidates else None
        )

    timeline = frame(
        spark, "k string, d date, v int", [(*entry, v) for entry, v in entries.items()]
    )
    result = as_of_join(
        frame(spark, "k string, d date", lookups), timeline, "k", "d", forward
    )
    assert rows(result) == to_multiset(
        (key, day, find_expected_value(key, day)) for key, day in lookups
    )


def test_upsert_updates_only_listed_columns(spark):
    schema = "k string, a int, b int"
    existing = frame(spark, schema, [("kept", 1, 1), ("both", 2, None)])
    incoming = frame(spark, schema, [("both", None, 3), ("new", 4, 4)])
    assert rows(upsert(existing, incoming, "k", {"a": overwrite})) == to_multiset(
        [
            ("kept", 1, 1, "KEPT"),
            ("both", None, None, "UPDATED"),
            ("new", 4, 4, "INSERTED"),
        ]
    )


def test_rows_with_null_keys_are_always_new(spark):
    existing = frame(spark, "k string", [("a",), (None,)])
    incoming = frame(spark, "k string", [("a",), ("b",), (None,), (None,)])
    assert rows(find_new_rows(existing, incoming, "k")) == to_multiset(
        [("b",), (None,), (None,)]
    )


def test_applying_diff_reproduces_new_table(spark):
    rng = random.Random(5)
    values = [None, 0, 1, 2]
    old_rows, new_rows = [
        [
            (a, b, rng.choice(values[:2]))
            for a in values
            for b in values
            if rng.random() < 0.7
        ]
        for _ in range(2)
    ]
    before, after = [
        frame(spark, "a int, b int, v int", table) for table in (old_rows, new_rows)
    ]
    changes = diff(before, after, ["a", "b"])
    assert set(rows(changes, "change_type")) == {("INSERT",), ("UPDATE",), ("DELETE",)}
    assert not set(rows(changes, "a", "b", "v")) & set(old_rows) & set(new_rows)
    assert rows(apply_changes(before, changes, ["a", "b"])) == to_multiset(new_rows)


def test_surrogate_keys_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    existing = frame(spark, "sk bigint", [(7,), (10**15,)])
    new_rows = spark.range(100_000).selectExpr("string(id div 2) AS id")
    result, repartitioned_result = [
        with_incremental_surrogate_keys(new_rows.repartition(n), existing, "sk")
        for n in (2, 5)
    ]
    distinct_count, min_key, max_key = result.agg(
        count_distinct("sk"), F.min("sk"), F.max("sk")
    ).first()
    assert distinct_count == 100_000
    assert 10**15 < min_key <= max_key < 10**15 + 2_000_000
    assert result.exceptAll(repartitioned_result).isEmpty()
