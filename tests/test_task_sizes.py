"""Tests for per-task data volume in streaming jobs. All data is synthetic."""

import re

import pytest
from pyspark.sql.functions import current_timezone, spark_partition_id

from tests.support import at, to_multiset, configured, raw, rows
from tests.test_data_movement import written_plans
from wardhouse.feeds import APPOINTMENTS, BILLING
from wardhouse.sources import parquet
from wardhouse.sources.raw import RawTables
from wardhouse.sources.store import TableStore
from wardhouse.streaming import live, sizing
from wardhouse.streaming.runner import start_job
from wardhouse.tables import VISIT_BILL_MATCHES

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def load_appointments_and_bills(
    raw_tables: RawTables, patient_numbers, day: int = 0
) -> None:
    """Append one appointment and one bill to the raw tables for each patient number."""
    visits = [
        (f"A{day}/{n}", f"P{n}", "D1", "2025-03-07", None, None, at(day))
        for n in patient_numbers
    ]
    bills = [
        (f"B{day}/{n}", f"P{n}", "2025-03-07", "5", at(day)) for n in patient_numbers
    ]
    for feed, values in ((APPOINTMENTS, visits), (BILLING, bills)):
        raw_tables.append(feed, raw(raw_tables.spark, feed, *values).coalesce(1))


def test_task_reads_at_most_four_files_per_batch(raw_tables, store, monkeypatch):
    load_appointments_and_bills(raw_tables, range(2_000))
    monkeypatch.setattr(parquet, "ROWS_PER_FILE", 10)
    rows_per_task = []

    def record_task_sizes(_transaction, batch):
        rows_per_task.extend(
            n for _, n in batch.groupBy(spark_partition_id()).count().collect()
        )

    start_job(
        raw_tables.stream(BILLING), store, "shares", record_task_sizes
    ).awaitTermination()
    assert sum(rows_per_task) == 2_000
    assert max(rows_per_task) <= 40


def test_shuffle_partitions_scale_with_batch_and_stored_aggregates(
    raw_tables, store, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 10)

    def ingest_and_get_partition_counts(
        patient_numbers: range, day: int
    ) -> dict[str, int]:
        load_appointments_and_bills(raw_tables, patient_numbers, day)
        with written_plans() as plans:
            live.start_visit_bill_matches(raw_tables, store).awaitTermination()
        shuffle_pattern = (
            r"Exchange hashpartitioning\((billing_id|patient_id)#.*, (\d+)\)"
        )
        return {
            key: int(n)
            for plan in plans.values()
            for key, n in re.findall(shuffle_pattern, plan)
        }

    assert ingest_and_get_partition_counts(range(100), day=0) == {
        "billing_id": 40,
        "patient_id": 20,
    }
    assert ingest_and_get_partition_counts(range(1), day=1) == {
        "billing_id": 8,
        "patient_id": 11,
    }
    matches = store.read(VISIT_BILL_MATCHES)
    assert rows(matches, "appointments", "billed") == to_multiset(
        [(1, 5.0)] * 99 + [(2, 10.0)]
    )


def test_stream_uses_dedupe_operator_and_pre_deduplicates_hot_keys(raw_tables, store):
    load_appointments_and_bills(raw_tables, [7] * 1_000 + [8])
    query = live.start_visit_bill_matches(raw_tables, store)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.operatorName, state.numRowsUpdated) == ("dedupe", 4)
    assert state.customMetrics["numDroppedDuplicateRows"] == 0
    assert rows(
        store.read(VISIT_BILL_MATCHES), "appointments", "billed"
    ) == to_multiset([(1, 5.0)] * 2)


@pytest.mark.parametrize(
    ("chosen", "on_disk"),
    [({}, True), ({STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}, False)],
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, chosen, on_disk
):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_PROVIDER_KEY)
    raw_tables = RawTables(session, str(tmp_path / "raw"))
    load_appointments_and_bills(raw_tables, [1])
    with configured(session, chosen):
        original_conf = session.conf.getAll
        query = live.start_visit_bill_matches(
            raw_tables, TableStore(session, str(tmp_path / "live"))
        )
        query.awaitTermination()
        assert session.conf.getAll == original_conf
    (state,) = query.lastProgress.stateOperators
    assert ("rocksdbPutCount" in state.customMetrics) == on_disk


def test_job_inherits_session_config(spark, raw_tables, store):
    load_appointments_and_bills(raw_tables, [1])
    time_zones = []

    def record_time_zone(_transaction, batch):
        time_zones.append(batch.select(current_timezone()).first()[0])

    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        start_job(
            raw_tables.stream(BILLING), store, "zones", record_time_zone
        ).awaitTermination()
    assert time_zones == ["Asia/Kathmandu"]
