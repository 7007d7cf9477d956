"""Tests for transactions, storage cleanup and scratch folders."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import to_multiset, rows
from wardhouse.feeds import DOCTORS
from wardhouse.schema import Table
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.sources.store import TableStore

LEFT = Table("layer", "left", {"id": "bigint"})
RIGHT = Table("layer", "right", {"id": "bigint"})


def test_writes_become_visible_atomically_on_commit(spark, store):
    with store.transaction() as transaction:
        transaction.replace(LEFT, spark.range(2))
        transaction.append(RIGHT, transaction.read(LEFT))
        pre_commit_snapshot = store.snapshot()
    assert [pre_commit_snapshot.read(table).count() for table in (LEFT, RIGHT)] == [
        0,
        0,
    ]
    assert [store.read(table).count() for table in (LEFT, RIGHT)] == [2, 2]


def test_failed_transaction_rolls_back(spark, store):
    store.replace(LEFT, spark.range(1))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace(LEFT, spark.range(5))
        transaction.mark("stream", 3)
        raise ZeroDivisionError
    assert rows(store.read(LEFT)) == to_multiset([(0,)])
    assert store.snapshot().marks == {}


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    concurrent_store = TableStore(spark, store.folder.location)
    with pytest.raises(FileExistsError), store.transaction() as transaction:
        transaction.replace(LEFT, spark.range(5))
        concurrent_store.replace(LEFT, spark.range(1))
    assert store.read(LEFT).count() == 1


def test_read_rejects_schema_mismatch(store):
    with store.transaction() as transaction:
        transaction.create(LEFT)
    assert store.read(LEFT).dtypes == [("id", "bigint")]
    with pytest.raises(ValueError, match="stored as"):
        store.read(Table("layer", "left", {"id": "string"}))


def test_commits_preserve_files_referenced_by_readers(spark, store):
    original_df = store.replace(RIGHT, spark.range(3))
    files = set()
    for commit_index in range(40):
        with store.transaction() as transaction:
            files.update(
                transaction.append(LEFT, spark.range(1, numPartitions=1)).inputFiles()
            )
            if commit_index == 0:
                transaction.replace(RIGHT, spark.range(1))
    assert set(store.read(LEFT).inputFiles()) == files and len(files) == 40
    assert original_df.count() == 3


def test_cleanup_removes_only_outdated_folders_from_current_run(spark, tmp_path):
    previous_run_df = TableStore(spark, str(tmp_path)).replace(LEFT, spark.range(9))
    store = TableStore(spark, str(tmp_path))
    versions = [store.replace(LEFT, spark.range(size)) for size in range(3)]
    store.remove_outdated()
    assert [previous_run_df.count(), versions[-1].count()] == [9, 2]
    assert len(list(Path(tmp_path, LEFT.path).iterdir())) == 2


def test_transaction_cleans_up_scratch_files(spark, store):
    with store.transaction() as transaction:
        (file,) = transaction.scratch.materialize(
            spark.range(3, numPartitions=1)
        ).inputFiles()
        assert Path(urlsplit(file).path).exists()
    assert not Path(urlsplit(file).path).exists()


def test_raw_table_creation_rejects_schema_mismatch(raw_tables):
    raw_tables.create(DOCTORS)
    raw_tables.create(DOCTORS.in_update_mode())
    with pytest.raises(ValueError, match="stored as"):
        raw_tables.create(replace(DOCTORS, fields=DOCTORS.fields[:2]))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
