"""Tests that shards have exact sizes and the shuffle is uniform and deterministic."""

import shutil
from collections import Counter
from math import comb

import numpy as np
import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import to_multiset, configured, get_physical_plan, rows
from wardhouse.llm.sharding import (
    CommunicationMatrix,
    sample_without_replacement,
    shuffle_into_shards,
    shuffle_table_into_shards,
    write_shards,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([4, 6])
    trials = 10_000
    observed = Counter(
        sample_without_replacement(rng, population, 5)[0] for _ in range(trials)
    )
    for k in range(5):
        probability = comb(4, k) * comb(6, 5 - k) / comb(10, 5)
        assert observed[k] / trials == pytest.approx(probability, abs=0.015)


def test_separately_sampled_matrix_rows_sum_to_block_sizes():
    sources = np.array([7 * 10**10, 0, 5, 3 * 10**10, 1])
    targets = np.array([5 * 10**10 + 3] * 2)
    matrix = np.array(
        [CommunicationMatrix(sources, targets, 1).row(block) for block in range(5)]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == sources).all() and (
        matrix.sum(axis=0) == targets
    ).all()


def test_shuffle_is_balanced_uniform_and_independent_of_partitioning(spark):
    ids = spark.range(20_003).toDF("doc_id")
    shuffled = np.array(sorted(shuffle_into_shards(ids, 4).collect()))
    for shard, size in enumerate([5_001, 5_001, 5_001, 5_000]):
        assert sorted(shuffled[shuffled[:, 1] == shard, 2]) == list(range(size))
    assert np.abs(np.corrcoef(shuffled.T) - np.eye(3)).max() < 0.03
    assert np.mean(shuffled[1:, 1] == shuffled[:-1, 1]) == pytest.approx(0.25, abs=0.02)

    assert (
        shuffled == sorted(shuffle_into_shards(ids.repartition(3), 4).collect())
    ).all()
    reseeded = np.array(sorted(shuffle_into_shards(ids, 4, seed=1).collect()))
    assert np.mean(shuffled[:, 1] == reseeded[:, 1]) == pytest.approx(0.25, abs=0.02)


def test_edge_case_rows_each_get_a_slot_and_keep_their_columns(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    write_shards(shuffle_into_shards(docs, 16), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored.columns) == sorted(docs.columns)
    assert rows(stored, "doc_id", "text") == to_multiset(make_edge_case_rows())
    assert rows(stored, "shard", "slot") == to_multiset(
        (shard, 0) for shard in range(len(make_edge_case_rows()))
    )


def test_empty_input_returns_no_rows(spark):
    assert not shuffle_into_shards(documents(spark, []), 3).collect()


def test_table_shuffle_uses_one_exchange_and_is_independent_of_input_splits(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    copy_path = str(tmp_path / "another place")
    skewed_df = spark.range(20_003).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS kind"
    )
    skewed_df.coalesce(2).write.option("parquet.block.size", 4096).parquet(
        table_path, partitionBy="kind"
    )

    def shuffle_and_collect(path, **options):
        sharded = shuffle_table_into_shards(spark, path, 4, **options)
        return np.array(sorted(sharded.collect()))

    shuffled = shuffle_and_collect(table_path)
    assert (shuffled[:, 0] == np.arange(20_003)).all()
    for shard, size in enumerate([5_001, 5_001, 5_001, 5_000]):
        assert sorted(shuffled[shuffled[:, 2] == shard, 3]) == list(range(size))
    assert np.abs(np.corrcoef(shuffled.T) - np.eye(4)).max() < 0.03
    assert np.mean(shuffled[1:, 2] == shuffled[:-1, 2]) == pytest.approx(0.25, abs=0.02)
    assert np.mean(
        shuffled[:, 2] == shuffle_and_collect(table_path, seed=1)[:, 2]
    ) == pytest.approx(0.25, abs=0.02)
    assert (
        get_physical_plan(shuffle_table_into_shards(spark, table_path, 4)).count(
            "Exchange"
        )
        == 1
    )

    shutil.copytree(table_path, copy_path)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        assert (shuffled == shuffle_and_collect(copy_path)).all()


@pytest.mark.parametrize("values", [make_edge_case_rows(), [(None, None)] * 16, []])
def test_table_shuffle_preserves_edge_case_and_empty_tables(spark, tmp_path, values):
    docs = documents(spark, values).selectExpr(
        "*", "1 AS _metadata", "2 AS part", "3 AS number"
    )
    docs.write.parquet(str(tmp_path / "table"))
    sharded = shuffle_table_into_shards(spark, str(tmp_path / "table"), 16)
    assert sorted(sharded.columns) == sorted(docs.columns)
    assert rows(sharded, "doc_id", "text", "_metadata") == to_multiset(
        (*row, 1) for row in values
    )
    assert rows(sharded, "shard", "slot") == to_multiset(
        (shard, 0) for shard in range(len(values))
    )
