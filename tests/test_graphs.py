"""Tests for connected components, PageRank and co-occurrence against brute-force results."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import to_multiset, run_reference_sql, frame, raw, rows
from wardhouse.feeds import PATIENTS
from wardhouse.operators.components import connected_components
from wardhouse.operators.cooccurrence import (
    _generate_pairs_in_blocks,
    count_cooccurring_pairs,
)
from wardhouse.operators.pagerank import grouped_pagerank
from wardhouse.plans.networks import resolve_patient_identities
from wardhouse.queries.reports import doctor_referral_rank


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1_500, n) for n in range(1_000, 1_500)]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(120)
    ]
    edges += [(5_000, 5_000), (5_001, None), edges[0]]

    expected = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    actual = {}
    for node, component in connected_components(
        frame(spark, "a int, b int", edges)
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_identity_resolution_links_historical_records_and_ignores_placeholders(spark):
    # All patient records are synthetic.
    patients = raw(
        spark,
        PATIENTS,
        ("P3", "Ána Vell", "F", "1", "Velmora"),
        ("P2", " ÁNA VELL", "f", "2", "velmora "),
        ("P2", "Ána Orn", "F", "3", "Drevholm"),
        ("P1", "Ána Orn", "F", "4", "Drevholm"),
        ("P4", "Newborn", "F", "0", "Velmora"),
        ("P5", "Newborn", "F", "0", "Velmora"),
        (None, "Ána Orn", "F", "4", "Drevholm"),
    )
    assert rows(resolve_patient_identities(patients)) == to_multiset(
        [
            ("P1", "P1", 3),
            ("P2", "P1", 3),
            ("P3", "P1", 3),
            ("P4", "P4", 1),
            ("P5", "P5", 1),
        ]
    )


def assert_pagerank(result, nodes, weights, iterations):
    in_weight, out_weight = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weight[source] += weight
        in_weight[target] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weight[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weight[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert sorted(map(tuple, result.collect())) == [
        (
            node,
            in_weight[node],
            out_weight[node],
            pytest.approx(scores[node], rel=1e-10),
        )
        for node in sorted(nodes)
    ]


def test_grouped_pagerank_matches_pagerank_on_expanded_edges(spark):
    rng = random.Random(4)
    nodes = [*"abcdefgjnr", "", "alone"]
    groups = [
        [set(rng.sample(nodes[:-1], rng.choice([0, 1, 1, 2, 6]))) for _ in "gr"]
        for _ in range(25)
    ]
    groups.append([{"a"}, {"a"}])
    members = [
        (str(group_id), node, node in sources, node in targets)
        for group_id, (sources, targets) in enumerate(groups)
        for node in sources | targets
    ]
    edge_weights = Counter(
        edge
        for group in groups
        for edge in itertools.product(*group)
        if edge[0] != edge[1]
    )
    result = grouped_pagerank(
        frame(spark, "node string", zip(nodes)),
        frame(
            spark, "group string, node string, gives boolean, receives boolean", members
        ),
        iterations=5,
        damping=0.85,
    )
    assert_pagerank(result, nodes, edge_weights, iterations=5)


def test_referral_rank_matches_reference_pagerank(spark, any_extract):
    doctors = [
        row[0] for row in run_reference_sql("clean_doctors", any_extract).fetchall()
    ]
    edge_weights = {
        (a, b): weight
        for a, b, weight in run_reference_sql(
            "referral_weights", any_extract
        ).fetchall()
    }
    assert_pagerank(
        doctor_referral_rank(spark, any_extract), doctors, edge_weights, iterations=20
    )


@pytest.mark.parametrize("wide_above", [1, 5, 100])
def test_pair_counts_are_independent_of_wide_basket_threshold(spark, wide_above):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 4, 12]))) for _ in range(30)
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    memberships = frame(
        spark,
        "b int, i int",
        [(b, i) for b, basket in enumerate(baskets) for i in basket],
    )
    assert rows(
        count_cooccurring_pairs(memberships, "b", "i", wide_above)
    ) == to_multiset((*pair, count) for pair, count in counts.items() if count > 1)


def test_basket_containing_all_items_avoids_pair_explosion(spark):
    items = spark.range(100_000)
    memberships = items.selectExpr("-1 AS b", "id").union(
        items.selectExpr("id div 2", "id")
    )
    pairs = count_cooccurring_pairs(memberships, "b", "id")
    assert rows(pairs.groupBy("baskets").count()) == to_multiset([(2, 50_000)])


def test_wide_basket_pair_generation_is_distributed_across_tasks(spark):
    basket = spark.range(1_600).selectExpr("0 AS basket", "id AS item", "1600 AS width")
    partition_sizes = (
        _generate_pairs_in_blocks(basket)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    counts = [count for _, count in partition_sizes]
    assert sum(counts) == 1_600 * 1_599 // 2
    assert max(counts) <= 3 * sum(counts) / min(
        spark.sparkContext.defaultParallelism, 8
    )
