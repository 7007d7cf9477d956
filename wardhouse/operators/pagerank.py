"""Weighted PageRank over edges defined by group membership.

Within a group, every source node has an edge of weight 1 to every target node except itself.
Enumerating those edges would be quadratic in the group size. Instead, a group with multiple
sources and targets becomes a relay vertex that sums its sources' contributions and forwards the
total to each target, and a negative self-loop cancels a node's contribution to itself.
Teleportation is modelled as one more relay, so an iteration is two joins and two aggregations,
with no total to collect in between. The teleport vertex connects to every node, so it is salted:
its score is replicated across buckets that each cover a subset of the nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import Scratch, materialize

_NODE, _RELAY, _JUMP = "n", "r", "j"
_ITERATIONS_PER_PLAN = 4
_TELEPORT_BUCKETS = 4096


def grouped_pagerank(
    nodes: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute `weight_in`, `weight_out` and `score` per `node`. Scores start uniform and sum to 1.

    Args:
        nodes: one row per string `node`.
        members: one row per string `group` and `node`, with the boolean columns `gives` (the node
            is a source) and `receives` (the node is a target).
        iterations: number of synchronous score updates.
        damping: fraction of a node's score propagated along its outgoing edges. The remainder, or
            the whole score of a dangling node, is distributed uniformly over all nodes.
    """
    spark = nodes.sparkSession
    with Scratch(spark, "pagerank") as scratch:
        edges = scratch.materialize(_build_weighted_edges(members))
        nodes = nodes.withColumn("vertex", _vertex(_NODE, "node"))
        nodes = scratch.materialize(
            nodes.join(_sum_node_weights(edges), "vertex", "left").fillna(0)
        )
        uniform_prob = lit(1 / max(nodes.count(), 1))

        outgoing, forwarding = run_in_parallel(
            spark,
            [
                lambda: scratch.materialize(
                    _build_outgoing_transitions(nodes, edges, damping)
                ),
                lambda: scratch.materialize(
                    _build_forwarding_transitions(nodes, edges, uniform_prob)
                ),
            ],
        )
        scores = nodes.select("vertex", uniform_prob.alias("score"))
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(
                _salt_teleport_vertex(_propagate_scores(scores, outgoing)), forwarding
            )
            if iteration % _ITERATIONS_PER_PLAN == 0:
                scores = scratch.materialize(scores)
        return materialize(nodes.join(scores, "vertex").drop("vertex"), "scores")


def _vertex(prefix: str, name: Column | str) -> Column:
    """Build a vertex id with a type prefix, so that nodes and relays can share one column."""
    return concat(lit(prefix), name)


def _build_weighted_edges(members: DataFrame) -> DataFrame:
    """Build up to three weighted edges per member. `reach` counts the nodes an edge represents."""
    is_source = col("gives")
    is_target = col("receives")
    group_stats = members.groupBy("group").agg(
        count_if(is_source).alias("givers"),
        count_if(is_target).alias("receivers"),
        F.min(when(is_source, col("node"))).alias("a_giver"),
        F.min(when(is_target, col("node"))).alias("a_receiver"),
    )
    single_source = col("givers") == 1
    single_target = (col("receivers") == 1) & ~single_source
    needs_relay = (col("givers") > 1) & (col("receivers") > 1)
    node = _vertex(_NODE, "node")
    relay = _vertex(_RELAY, "group")

    def build_edge(
        condition: Column,
        source: Column,
        target: Column,
        weight: int = 1,
        reach: str = "1",
    ) -> Column:
        return when(
            condition,
            struct(
                source.alias("source"),
                target.alias("target"),
                lit(weight).alias("weight"),
                expr(reach).alias("reach"),
            ),
        )

    candidates = array(
        build_edge(single_source & is_target, _vertex(_NODE, "a_giver"), node),
        build_edge(single_target & is_source, node, _vertex(_NODE, "a_receiver")),
        build_edge(needs_relay & is_source, node, relay, reach="receivers"),
        build_edge(needs_relay & is_target, relay, node, reach="givers"),
        build_edge(is_source & is_target, node, node, weight=-1),
    )
    return (
        lookup_join(members, group_stats, ["group"])
        .select(inline(candidates))
        .dropna(subset="source")
        .groupBy("source", "target", "reach")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def _sum_node_weights(edges: DataFrame) -> DataFrame:
    endpoint_weights = [
        edges.selectExpr("target AS vertex", "weight * reach AS weight_in"),
        edges.selectExpr("source AS vertex", "weight * reach AS weight_out"),
    ]
    return (
        union_all(endpoint_weights)
        .filter(col("vertex").startswith(_NODE))
        .groupBy("vertex")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )


def _build_outgoing_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the transitions from each node to other nodes, relays and the teleport vertex."""
    has_out_edges = col("weight_out") > 0
    sources = nodes.filter(has_out_edges).selectExpr("vertex AS source", "weight_out")
    edge_transitions = lookup_join(edges, sources, ["source"]).select(
        "source", "target", (damping * col("weight") / col("weight_out")).alias("share")
    )
    teleports = nodes.select(
        "vertex", lit(_JUMP), when(has_out_edges, 1 - damping).otherwise(1.0)
    )
    return edge_transitions.union(teleports)


def _build_forwarding_transitions(
    nodes: DataFrame, edges: DataFrame, uniform_prob: Column
) -> DataFrame:
    """Build the transitions that forward relay and teleport scores while preserving node scores."""
    relay_edges = edges.filter(col("source").startswith(_RELAY))
    salt = pmod(xxhash64("vertex"), lit(_TELEPORT_BUCKETS)).cast("string")
    return (
        relay_edges.select("source", "target", lit(1.0).alias("share"))
        .union(nodes.select(_vertex(_JUMP, salt), "vertex", uniform_prob))
        .union(nodes.select("vertex", "vertex", lit(1.0)))
    )


def _salt_teleport_vertex(scores: DataFrame) -> DataFrame:
    """Replace the teleport vertex's row with one copy per salt bucket."""
    salted_ids = (
        f"transform(sequence(0, {_TELEPORT_BUCKETS - 1}), lane -> vertex || lane)"
    )
    explode_expr = (
        f"explode(if(vertex = '{_JUMP}', {salted_ids}, array(vertex))) AS vertex"
    )
    return scores.selectExpr(explode_expr, "score")


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        lookup_join(
            scores, transitions.withColumnRenamed("source", "vertex"), ["vertex"]
        )
        .groupBy(col("target").alias("vertex"))
        .agg(expr("sum(score * share) AS score"))
    )
