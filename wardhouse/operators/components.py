"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import Scratch, materialize

_STEPS_IN_NODE_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another node in a two-column edge list.

    Each step merges every node into the lowest-ranked node among itself and its neighbours, then
    drops the resulting self-loops. The first steps rank by node id, which resolves stars and small
    clusters quickly. Later steps use a pseudorandom order, so even a chain converges in O(log n)
    steps. The component id is one of the component's nodes, not necessarily the smallest.
    The result is materialized and the intermediate tables are deleted.
    """
    with Scratch(edges.sparkSession, "contractions") as scratch:
        return materialize(_contract_graph(edges.toDF("a", "b"), scratch), "components")


def _contract_graph(edges: DataFrame, scratch: Scratch) -> DataFrame:
    edges = scratch.materialize(_normalize_edges(edges))
    contractions = []
    for step in count():
        parents = scratch.materialize(_select_parents(edges, step))
        contractions.append(parents)
        for endpoint in "ab":
            joined = lookup_join(edges, parents.toDF(endpoint, "parent"), [endpoint])
            edges = joined.withColumn(endpoint, col("parent")).drop("parent")
        edges = scratch.materialize(_normalize_edges(edges))
        if edges.isEmpty():
            break

    components = contractions.pop()
    for parents in reversed(contractions):
        components = lookup_join(
            parents, components.toDF("parent", "root"), ["parent"], "left"
        ).select("node", coalesce("root", "parent"))
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return undirected.distinct()


def _select_parents(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        order = lit(0) if step < _STEPS_IN_NODE_ORDER else xxhash64(endpoint, lit(step))
        return struct(order.alias("order"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))
