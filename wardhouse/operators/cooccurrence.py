"""Co-occurrence counts for pairs of items in the same basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
)

from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.sources.scratch import materialize


def count_cooccurring_pairs(
    memberships: DataFrame, basket_col: str, item_col: str, width_threshold: int = 32
) -> DataFrame:
    """Return each pair `item_a` < `item_b` in at least 2 baskets, with its exact `baskets` count.

    `memberships` must be deduplicated. Narrow baskets (up to `width_threshold` shared items) are
    grouped by contents and exploded into a bounded number of pairs each. Wide baskets are only
    checked against candidate pairs, since a pair must also occur in another basket to reach 2.
    """
    df = memberships.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    shared_items = df.groupBy("item").count().filter("count > 1")
    df = lookup_join(df, shared_items, ["item"], "left_semi")
    widths = df.groupBy("basket").agg(count("*").alias("width"))
    wide_baskets = materialize(
        widths.filter(col("width") > width_threshold), "wide-baskets"
    )

    if wide_baskets.isEmpty():
        return _count_narrow_basket_pairs(df).filter("baskets > 1")
    narrow_pairs = _count_narrow_basket_pairs(
        lookup_join(df, wide_baskets, ["basket"], "left_anti")
    )
    wide_pairs = _find_wide_basket_pairs(
        lookup_join(df, wide_baskets, ["basket"]), narrow_pairs
    )
    return _sum_pair_counts(union_all([narrow_pairs, wide_pairs])).filter("baskets > 1")


def _count_narrow_basket_pairs(df: DataFrame) -> DataFrame:
    itemset_counts = (
        df.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    return _sum_pair_counts(
        itemset_counts.selectExpr(
            "*", "posexplode(items) AS (index, item_a)"
        ).selectExpr(
            "item_a",
            "explode(slice(items, index + 2, size(items))) AS item_b",
            "baskets",
        )
    )


def _find_wide_basket_pairs(df: DataFrame, narrow_pairs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a candidate pair in a wide basket.

    Pairs that occur only in wide baskets are generated from the smaller basket, using only the
    items that also appear in a larger one.
    """
    size_key = struct("width", "basket")
    widest_per_item = df.groupBy("item").agg(F.max(size_key).alias("widest"))
    overlap = lookup_join(df, widest_per_item, ["item"]).filter(
        size_key < col("widest")
    )
    wide_candidates = _generate_pairs_in_blocks(overlap)
    df = df.drop("width")
    candidates = (
        union_all([narrow_pairs, wide_candidates]).select("item_a", "item_b").distinct()
    )
    item_a_matches = lookup_join(candidates, df.toDF("basket", "item_a"), ["item_a"])
    pair_matches = lookup_join(
        item_a_matches, df.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi"
    )
    return pair_matches.select("item_a", "item_b", lit(1).alias("baskets"))


def _generate_pairs_in_blocks(df: DataFrame) -> DataFrame:
    """Generate each basket's item pairs, hashing items into blocks to parallelize the self-join."""
    df = df.select("basket", "item", ceil(sqrt("width")).alias("blocks"))
    blocked = df.selectExpr(
        "basket", "item item_a", "pmod(xxhash64(item), blocks) block"
    )
    replicated = df.selectExpr(
        "basket", "item item_b", "explode(sequence(0, blocks - 1)) block"
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        blocked.repartition(num_partitions, "basket", "block")
        .join(
            replicated.repartition(num_partitions, "basket", "block"),
            ["basket", "block"],
        )
        .filter("item_a < item_b")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
