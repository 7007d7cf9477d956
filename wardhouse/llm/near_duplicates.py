"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max hash signatures.

1. Deduplicate documents with identical shingle sets using an aggregation.
2. Band the signatures so that similar documents hash to the same buckets.
3. Compare each bucket member with the bucket leader only, using their full shingle sets. This
   resolves pairs, and duplicate groups of any size, in linear time.
4. Check bucket members that are still in different groups, since they may match each other. Most
   share only boilerplate, so an all-pairs comparison is avoided. Exact prefix filtering on their
   rarest shingles leaves the few pairs that could reach the threshold, which are then verified.

Buckets are never truncated or collected into a single task.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from wardhouse.llm.minmax import compute_num_bands, shingle_set, signature
from wardhouse.operators.components import connected_components
from wardhouse.operators.hot_keys import (
    broadcast_if_small,
    skew_join,
    with_group_totals,
)
from wardhouse.sources.scratch import Scratch, materialize

_POSTINGS_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityRule:
    """Criteria for treating two documents as near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        similarity: Minimum Jaccard similarity between the two shingle sets.
        miss_rate: LSH false negative rate for a pair exactly at the threshold. It drops sharply
            for more similar pairs.
        seed: Random seed for the hash permutations.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"a setting is out of range in {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot exclude pairs on the boundary."""
        return Fraction(self.similarity).limit_denominator(1_000_000).as_integer_ratio()


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Label each row with the smallest `doc_id` in its connected component of near-duplicates.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    Null and blank texts have no shingles and never match. Rows with a null ID never match either,
    and are kept. Rows that share an ID are treated as one document with the matches of all their
    texts. Other columns are ignored, and empty input produces an empty result.

    Returns:
        `doc_id`, `n_shingles`, `component_id` and `kept`, which flags each group's smallest ID.
    """
    num_bands = compute_num_bands(rule.similarity, rule.miss_rate)
    signature_col = signature("text", rule.shingle_words, num_bands, rule.seed)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.materialize(
            docs.select("doc_id", signature_col.alias("signature")).select(
                "doc_id", "signature.*"
            )
        )
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        members = scratch.materialize(_get_bucket_members(valid_signatures))
        leader_pairs = scratch.materialize(_pair_with_bucket_leaders(members))
        shingle_sets = scratch.materialize(
            _compute_candidate_shingle_sets(docs, members, rule)
        )

        distinct_pairs = leader_pairs.select("leader", "doc_id").distinct()
        groups = connected_components(_verify_pairs(distinct_pairs, shingle_sets, rule))
        unresolved = scratch.materialize(_find_unresolved_docs(leader_pairs, groups))
        prefixes = scratch.materialize(
            _select_prefix_shingles(unresolved, shingle_sets, rule)
        )
        extra_edges = _verify_pairs(
            scratch.materialize(_generate_candidate_pairs(prefixes)), shingle_sets, rule
        )

        components = connected_components(
            _link_identical_sets(valid_signatures).union(groups).union(extra_edges)
        )
        component_ids = with_group_totals(
            components, ["component"], "node", smallest=F.min("node")
        )
        component_id = coalesce("smallest", "doc_id")
        report = signatures.join(
            component_ids, col("doc_id") == col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(report, "duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` flags as `kept`, preserving all columns."""
    duplicates = group_near_duplicates(docs, rule).filter("NOT kept").select("doc_id")
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest `doc_id` with the same shingle set."""
    duplicates = with_group_totals(
        signatures.select("doc_id", "digest"),
        ["digest"],
        "doc_id",
        having="first_id < last_id",
        first_id=F.min("doc_id"),
        last_id=F.max("doc_id"),
    )
    return duplicates.select("doc_id", "first_id")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per `bucket` and `doc_id` for buckets with multiple distinct shingle sets.

    `company` is the total size of a document's buckets. It is highest for the original document
    from which the variants derive.
    """
    deduplicated = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), any_value("buckets").alias("buckets")
    )
    exploded = deduplicated.select("doc_id", explode("buckets").alias("bucket"))
    collisions = with_group_totals(
        exploded, ["bucket"], "doc_id", having="size > 1", size=count("*")
    )
    doc_window = Window.partitionBy("doc_id")
    return collisions.select(
        "bucket",
        "doc_id",
        F.sum("size").over(doc_window).alias("company"),
        (col("bucket") == F.min("bucket").over(doc_window)).alias("first_bucket"),
    )


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each bucket's `leader` (the member with the highest `company`) with its other members."""
    leader = F.max(struct("company", "doc_id"))["doc_id"]
    with_leader = with_group_totals(members, ["bucket"], "doc_id", leader=leader)
    return with_leader.filter("doc_id != leader").select("bucket", "doc_id", "leader")


def _compute_candidate_shingle_sets(
    docs: DataFrame, members: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compute `shingles` only for documents that share a bucket with another document."""
    candidate_ids = broadcast_if_small(members.filter("first_bucket").select("doc_id"))
    candidates = docs.select("doc_id", "text").join(
        candidate_ids, "doc_id", "left_semi"
    )
    return candidates.select(
        "doc_id", shingle_set("text", rule.shingle_words).alias("shingles")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the ID pairs whose exact Jaccard similarity meets the threshold.

    The first ID column may be heavily skewed.
    """
    numerator, denominator = rule.ratio
    with_set_b = pairs.toDF("a", "b").join(shingle_sets.toDF("b", "set_b"), "b")
    joined = skew_join(
        with_set_b, shingle_sets.toDF("a", "set_a"), ["a"], "b", 8 * size("set_a")
    )
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return joined.filter(
        (numerator + denominator) * overlap >= numerator * total_size
    ).select("a", "b")


def _find_unresolved_docs(leader_pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Find non-leader documents that share a bucket with a non-leader from another `group`."""
    with_group = leader_pairs.join(
        groups.toDF("doc_id", "group"), "doc_id", "left"
    ).select("bucket", "doc_id", coalesce("group", "doc_id").alias("group"))
    unresolved = (
        _filter_multi_group_keys(with_group, "bucket")
        .select("doc_id", "group")
        .distinct()
    )
    return with_group_totals(unresolved, ["group"], "doc_id", group_size=count("*"))


def _filter_multi_group_keys(df: DataFrame, key: str, **aggregations) -> DataFrame:
    has_multiple_groups = F.min("group") < F.max("group")
    return with_group_totals(
        df, [key], "doc_id", having="mixed", mixed=has_multiple_groups, **aggregations
    )


def _select_prefix_shingles(
    unresolved: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Select each document's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles that also occur in another group are considered. Given the rarest shared shingle,
    the overlap cannot exceed the number of shingles that are at least as frequent. This bounds the
    size of the matching set by `largest_partner` (Xiao, Wang, Lin and Yu, WWW 2008).
    """
    numerator, denominator = rule.ratio
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(unresolved), "doc_id"
    ).select(
        *unresolved.columns,
        F.hash("shingles").alias("variant"),
        size("shingles").cast("bigint").alias("size"),
        "shingles",
    )
    postings = unresolved_sets.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_postings = _filter_multi_group_keys(postings, "shingle", holders=count("*"))
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("holders"), "shingle"
    )
    return (
        shared_postings.withColumn(
            "overlap", dense_rank().over(frequency_window).cast("bigint")
        )
        .filter(f"overlap * {denominator} >= size * {numerator}")
        .selectExpr(
            *unresolved.columns,
            "shingle",
            "size",
            f"overlap * {numerator + denominator} div {numerator} - size AS largest_partner",
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair documents from different groups that share a prefix shingle and meet the size bounds.

    Each shingle's largest group appears only on the index side of the self-join, so its members are
    never paired with each other. Postings are salted into blocks to spread out frequent shingles.
    """
    postings = _filter_multi_group_keys(
        prefixes,
        "shingle",
        blocks=ceil(count("*") / _POSTINGS_PER_BLOCK),
        smallest=F.min("size"),
        main_group=F.max(struct("group_size", "group"))["group"],
    ).filter("smallest <= largest_partner")
    index_side = postings.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
    probe_side = postings.filter("group != main_group").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return (
        probe_side.alias("x")
        .join(index_side.alias("y"), ["shingle", "block"])
        .filter("y.group = y.main_group OR x.group < y.group")
        .filter("x.size <= y.largest_partner AND y.size <= x.largest_partner")
        .selectExpr("x.doc_id AS a", "y.doc_id AS b")
        .distinct()
    )
