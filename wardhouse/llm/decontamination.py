"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles. A document span that is missing at most m of
them must contain at least one of any m + 1, so only the m + 1 least frequent in the corpus are used
as join keys (Chaudhuri, Ganti and Kaushik, ICDE 2006). Length and position filters then prune spans
that fall outside their document, and the remaining candidates are verified word by word.

The corpus is scanned twice: once to count shingles and once to probe. Only the words around each
hit are shuffled, and the benchmark remains a distributed table.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardhouse.llm.probing import ShingleFilter, words_and_shingles
from wardhouse.operators.hot_keys import broadcast_if_small, skew_join
from wardhouse.sources.scratch import Scratch


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    Attributes:
        window_words: the window size in words. A shorter benchmark item forms a single window.
        shingle_words: the shingle size in words.
        containment: the fraction of a window's shingles that must match at their expected offsets.
            1 requires an exact match; lower values allow word substitutions.
        hit_percent: the minimum percentage of a document's words covered by matching windows.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_percent: int = 5

    def __post_init__(self):
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(f"no window could occur under {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Report the overlap between each row of `docs` and the `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
    Null and empty texts have no words in either input. Each row is evaluated independently, even
    if its id is null or duplicated, and other columns are ignored. Item ids are deduplicated; an
    item with a null id still matches but is not listed. An empty benchmark matches nothing.

    Returns:
        `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by matching windows), `spans` (word
        ranges, as `start` and exclusive `end`), sorted `item_ids` and `contaminated`.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    shingles = scratch.materialize(_build_window_shingles(benchmark, rule))
    shingle_counts = ShingleFilter.of(shingles).occurrences(docs)
    prefixes = scratch.materialize(
        _select_prefix_shingles(shingles, shingle_counts, rule)
    )

    max_offset = rule.window_words - rule.shingle_words
    probe = ShingleFilter.of(prefixes).probe(
        "text", before=max_offset, onward=rule.window_words
    )
    probed_docs = scratch.materialize(
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), probe.alias("probe")
        ).select(
            monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "probe.*"
        )
    )
    hits = probed_docs.select("row", "n_words", inline("hits"))
    prefix_bytes = 4 * octet_length(to_json(struct("words", "item_ids")))
    candidates = skew_join(hits, prefixes, ["shingle"], "row", prefix_bytes)
    doc_matches = _merge_spans_per_document(_verify_candidates(candidates, max_offset))

    n_hit = coalesce("n_hit", lit(0))
    return probed_docs.join(doc_matches, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    report = find_contamination(docs, benchmark, rule)
    flagged = Scratch(docs.sparkSession, "contaminated").materialize(
        report.filter("contaminated").select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"])
    join_condition &= xxhash64(docs["text"]) == flagged["text_hash"]
    return docs.join(broadcast_if_small(flagged), join_condition, "left_anti")


def _build_window_shingles(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per `shingle` of each window, with its `offset` in the window's `words`."""
    tokenized = words_and_shingles("text", rule.shingle_words)
    items = benchmark.select("item_id", tokenized.alias("item")).select(
        "item_id", "item.*"
    )
    last_start = greatest(size("words") - rule.window_words + 1, lit(1))
    windows = items.withColumn("start", explode(sequence(lit(1), last_start))).select(
        "item_id",
        F.slice("words", "start", rule.window_words).alias("words"),
        F.slice("shingles", "start", rule.window_words - rule.shingle_words + 1).alias(
            "shingles"
        ),
    )
    return windows.select(
        "item_id",
        "words",
        least(size("words"), lit(rule.shingle_words)).alias("width"),
        posexplode("shingles").alias("offset", "shingle"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_counts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain one."""
    sort_key = struct(
        coalesce("occurrences", lit(0)).alias("occurrences"), "shingle", "offset"
    )
    windows = (
        shingles.join(shingle_counts, "shingle", "left")
        .groupBy("words", "width")
        .agg(
            collect_set("item_id").alias("item_ids"),
            collect_set(sort_key).alias("ranked"),
        )
        .withColumn(
            "needed", ceil(size("ranked") * Decimal(str(rule.containment))).cast("int")
        )
    )
    prefix = F.slice(sort_array("ranked"), 1, size("ranked") - col("needed") + 1)
    prefixes = windows.select("words", "width", "item_ids", "needed", inline(prefix))
    return prefixes.filter("occurrences > 0").drop("occurrences")


def _verify_candidates(candidates: DataFrame, max_offset: int) -> DataFrame:
    """Return the `start` and `end` of each candidate span that meets the containment threshold."""
    start = col("position") - col("offset")
    start_in_context = (least("position", lit(max_offset)) - col("offset")).cast("int")

    def shingle_matches(shingle_start: Column) -> Column:
        doc_words = F.slice("context", start_in_context + shingle_start, "width")
        return doc_words == F.slice("words", shingle_start, "width")

    shingle_starts = sequence(lit(1), size("words") - col("width") + 1)
    in_bounds = (start >= 0) & (start + size("words") <= col("n_words"))
    is_match = when(in_bounds, size(F.filter(shingle_starts, shingle_matches))) >= col(
        "needed"
    )
    return candidates.filter(is_match).select(
        "row", "item_ids", start.alias("start"), (start + size("words")).alias("end")
    )


def _merge_spans_per_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    spans = (
        matches.withColumn("apart", col("start") > prev_max_end)
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy("row", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
    )
    return spans.groupBy("row").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        item_ids.alias("item_ids"),
    )
