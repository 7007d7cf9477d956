"""Detect license names and notices by diagonal voting.

Each word k-gram shared by a document and a template votes for an alignment, or diagonal: its
position in the document minus its position in the template. An exact copy puts all its votes on
one diagonal, and an insertion or deletion shifts the remaining votes to a neighbouring one
(Wilbur and Lipman, PNAS 1983). The corpus is read once, and only the votes are shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wardhouse.llm.license_templates import TEMPLATES, Template
from wardhouse.llm.probing import ShingleFilter, words_and_shingles
from wardhouse.operators.hot_keys import skew_join
from wardhouse.sources.scratch import Scratch

_CANDIDATE_COLUMNS = ("row", "template", "label", "length", "width")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find the spans that match a license template in each row of `docs`.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased, so
    punctuation and line breaks are ignored. Null and empty texts have no words and no matches.
    Each row is scanned independently, even if its id is null or duplicated. Other columns are
    ignored, and an empty input produces an empty result.

    Args:
        ngram_size: the number of words per k-gram. Templates of this length or shorter must match
            exactly, and every occurrence is reported.
        max_drift: the maximum number of words inserted or deleted at one position.
        min_coverage: the minimum fraction of a template's words that must match, in order.

    Returns:
        `doc_id`, `n_words` and `matches` in text order. A match has its `start` and exclusive
        `end` in words, the index of its `template`, that template's `label`, and its `coverage`.
    """
    scratch = Scratch(docs.sparkSession, "licenses")
    ngrams = scratch.materialize(
        _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    )
    probe = ShingleFilter.of(ngrams).probe("text", before=0, onward=ngram_size)
    probed_docs = scratch.materialize(
        docs.select("doc_id", probe.alias("probe")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "probe.*"
        )
    )
    ngram_bytes = 4 * octet_length(to_json(struct("label", "gram")))
    hits = probed_docs.select("row", inline("hits"))
    votes = skew_join(hits, ngrams, ["shingle"], "row", ngram_bytes)

    bands = _merge_diagonals(votes.repartition("row"), max_drift)
    spans = _verify_bands(bands.filter(expr("votes * width / length") >= min_coverage))
    match = struct("start", "end", "template", "label", "coverage")
    doc_matches = (
        spans.filter(col("coverage") >= min_coverage)
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return probed_docs.join(doc_matches, "row", "left").select(
        "doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    """Return one row per template k-gram, with its `offset`, words and `shingle` hash."""
    template_table = pa.Table.from_pylist(
        [
            {"template": index, **template._asdict()}
            for index, template in enumerate(templates)
        ],
        pa.schema({"template": pa.int32(), "label": pa.string(), "text": pa.string()}),
    )
    tokenized = (
        spark.createDataFrame(template_table)
        .coalesce(1)
        .withColumn("x", words_and_shingles("text", k))
    )
    ngrams = tokenized.select(
        "template",
        "label",
        "x.words",
        posexplode("x.shingles").alias("offset", "shingle"),
    )
    return ngrams.select(
        "template",
        "label",
        size("words").alias("length"),
        least(size("words"), lit(k)).alias("width"),
        "offset",
        "shingle",
        F.slice("words", col("offset") + 1, k).alias("gram"),
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Count the votes per diagonal and merge neighbouring diagonals into bands."""
    hit = struct("position", "offset", "context", "gram")
    diagonals = votes.groupBy(
        *_CANDIDATE_COLUMNS, expr("position - offset").alias("diagonal")
    ).agg(count("*").alias("votes"), collect_list(hit).alias("hits"))
    # Allow less drift for short templates, so consecutive copies are never merged into one match.
    allowed_drift = least(expr("(length - width) div 2"), lit(max_drift))
    window_spec = Window.partitionBy("row", "template").orderBy("diagonal")
    return (
        diagonals.withColumn(
            "apart", col("diagonal") - lag("diagonal").over(window_spec) > allowed_drift
        )
        .withColumn("band", count_if("apart").over(window_spec))
        .groupBy(*_CANDIDATE_COLUMNS, "band")
        .agg(F.sum("votes").alias("votes"), flatten(collect_list("hits")).alias("hits"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Compute each band's span and coverage from the hits that match the template in order."""
    width = col("width")

    def build_span(
        start: Column, end: Column, template_end: Column, matched_words: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "reached": template_end,
            "found": matched_words,
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def extend_span(acc: Column, hit: Column) -> Column:
        end = hit["position"] + width
        template_end = hit["offset"] + width
        new_words = least(width, template_end - acc["reached"], end - acc["end"])
        start = coalesce(acc["start"], hit["position"])
        extends_match = (F.slice(hit["context"], 1, width) == hit["gram"]) & (
            new_words > 0
        )
        extended_span = build_span(start, end, template_end, acc["found"] + new_words)
        return when(extends_match, extended_span).otherwise(acc)

    empty_span = build_span(lit(None), lit(0), lit(0), lit(0))
    spans = bands.withColumn(
        "span", aggregate(sort_array("hits"), empty_span, extend_span)
    )
    return spans.selectExpr(
        "row",
        "template",
        "label",
        "span.start",
        "span.end",
        "span.found / length AS coverage",
    )
