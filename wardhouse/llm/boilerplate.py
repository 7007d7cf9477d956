"""Remove boilerplate lines that appear on many different sites.

Lines are classified by distinct site count: a cookie banner appears on many sites, whereas a line
repeated a million times on one site may be real content. HyperLogLog sketches estimate the count in
bounded memory and merge in any order, so each task shuffles one row per line regardless of its
frequency. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from wardhouse.operators.hot_keys import skew_join
from wardhouse.sources.scratch import Scratch, materialize

_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 5, site_col: str = "source", precision: int = 12
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites, identified by `site_col`.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Lines that occur
    only in exact duplicates of one document are kept; otherwise a syndicated article would be
    removed from every site. Edited copies do lose their shared lines, so drop near duplicates first.

    All rows and columns are preserved, including rows with null or duplicate IDs. Lines are removed
    from `text` and counted in `n_lines_removed`, which overwrites any column of that name. Blank
    lines and null or empty texts are unchanged. Rows with a null site do not count toward
    `min_sites` but are still cleaned.

    Args:
        precision: each sketch has up to 2 ** precision registers. Lower values mean more lines
            need an exact count.
    """
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.materialize(hash_lines(docs, site_col))
        boilerplate = scratch.materialize(
            _find_boilerplate_lines(lines, min_sites, precision, scratch)
        )
        removals = materialize(
            skew_join(lines.drop("site"), boilerplate, ["line"], "doc_id")
            .groupBy("doc_id", "text_hash")
            .agg(collect_set("position").alias("positions")),
            "boilerplate",
        )

    doc_structs = docs.drop("n_lines_removed").select(struct("*").alias("row"))
    join_condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    # Most documents contain boilerplate, so `removals` grows with the corpus. A shuffle hash join
    # avoids sorting the document text.
    joined = doc_structs.join(removals.hint("shuffle_hash"), join_condition, "left")
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), positions), kept -> lines[kept])"
    )
    cleaned_text = coalesce(array_join(remaining_lines, "\n"), "row.text")
    return (
        joined.withColumn(
            "lines", when(isnotnull("positions"), split("row.text", "\n"))
        )
        .withColumn("row", col("row").withField("text", cleaned_text))
        .select(
            "row.*", coalesce(array_size("positions"), lit(0)).alias("n_lines_removed")
        )
    )


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line, with its position and `line` and `site` hashes."""
    site_hash = when(isnotnull(site_col), xxhash64(site_col))
    hashed_docs = docs.select(
        "doc_id", "text", xxhash64("text").alias("text_hash"), site_hash.alias("site")
    )
    exploded = hashed_docs.select(
        "*", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(" \t\r"))
    return exploded.filter(trimmed != "").select(
        "doc_id", "text_hash", "position", "site", xxhash64(trimmed).alias("line")
    )


def build_site_sketches(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Build an HLL `sketch` of sites for each `line`, with its `lowest` and `highest` text hash.

    Results from multiple crawls can be merged with `hll_union_agg`, `min` and `max`.
    """
    lines_with_site = lines.filter(isnotnull("site"))
    return lines_with_site.groupBy("line").agg(
        hll_sketch_agg("site", precision).alias("sketch"),
        F.min("text_hash").alias("lowest"),
        F.max("text_hash").alias("highest"),
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int, scratch: Scratch
) -> DataFrame:
    error_margin = 1 + _STANDARD_ERRORS * min_sites * 1.04 / math.sqrt(2**precision)
    candidates = scratch.materialize(
        build_site_sketches(lines, precision)
        .filter("lowest < highest")
        .select("line", hll_sketch_estimate("sketch").alias("sites"))
        .filter(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    verified = (
        skew_join(
            lines,
            candidates.filter(~is_above_margin).select("line"),
            ["line"],
            "doc_id",
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).union(verified).select("line")
