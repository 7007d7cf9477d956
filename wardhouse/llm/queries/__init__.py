"""Predefined reports that apply each corpus operator to the tables in a directory.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet` (item_id,
text) and `labels.parquet` (doc_id, quality, toxic). The `.sql` files in this package are DuckDB
reference queries for the deterministic results.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from wardhouse.llm import mixing
from wardhouse.llm.boilerplate import remove_boilerplate
from wardhouse.llm.decontamination import find_contamination
from wardhouse.llm.labelled import is_held_out, get_training_labels
from wardhouse.llm.license_templates import BASE_PHRASES, NOTICES
from wardhouse.llm.licenses import scan_licenses
from wardhouse.llm.near_duplicates import SimilarityRule, group_near_duplicates
from wardhouse.llm.quality import train_quality_model
from wardhouse.llm.sharding import shuffle_table_into_shards
from wardhouse.llm.token_files import read_token_files, write_token_files
from wardhouse.llm.tokenizing import Tokenization
from wardhouse.llm.toxicity import train_toxicity_model
from wardhouse.sources.scratch import materialize, create_scratch_folder


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, name))


def definition(name: str) -> str:
    """Return the reference SQL for the named report."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 16 shards and report their positions, sizes and checksums.

    Shards are balanced by row count, so `law` is `rows`. Adding a shard requires a full reshuffle,
    so `grown_shard` is always null.
    """
    sharded = shuffle_table_into_shards(
        spark, table_location(data_dir, "documents"), shards=16
    )
    return sharded.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.85 on word trigrams."""
    rule = SimilarityRule(shingle_words=3, similarity=0.85)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), rule)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality and apply a lenient threshold of 0.3."""
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    return _classify_docs(docs, train_quality_model(docs, labels).score(), 0.3)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with positions for the three base ones.

    `score` is the highest coverage of any template, or 0 if none match.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _to_sorted_csv(col("base.label")).alias("base_labels"),
        _to_sorted_csv(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in distinct texts from five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"), min_sites=5)
    return cleaned.select("doc_id", "text", "n_lines_removed")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and outcome for a sample of half the tokens.

    Each source, language and topic is weighted in proportion to the square root of its size.
    """
    doc_strata = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            "lang",
            mixing.vocabulary_topic().alias("topic"),
            mixing.word_count().alias("n_tokens"),
        ),
        "strata",
    )
    dimensions = {name: col(name) for name in ("source", "lang", "topic")}
    cells = mixing.count_tokens_per_cell(doc_strata, dimensions, col("n_tokens"))
    mixture = mixing.rake(
        cells, mixing.compute_temperature_weights(cells), token_share=0.5
    )
    weighted = mixture.with_probability(doc_strata, dimensions)
    return weighted.withColumn("kept", mixing.is_sampled(col("probability")))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset, length and CRC-32."""
    tokenization = Tokenization.load("word_bpe_49k.json", end_id=1, by_word=True)
    location = create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), location, tokenization)
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply a threshold of 0.5."""
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return _classify_docs(docs, train_toxicity_model(docs, labels).score(), 0.5)


def _classify_docs(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
