"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the output of the previous stage. `sf_dir` is the directory containing
`documents.parquet`, `labels.parquet` and `benchmark.parquet`.

Stages do not modify row contents: extra columns pass through regardless of name, text is never
truncated, and empty input produces empty output.

    spark-submit --py-files wardhouse.zip corpus_pipeline.py CORPUS_FOLDER SHARD_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse import build_session
from wardhouse.llm.decontamination import drop_contaminated
from wardhouse.llm.labelled import get_training_labels
from wardhouse.llm.mixing import mix_to_targets, vocabulary_topic, word_count
from wardhouse.llm.near_duplicates import SimilarityRule, drop_near_duplicates
from wardhouse.llm.quality import drop_low_quality, train_quality_model
from wardhouse.llm.queries import read_table
from wardhouse.llm.sharding import shuffle_into_shards, write_shards
from wardhouse.sources.scratch import Scratch

TOKEN_FRACTION = 0.5
NUM_SHARDS = 16


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop low-quality documents. Without labels, keep all rows.

    Rows are scored independently, even with null or duplicate IDs. Null text is treated as empty.
    """
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    return drop_low_quality(docs, train_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates.

    Rows without words or without an id all stay. Rows that repeat an id stay or go together.
    """
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, similarity=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words.

    Rows are checked independently, even with null or duplicate IDs. Rows with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample `TOKEN_FRACTION` of the words, downsampling the largest sources, languages and topics.

    A null source, language or topic is treated as a separate group in that dimension. Rows with no
    words are sampled normally, and rows with the same ID (including null) share one random draw.
    """
    dimensions = {
        "source": col("source"),
        "lang": col("lang"),
        "topic": vocabulary_topic(),
    }
    return mix_to_targets(docs, dimensions, word_count(), token_share=TOKEN_FRACTION)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents into `NUM_SHARDS` equal shards, adding or replacing `shard` and `slot`.

    Every row is assigned its own slot, including all-null and duplicate rows.
    """
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared scratch directory.

    Each stage's output is deleted once the next stage completes. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument(
        "shards", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.shards)


if __name__ == "__main__":
    main()
