"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

_NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(col(id_col).cast("string")) % _NUM_FOLDS == 0


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the rows of `labels` outside the holdout set."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents with their full `text`, `label` and pseudo-random `order`.

    Sampling uses ids alone, so only the sampled texts are shuffled. Labels other than 0 and 1, and
    rows with a null id, are ignored. Conflicting labels for an id resolve to 1, and multiple texts
    resolve to the lexicographically smallest.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).select("doc_id", "label")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("order", xxhash64("doc_id"))
        .orderBy("order")
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("order", "label").agg(
        coalesce(F.min("text"), lit("")).alias("text")
    )
