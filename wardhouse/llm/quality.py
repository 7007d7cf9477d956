"""A fastText-style document quality classifier using learned subword embeddings.

Each document is represented by the mean embedding of its hashed word and character n-grams, which a
softmax layer classifies as high or low quality (Joulin, Grave, Bojanowski and Mikolov, "Bag of
tricks for efficient text classification", 2016). The embeddings and the layer are trained with
stochastic gradient descent on a bounded sample. Scoring takes one corpus pass and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, make_valid_utf8, octet_length

from wardhouse.llm.labelled import sample_labelled_docs
from wardhouse.llm.words import (
    NON_BLANK,
    Words,
    lengths_to_offsets,
    iter_text_chunks,
    get_bytes_and_offsets,
    text_udf,
)
from wardhouse.sources.scratch import Scratch

_NUM_CLASSES = 2
_REPEATED_WORD_BUCKET = 0
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes a text's words, word bigrams and character n-grams into feature buckets.

    Character n-grams preserve case and span spaces, so they capture all-caps text and markup. All
    bigrams of a repeated word share one bucket, so repetition is learned once rather than per word.
    """

    bucket_bits: int = 18
    char_ngrams: Sequence[int] = (2, 3, 4)

    def families(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the bucket indices and per-text start and end offsets for each n-gram type."""
        words = Words(texts, NON_BLANK)
        hashes = words.hashes()
        shift = np.uint64(64 - self.bucket_bits)
        yield (hashes >> shift).view(np.int64), words.bounds[:-1], words.bounds[1:]

        starts, bigrams = words.shingles(hashes, 2)
        buckets = (bigrams >> shift).view(np.int64)
        buckets[hashes[starts] == hashes[starts + 1]] = _REPEATED_WORD_BUCKET
        offsets = np.searchsorted(starts, words.bounds)
        yield buckets, offsets[:-1], offsets[1:]

        code_points = np.frombuffer(
            get_bytes_and_offsets(texts)[0].decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        ngram_hashes = code_points * _HASH_MULTIPLIER
        for length in range(1, max(self.char_ngrams) + 1):
            if length in self.char_ngrams:
                buckets = (ngram_hashes >> np.uint32(32 - self.bucket_bits)).astype(
                    np.int64
                )
                yield buckets, offsets[:-1], np.maximum(
                    offsets[:-1], offsets[1:] - length + 1
                )
            ngram_hashes[:-length] ^= code_points[length:]
            ngram_hashes *= _HASH_MULTIPLIER

    def bags(self, texts: pa.Array) -> Iterator[FeatureBag]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        for chunk in iter_text_chunks(texts):
            families = list(self.families(chunk))
            for i in range(len(chunk)):
                text_buckets = [
                    buckets[starts[i] : ends[i]] for buckets, starts, ends in families
                ]
                buckets, counts = np.unique(
                    np.concatenate(text_buckets, dtype=np.int32), return_counts=True
                )
                yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality classifier.

    Attributes:
        max_rows: Maximum number of labelled documents to sample.
        max_bytes: Maximum total size of the text collected for training. Sampled documents that
            exceed the remaining budget are skipped rather than truncated.
        steps: Number of single-document updates, so a smaller sample trains for more epochs.
    """

    max_rows: int = 4_000
    max_bytes: int = 12 << 20
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 0.2
    seed: int = 0
    subwords: SubwordFeaturizer = SubwordFeaturizer()


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: per-bucket `embeddings` and the softmax `weights` and `bias`."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the full text's probability of label 1. Null and empty texts use only the bias."""
        # The layer is linear, so apply it once per bucket before averaging.
        log_odds = self.embeddings @ (self.weights[1] - self.weights[0])
        featurizer = self.subwords
        bias = float(self.bias[1] - self.bias[0])

        def score_batch(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for buckets, starts, ends in featurizer.families(texts):
                values = np.append(log_odds.take(buckets), np.float32(0))
                sums = np.add.reduceat(values, np.column_stack([starts, ends]).ravel())[
                    ::2
                ]
                totals += np.where(ends > starts, sums, 0)
                counts += ends - starts
            return pa.array(
                np.exp(-np.logaddexp(0, -bias - totals / np.maximum(counts, 1)))
            )

        return text_udf(score_batch, "double")(make_valid_utf8(text))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on a sample of `docs`, using each `doc_id`'s `label` (1 = high quality).

    Null and duplicate IDs and labels are handled as in `sample_labelled_docs`, and other columns
    are ignored. With no training examples, every text scores 0.5.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        sample = scratch.materialize(
            sample_labelled_docs(docs, labels, config.max_rows)
        )
        remaining_bytes, selected_keys = config.max_bytes, []
        for sort_key, size in sorted(
            sample.select("order", octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_keys.append(sort_key)
        keys_df = docs.sparkSession.createDataFrame(
            pa.table({"order": pa.array(selected_keys, "int64")})
        )
        selected = sample.join(broadcast(keys_df), "order")
        examples = (
            selected.withColumn("text", make_valid_utf8("text"))
            .toArrow()
            .sort_by("order")
        )
    return fit(examples["text"].combine_chunks(), examples["label"].to_numpy(), config)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose `text` scores at least `min_score`, preserving all columns."""
    return docs.filter(model.score("text") >= min_score)


def fit(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy with per-document SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    bags = list(config.subwords.bags(texts))
    embeddings = np.zeros(
        (1 << config.subwords.bucket_bits, config.dimensions), np.float32
    )
    weights = rng.normal(0, config.dimensions**-0.5, (_NUM_CLASSES, config.dimensions))
    weights = weights.astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    if not bags:
        return QualityModel(config.subwords, embeddings, weights, bias)

    # Averaging many embeddings dampens their updates, so scale up their learning rate.
    max_lr_scale = 1 / max(float(np.median([freqs @ freqs for _, freqs in bags])), 1e-6)
    for step, example_index in enumerate(rng.permutation(config.steps) % len(bags)):
        buckets, freqs = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = freqs @ vectors
        logits = weights @ doc_embedding + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[example_index]] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        lr_scale = min(max_lr_scale, 1 / max(float(freqs @ freqs), 1e-6))
        embeddings[buckets] = vectors - np.outer(freqs, lr_scale * (error @ weights))
        weights -= np.outer(error, doc_embedding)
        bias -= error
    return QualityModel(config.subwords, embeddings, weights, bias)
