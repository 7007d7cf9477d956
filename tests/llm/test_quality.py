"""Tests that the quality classifier trains on a bounded sample and scores untruncated text."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, frame, rows
from wardhouse.llm.labelled import sample_labelled_docs
from wardhouse.llm.quality import TrainingConfig, drop_low_quality, train_quality_model

LABEL_SCHEMA = "doc_id bigint, label int"


def make_sample_text(seed: int) -> str:
    """Return clean text for odd seeds and deliberately corrupted text for even seeds."""
    words = generate_text(seed, 60).split()
    if seed % 2:
        return " ".join(words)
    if seed % 4:
        return "!! ".join(words).upper()
    return " ".join(word for word in words[:8] for _ in range(8))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, make_sample_text(n)) for n in range(200)] + make_edge_case_rows()
    )
    edge_case_labels = [
        (9001, 0),
        (9002, 0),
        (9005, 1),
        (9008, 1),
        (9008, 0),
        (None, 1),
        (9004, None),
    ]
    labels = frame(
        spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)] + edge_case_labels
    )
    return train_quality_model(
        docs, labels, TrainingConfig(steps=2_000, max_bytes=200_000)
    )


def test_filters_unseen_documents_by_quality(spark, model):
    docs = documents(spark, [(n, make_sample_text(n)) for n in range(1_000, 1_100)])
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == to_multiset(
        (n,) for n in range(1_001, 1_100, 2)
    )


def test_scores_match_softmax_computed_from_mean_embedding(spark, model):
    values = [
        *make_edge_case_rows(),
        (1, "a"),
        (2, make_sample_text(1) + " " + make_sample_text(2) * 50),
    ]
    for text, score in documents(spark, values).select("text", model.score()).collect():
        ((buckets, frequencies),) = model.subwords.bags(pa.array([text], pa.string()))
        exp_logits = np.exp(
            model.weights @ (frequencies @ model.embeddings[buckets]) + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-3)


def test_sample_respects_limit_and_excludes_unmatched_labels(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(50)])
    labels = frame(spark, LABEL_SCHEMA, [(n, 1) for n in range(40, 500)])
    assert sample_labelled_docs(docs, labels, 7).count() == 7
    assert sample_labelled_docs(docs, labels, 70).count() == 10


def test_scores_default_to_one_half_without_training_data(spark):
    untrained_model = train_quality_model(
        documents(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert set(
        rows(documents(spark, make_edge_case_rows()).select(untrained_model.score()))
    ) == {(0.5,)}
    assert not drop_low_quality(documents(spark, []), untrained_model).collect()
