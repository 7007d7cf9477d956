"""Tests for the built-in reports and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_sql,
    extract_words,
)
from tests.support import to_multiset, frame, rows
from wardhouse.llm import queries
from wardhouse.llm.labelled import is_held_out, get_training_labels


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "texts_without_boilerplate"]
)
def test_report_matches_reference_sql(spark, small_extract, name):
    expected = run_sql(queries.definition(name), small_extract)
    assert rows(getattr(queries, name)(spark, small_extract)) == to_multiset(expected)


@pytest.mark.parametrize(
    "report, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_meet_accuracy_on_held_out_rows(
    spark, medium_extract, report, label, accuracy
):
    labels = dict(run_sql(f"SELECT doc_id, {label} FROM labels", medium_extract))
    scored_rows = report(spark, medium_extract).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_training_labels_exclude_held_out_rows(spark, small_extract):
    labels = queries.read_table(spark, small_extract, "labels")
    assert not labels.filter(is_held_out()).isEmpty()
    assert get_training_labels(labels, "quality").filter(is_held_out()).isEmpty()


def test_shard_assignment_reports_sizes_and_checksums(spark, small_extract):
    texts = run_sql("SELECT doc_id, encode(text) FROM documents", small_extract)
    assignment_df = queries.shard_assignment(spark, small_extract)
    assert rows(assignment_df, "doc_id", "size", "text_crc32") == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )


def test_license_mentions_match_brute_force(spark, medium_extract):
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    texts = dict(run_sql("SELECT doc_id, text FROM documents", medium_extract))
    for row in queries.license_mentions(spark, medium_extract).collect():
        words = extract_words(texts.pop(row.doc_id))
        matches = {
            start: phrases[phrase]
            for start in range(len(words))
            for num_words in (2, 3)
            if (phrase := " ".join(words[start : start + num_words])) in phrases
        }
        first_start = min(matches, default=None)
        last_start = max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (len(words), len(matches), first_start, last_start, labels)
        assert set(matches.values()) <= set(row.labels.split(","))
    assert not texts


def test_mixture_keeps_half_the_tokens_with_temperature_scaled_languages(
    spark, medium_extract
):
    mixture_df = queries.source_mixture(spark, medium_extract)
    totals_df = mixture_df.groupBy("lang").agg(
        F.sum("n_tokens"), expr("sum(n_tokens * probability)")
    )
    _, input_tokens, expected_tokens = zip(*totals_df.collect())
    scale = sum(input_tokens) / 2 / sum(tokens**0.5 for tokens in input_tokens)
    assert expected_tokens == pytest.approx(
        [scale * tokens**0.5 for tokens in input_tokens], rel=0.01
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [(n, generate_text(n, 60)) for n in range(120)]
    # Synthetic low-quality, near-duplicate and benchmark-contaminated documents.
    low_quality = [
        (200 + n, "!! ".join(generate_text(200 + n, 60).upper().split()))
        for n in range(40)
    ]
    duplicates = [(300 + n, f"{text} indeed") for n, text in clean[:40]]
    contaminated = [
        (400 + n, f"{generate_text(400 + n, 40)} {generate_text(500, 20)}")
        for n in range(40)
    ]
    values = [
        (*doc, [None, "en"][i % 2], ["a", "a", None][i % 3])
        for i, doc in enumerate(
            clean + low_quality + duplicates + contaminated + make_edge_case_rows()
        )
    ]
    labels = (
        [(n, 1) for n, _ in clean[:60]]
        + [(n, 0) for n, _ in low_quality[:20]]
        + [(None, None)]
    )
    schema = "doc_id bigint, text string, lang string, source string"
    tables = {
        "documents": documents(spark, values, schema),
        "labels": frame(spark, "doc_id bigint, quality int", labels),
        "benchmark": frame(
            spark, "item_id bigint, text string", [(1, generate_text(500, 20))]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / "full" / f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path / "full"))
    assert sorted(result_df.columns) == sorted(tables["documents"].columns)
    output_rows = result_df.select("doc_id", "shard").collect()
    assert {row.doc_id for row in output_rows} <= {
        doc_id for doc_id, _ in clean + make_edge_case_rows()
    }
    assert sum(row.doc_id in range(120) for row in output_rows) >= 50
    shard_sizes = Counter(row.shard for row in output_rows)
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_passes_edge_case_rows_through_unchanged(spark, tmp_path, name, stage):
    values = [
        (*row, None, None if row[1] is None else "a") for row in make_edge_case_rows()
    ]
    docs = documents(
        spark, values, "doc_id bigint, text string, lang string, source string"
    )
    labels = [(doc_id, 1) for doc_id, _ in make_edge_case_rows() if doc_id != 9005] + [
        (9001, None)
    ]
    benchmark_items = [(1, generate_text(1, 20)), (2, ""), (None, None)]
    frame(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame(spark, "item_id int, text string", benchmark_items).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result_df = stage(spark, docs, str(tmp_path))
    assert sorted(result_df.columns) == sorted(docs.columns)
    actual = rows(result_df, "doc_id", "text", "lang", "source")
    if name == "mixing":
        assert actual and actual.items() <= to_multiset(values).items()
    else:
        assert actual == to_multiset(values)
