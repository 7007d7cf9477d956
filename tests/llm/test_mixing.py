"""Tests that raking matches all target marginals simultaneously using only built-in expressions."""

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, get_physical_plan, rows
from wardhouse.llm import mixing

DIMENSIONS = ("source", "lang", "topic")
DOC_SCHEMA = "doc_id bigint, text string, source string"


def skewed(spark):
    """Create data where one source has two thirds of the rows and language correlates with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE id % 6 WHEN 0 THEN 'books' WHEN 1 THEN NULL ELSE 'web' END AS source",
        "if(id % 5 < if(id % 6 > 1, 4, 2), 'en', 'fr') AS lang",
        "int(id % 7 < 2) AS topic",
        "10 + id % 11 AS n",
    )


def shares(df, dimension):
    token_counts = dict(df.groupBy(col(dimension).cast("string")).sum("n").collect())
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_sample_matches_all_marginals_without_python_udfs_or_shuffle(spark):
    targets = {
        "source": {"web": 0.4, "books": 0.35, mixing.OTHER: 0.25},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"0": 0.6, "1": 0.4},
    }
    dimensions = {name: col(name) for name in DIMENSIONS}
    sample_df = mixing.mix_to_targets(
        skewed(spark), dimensions, col("n"), targets, token_share=0.3
    )
    for name in DIMENSIONS:
        assert shares(sample_df, name) == pytest.approx(targets[name], abs=0.015)
    assert sample_df.count() == pytest.approx(18_000, rel=0.03)
    assert not any(
        node in get_physical_plan(sample_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_underrepresented_source_is_fully_sampled_and_unweighted_source_is_dropped(
    spark,
):
    dimensions = {"source": col("source")}
    cells = mixing.count_tokens_per_cell(skewed(spark), dimensions, lit(1))
    mixture = mixing.rake(
        cells, {"source": {"web": 1, "books": 9, "absent": 5}}, token_share=0.6
    )
    weighted_df = mixture.with_probability(cells, dimensions)
    probabilities = dict(weighted_df.select("source", "probability").collect())
    assert probabilities == pytest.approx({"books": 1, "web": 0.5, None: 0})
    assert mixture.gap < 0.005
    assert dict(
        mixing.compute_temperature_weights(cells)["source"].collect()
    ) == pytest.approx({"web": 200, "books": 100, mixing.OTHER: 100})


def test_high_cardinality_dimension_meets_per_source_targets(spark):
    docs = spark.range(15_000).selectExpr(
        "id AS doc_id",
        "if(id < 10000, string(id), 'hot') AS source",
        "id AS value",
        "0 AS weight",
    )
    dimensions = {"source": col("source")}
    scale = 7_500 / (5_000**0.5 + 10_000)
    probability = when(col("source") == "hot", scale / 5_000**0.5).otherwise(scale)

    sample_df = mixing.mix_to_targets(docs, dimensions, lit(1))
    assert sample_df.filter("source = 'hot'").count() / 7_500 == pytest.approx(
        0.007, abs=0.003
    )
    assert sorted(sample_df.collect()) == sorted(
        docs.filter(mixing.is_sampled(probability)).collect()
    )
    assert sample_df.columns == docs.columns
    assert not any(node in get_physical_plan(sample_df) for node in ("Python", "Arrow"))


def test_joined_factors_match_inlined_factors(spark):
    dimensions = {name: col(name) for name in DIMENSIONS}
    cells = mixing.count_tokens_per_cell(skewed(spark), dimensions, col("n"))
    unused_weights = {f"absent{i}": 1 for i in range(2_000)}

    def compute_probabilities(source_weights):
        targets = {"source": source_weights, "lang": {"en": 1, "fr": 1}}
        weighted_df = mixing.rake(cells, targets, 0.3).with_probability(
            cells, dimensions
        )
        return {row[:3]: row.probability for row in weighted_df.collect()}

    for source_weights in ({"web": 2, mixing.OTHER: 1}, {"books": 0, mixing.OTHER: 1}):
        assert compute_probabilities(source_weights | unused_weights) == pytest.approx(
            compute_probabilities(source_weights)
        )


def test_conflicting_targets_do_not_converge(spark):
    cells = mixing.count_tokens_per_cell(
        skewed(spark), {"a": col("lang"), "b": col("lang")}, col("n")
    )
    targets = {"a": {"en": 9, "fr": 1}, "b": {"en": 1, "fr": 9}}
    with pytest.warns(RuntimeWarning, match="misses a target weight"):
        assert mixing.rake(cells, targets, token_share=0.1, max_sweeps=2).gap > 1


def test_infeasible_targets_warn_and_preserve_sample_size(spark):
    dimensions = {"a": col("lang"), "b": col("lang")}
    targets = {"a": {"en": 9, "fr": 1}, "b": {"en": 1, "fr": 9}}
    with pytest.warns(RuntimeWarning, match="misses a target weight by 800.00%"):
        sample_df = mixing.mix_to_targets(
            skewed(spark), dimensions, lit(1), targets, 0.1
        )
    assert sample_df.count() == pytest.approx(6_000, rel=0.05)


def test_raking_converges_for_highly_correlated_dimensions(spark):
    values = "('a', 'en', 1000), ('a', 'fr', 5), ('b', 'en', 5), ('b', 'fr', 1000)"
    cells = spark.sql(f"SELECT * FROM VALUES {values} AS cells(source, lang, tokens)")
    targets = {"source": {"a": 1, "b": 1}, "lang": {"en": 52, "fr": 48}}
    mixture = mixing.rake(cells, targets, token_share=0.1)
    assert mixture.gap <= 0.005
    weighted_df = mixture.with_probability(cells, {name: col(name) for name in targets})
    expected_tokens_df = weighted_df.withColumn("n", expr("tokens * probability"))
    assert shares(expected_tokens_df, "source") == pytest.approx(
        {"a": 0.5, "b": 0.5}, rel=0.005
    )
    assert shares(expected_tokens_df, "lang") == pytest.approx(
        {"en": 0.52, "fr": 0.48}, rel=0.005
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    dimensions = {"source": col("source"), "topic": mixing.vocabulary_topic()}
    for values in (
        [(*row, None if row[0] is None else "a") for row in make_edge_case_rows()],
        [],
    ):
        docs = documents(spark, values, DOC_SCHEMA)
        sample_df = mixing.mix_to_targets(
            docs, dimensions, mixing.word_count(), token_share=1
        )
        assert sample_df.columns == docs.columns
        assert rows(sample_df, "doc_id", "text", "source") == to_multiset(values)


def test_word_counts_and_topics(spark):
    texts = [
        None,
        " a\tb\n",
        generate_text(1, 500),
        replace_words(generate_text(1, 500), 3),
    ]
    docs = documents(spark, list(enumerate(texts)))
    features_df = docs.select(mixing.word_count(), mixing.vocabulary_topic())
    null_row, short_row, long_row, variant_row = features_df.collect()
    assert (tuple(null_row), tuple(short_row)) == ((0, None), (2, None))
    assert (
        long_row == variant_row
        and long_row[0] == 500
        and long_row[1].startswith("topic")
    )
