"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    NON_BLANK_WORD,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support import to_multiset, rows, disable_broadcast_joins
from wardhouse.llm.minmax import (
    compute_num_bands,
    compute_minmax_hashes,
    compute_shingle_sets,
)
from wardhouse.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
)


def brute_force_duplicate_groups(docs, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        words = extract_words(text, NON_BLANK_WORD)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build a corpus of duplicates, a chain of overlapping texts and variants of one template.

    Only some pairs of template variants meet the similarity threshold.
    """
    rng = random.Random(0)
    template = generate_text(1, 150)
    long_text = generate_text(2, 400)
    texts = [generate_text(3, 40)] * 30 + [
        generate_text(3, 40).replace(" ", "\n\t"),
        "Hi there",
        "hi THERE",
        "hi",
    ]
    texts += [
        " ".join(long_text.split()[start : start + 100]) for start in range(0, 300, 6)
    ]
    for i in range(80):
        positions = rng.sample(range(150), rng.randint(1, 6))
        texts.append(replace_words(template, *positions, mark=f"v{i}x"))
        if i % 3 == 0:
            texts.append(
                replace_words(texts[-1], *rng.sample(range(150), 3), mark=f"w{i}x")
            )
    # Pairs at and just below the Jaccard thresholds: 17/20 and 16/19 for 3-word shingles,
    # then 16/20 and 15/19 for 5-word shingles.
    texts += [
        generate_text(seed, num_words)
        for seed, num_words in [(4, 22), (4, 19), (5, 21), (5, 18)]
    ]
    texts += [
        generate_text(seed, num_words)
        for seed, num_words in [(6, 24), (6, 20), (7, 23), (7, 19)]
    ]
    rng.shuffle(texts)
    return list(enumerate([*texts, None, "", " "]))


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_corpus()
    assert rows(group_near_duplicates(documents(spark, docs))) == to_multiset(
        brute_force_duplicate_groups(docs, 5, 80)
    )


def test_groups_match_brute_force_without_broadcast_joins(spark):
    docs = make_near_duplicate_corpus()
    with disable_broadcast_joins(spark):
        actual = rows(
            group_near_duplicates(documents(spark, docs), SimilarityRule(3, 0.85))
        )
    assert actual == to_multiset(brute_force_duplicate_groups(docs, 3, 85))


def test_removes_duplicates_and_keeps_edge_case_rows(spark):
    duplicates = [
        (9100, replace_words(generate_text(9005, 50_000), 7)),
        (9101, "ONE ID"),
        (9102, "with two texts"),
    ]
    expected = [*make_edge_case_rows(), (9103, "a row without an id")]
    docs = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == to_multiset(expected)


def test_empty_input_returns_no_groups(spark):
    assert not group_near_duplicates(documents(spark, [])).collect()


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = [
        generate_text(seed, num_words) for seed in range(2_000) for num_words in (4, 2)
    ]
    shingles, offsets = compute_shingle_sets(pa.array(texts), 1)
    signatures = compute_minmax_hashes(shingles, offsets[:-1], permutations=16, seed=0)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=(1, 2))
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 32)


def test_num_bands_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(0.85, 1e-6)
    assert (1 - 0.85**6) ** num_bands <= 1e-6 < (1 - 0.85**6) ** (num_bands - 1)
