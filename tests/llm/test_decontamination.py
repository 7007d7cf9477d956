"""Tests that the prefix-filtered join matches a brute-force sliding-window comparison."""

import math

import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support import to_multiset, frame, rows, disable_broadcast_joins
from wardhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (10, generate_text(1, 30)),
    (2, generate_text(2, 13)),
    (2, generate_text(22, 7)),
    (3, "Echo"),
    (4, "again again"),
    (5, None),
    (6, "?!"),
    (None, generate_text(7, 15)),
]
DOCS = [
    (
        1,
        f"{generate_text(11, 9)} {generate_text(1, 30).replace(' ', ', ')} {generate_text(12, 9)}",
    ),
    (2, f"{generate_text(2, 13)} {generate_text(13, 247)}"),
    (3, f"{generate_text(14, 248)} {generate_text(2, 13)}"),
    (4, generate_text(2, 12)),
    (5, generate_text(2, 13).partition(" ")[2]),
    (6, replace_words(generate_text(1, 30), 14)),
    (7, "ECHO again again again, echoes"),
    (8, f"{generate_text(7, 15)} {generate_text(22, 7)} {generate_text(2, 13)}"),
    (9, replace_words(generate_text(2, 13), 6)),
    (9, generate_text(2, 13)),
    (None, generate_text(1, 14)),
    *make_edge_case_rows(),
]


def brute_force_contamination(doc_id, text, containment):
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_words(item_text)
        window_size, shingle_size = min(len(item_words), 13), min(len(item_words), 3)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            shingles = [
                item_words[item_start + i : item_start + i + shingle_size]
                for i in range(window_size - shingle_size + 1)
            ]
            for doc_start in range(len(words) - window_size + 1):
                if words[doc_start : doc_start + window_size] == item_words[
                    item_start : item_start + window_size
                ] or (
                    containment < 1
                    and sum(
                        words[doc_start + i :][:shingle_size] == shingle
                        for i, shingle in enumerate(shingles)
                    )
                    >= math.ceil(containment * len(shingles))
                ):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    item_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(item_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize(
    "containment, values", [(1.0, DOCS), (0.7, DOCS[:11])], ids="ab"
)
def test_report_matches_brute_force(spark, containment, values):
    rule = ContaminationRule(containment=containment)
    report_df = find_contamination(
        documents(spark, values), frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), rule
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(
                position for start, end in row.spans for position in range(start, end)
            ),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in report_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_contamination(*doc, containment) for doc in values
    )


def test_drops_only_contaminated_rows_without_broadcast_joins(spark):
    docs = documents(spark, DOCS)
    with disable_broadcast_joins(spark):
        cleaned_df = drop_contaminated(
            docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        )
        assert cleaned_df.columns == docs.columns
        assert rows(cleaned_df, "doc_id", "text") == to_multiset(
            [*DOCS[2:5], DOCS[8], *make_edge_case_rows()]
        )


def test_empty_inputs_produce_no_matches(spark):
    empty_benchmark_df = frame(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert (
        drop_contaminated(documents(spark, DOCS[:3]), empty_benchmark_df).count() == 3
    )
    assert not find_contamination(documents(spark, []), benchmark_df).collect()
