"""Tests for exact matching of license names and fuzzy matching of license notices."""

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tests.support import to_multiset, disable_broadcast_joins
from wardhouse.llm.license_templates import BASE_PHRASES, NOTICES
from wardhouse.llm.licenses import scan_licenses

MIT_NOTICE_WORDS = extract_words(
    next(text for label, text in NOTICES if label == "mit")
)


def test_reports_every_phrase_occurrence(spark):
    docs = [
        (1, "MIT License mit-license\nMIT_LICENSE"),
        (2, "the GNU General Public License, or the Apache License"),
        (3, "submit license, MIT licenses, general public, license apache"),
        (3, "license"),
        (None, f"{generate_text(1, 20_000)} apache license"),
        *make_edge_case_rows(),
    ]

    def find_expected_matches(text):
        words = extract_words(text)
        return tuple(
            (start, start + len(phrase), label, 1.0)
            for start in range(len(words))
            for label, phrase in [
                (label, name.lower().split()) for label, name in BASE_PHRASES
            ]
            if words[start : start + len(phrase)] == phrase
        )

    with disable_broadcast_joins(spark):
        actual = scan_licenses(documents(spark, docs), BASE_PHRASES).collect()
    assert to_multiset(
        (doc_id, n_words, tuple((m.start, m.end, m.label, m.coverage) for m in matches))
        for doc_id, n_words, matches in actual
    ) == to_multiset(
        (doc_id, len(extract_words(text)), find_expected_matches(text))
        for doc_id, text in docs
    )


def test_matches_edited_notice_as_single_span_and_ignores_fragments(spark):
    length = len(MIT_NOTICE_WORDS)
    words_by_id = {
        1: [
            "intro",
            *MIT_NOTICE_WORDS[:15],
            "two",
            "more",
            *MIT_NOTICE_WORDS[15:30],
            *MIT_NOTICE_WORDS[31:],
            "end",
        ],
        2: MIT_NOTICE_WORDS * 2,
        3: MIT_NOTICE_WORDS[:20],
        4: MIT_NOTICE_WORDS[25:] + MIT_NOTICE_WORDS[:25],
        5: MIT_NOTICE_WORDS[:4] * 40,
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    assert {
        row.doc_id: [(m.label, m.start, m.end, m.coverage) for m in row.matches]
        for row in scan_licenses(docs).collect()
    } == {
        1: [("mit", 1, length + 2, (length - 1) / length)],
        2: [("mit", 0, length, 1.0), ("mit", length, 2 * length, 1.0)],
        3: [],
        4: [],
        5: [],
    }


def test_empty_input_returns_no_rows(spark):
    assert not scan_licenses(documents(spark, [])).collect()
