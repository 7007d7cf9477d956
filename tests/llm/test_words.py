"""Tests that the batch word splitter matches a regex reference implementation."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ALPHANUMERIC_WORD, NON_BLANK_WORD, extract_words
from wardhouse.llm.words import ALPHANUMERIC, NON_BLANK, Words, iter_text_chunks

TEXTS = st.lists(
    st.text("aAb1é😀 \n\x0b\x00\x1c_.", max_size=40), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    "letters, pattern",
    [(ALPHANUMERIC, ALPHANUMERIC_WORD), (NON_BLANK, NON_BLANK_WORD)],
    ids="ab",
)
@settings(deadline=None)
@given(texts=TEXTS, width=st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(
    letters, pattern, texts, width
):
    words = Words(pa.array(texts), letters)
    flat_words = words.strings().to_pylist()
    expected = [extract_words(text, pattern) for text in texts]
    assert [flat_words[start:end] for start, end in pairwise(words.bounds)] == expected

    _, hashes = words.shingles(words.hashes(), width, short_texts=True)
    shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in expected
        for start in range(max(len(doc_words) - width + 1, bool(doc_words)))
    ]
    assert len(hashes) == len(shingles)
    assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(np.unique(Words(pa.array(variants), NON_BLANK).hashes())) == 100


def test_chunking_keeps_texts_intact_and_in_order():
    texts = pa.array(["a" * 500, None, "b" * 5_000, "c", "d" * 900], pa.large_string())
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(texts, 1_000)]
    assert len(chunks) > 1
    assert sum(chunks, []) == texts.fill_null("").to_pylist()
