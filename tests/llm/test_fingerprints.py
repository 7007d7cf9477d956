"""Tests that fingerprints depend only on the full text and become less similar as texts diverge."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame
from wardhouse.llm import fingerprints
from wardhouse.llm.fingerprints import fingerprint, fingerprint_similarity


def brute_force_bucket_counts(text: str) -> list[int]:
    text_bytes, counts = text.encode(), [0] * 512
    for start in range(len(text_bytes)):
        window = text_bytes[start : start + 5].ljust(5, b"\0")
        for (second, third), multiplier in zip(
            fingerprints._TRIPLETS, fingerprints._MULTIPLIERS
        ):
            triplet = int.from_bytes(
                [window[0], window[second], window[third]], "little"
            )
            counts[triplet * int(multiplier) % 2**32 >> 23] += 1
    return counts


def test_digest_encodes_bucket_quartiles():
    texts = ["", "a", "é😀\0x", generate_text(1, 300), generate_text(2, 20)]
    for text, digest in zip(
        texts, fingerprints._compute_digests(pa.array(texts)).to_pylist()
    ):
        counts = brute_force_bucket_counts(text)
        quartiles = [sorted(counts)[rank] for rank in (127, 255, 383)]
        codes = [byte >> shift & 3 for byte in digest[3:] for shift in (0, 2, 4, 6)]
        assert codes == [
            sum(count > quartile for quartile in quartiles) for count in counts
        ]
        assert digest[0] == int(4 * np.log2(len(text.encode()) + 1))


def test_similarity_decreases_with_more_edits(spark):
    original = generate_text(1, 400)
    variants = [
        replace_words(original, *range(400 - num_edits, 400))
        for num_edits in (0, 4, 60, 200, 400)
    ]
    docs = documents(spark, list(enumerate([*variants, ""])))
    similarity_df = docs.select(
        fingerprint_similarity(fingerprint("text"), fingerprint(lit(original)))
    )
    similarities = [value for (value,) in similarity_df.collect()]
    assert similarities == sorted(similarities, reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0) and 0.9 < similarities[1] < 1


def test_edge_case_texts_have_consistent_and_distinct_fingerprints(spark):
    actual = (
        documents(spark, make_edge_case_rows()).select("text", fingerprint()).collect()
    )
    pairs = {(text or "", digest) for text, digest in actual}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert {len(digest) for _, digest in pairs} == {262}
    assert not documents(spark, []).select(fingerprint()).collect()


def test_similarity_is_null_for_invalid_fingerprints(spark):
    invalid_df = frame(spark, "other string", [(None,), ("",), ("abcd",), ("not hex",)])
    assert set(
        invalid_df.select(
            fingerprint_similarity("other", fingerprint("other"))
        ).collect()
    ) == {(None,)}
