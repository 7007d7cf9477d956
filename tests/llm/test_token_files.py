"""Tests that token files round-trip exactly, are valid Zstandard, and support partial reads."""

import io
import random
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import frame
from wardhouse.llm import tokenizing
from wardhouse.llm.seekable import SeekableReader
from wardhouse.llm.token_files import read_token_files, write_token_files
from wardhouse.llm.tokenizing import Encoder, Tokenization

DOCS = [
    (n * 7 % 100, f"{generate_text(n, n)}, isn't it?! 42 <|endoftext|>")
    for n in range(100)
]


@pytest.fixture(scope="module")
def tokenization():
    return Tokenization.load("word_bpe_49k.json", end_id=1, by_word=True)


def encode_with_reference_tokenizer(tokenization, texts):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, tokenization.end_id] for encoding in encodings]


def test_all_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenization):
    docs = DOCS + make_edge_case_rows()
    write_token_files(documents(spark, docs), str(tmp_path), tokenization)
    docs.sort(key=lambda doc: (doc[0] is not None, doc[0] or 0, doc[1] or ""))
    expected_ids = encode_with_reference_tokenizer(
        tokenization, [text for _, text in docs]
    )

    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected_ids
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected_ids))
    )

    compressed = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("*.zst")))
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == sum(expected_ids, [])
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, docs), str(tmp_path), tokenization)


def test_corrupt_frame_fails_only_reads_that_include_it(spark, tmp_path, tokenization):
    write_token_files(documents(spark, DOCS), str(tmp_path), tokenization)
    # Flip one bit to deliberately corrupt the first document's frame.
    content = bytearray((tmp_path / "part-000000.zst").read_bytes())
    content[12] ^= 1
    (tmp_path / "part-000000.zst").write_bytes(content)

    def read_doc_ids(*doc_ids):
        requested_ids = frame(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])
        result = read_token_files(spark, str(tmp_path), requested_ids)
        return sorted(row.doc_id for row in result.collect())

    assert read_doc_ids(1, 1, 57, 99, 1_000, -1, None) == [1, 57, 99]
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_doc_ids(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_empty_corpus_round_trips(spark, tmp_path, tokenization):
    write_token_files(documents(spark, []), str(tmp_path), tokenization)
    assert not read_token_files(spark, str(tmp_path)).collect()


def test_full_word_cache_does_not_change_token_ids(tokenization, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 150)
    encoder = Encoder(tokenization)
    texts = [text for _, text in DOCS]
    actual = [
        np.frombuffer(*encoder.encode(pa.array([text])), "<u2").tolist()
        for text in texts
    ]
    assert actual == encode_with_reference_tokenizer(tokenization, texts)


def test_per_word_encoding_matches_full_text_encoding_on_random_unicode(tokenization):
    rng = random.Random(0)
    characters = [*map(chr, range(0x520)), *"aAsé'.,!<|> \u2003\u0301" * 60]
    texts = ["".join(rng.choices(characters, k=40)) for _ in range(3_000)]
    encoded = Encoder(tokenization).encode(pa.array(texts))
    actual = [np.frombuffer(ids, "<u2").tolist() for ids in encoded]
    assert actual == encode_with_reference_tokenizer(tokenization, texts)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    byte_bpe = Tokenization.load("byte_bpe_50k.json", end_id=70_000)
    text = "two  words\n"
    (ids,) = Encoder(byte_bpe).encode(pa.array([text]))
    assert [np.frombuffer(ids, "<u4").tolist()] == encode_with_reference_tokenizer(
        byte_bpe, [text]
    )
    with pytest.raises(ValueError, match="by word"):
        list(Encoder(replace(byte_bpe, by_word=True)).encode(pa.array([text])))
