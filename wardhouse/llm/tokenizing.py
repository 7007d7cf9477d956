"""Encode texts with a pretrained tokenizer from the `tokenizers` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardhouse.llm.words import to_list_array, iter_text_chunks, get_bytes_and_offsets

_CHUNK_BYTES = 4 << 20
_TEXTS_PER_CALL = 256
_MAX_KNOWN_WORDS = 1_000_000
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CLOSING_MARKS = '!"#$%&)*,.:;?]'
# The letters of the Latin, Greek and Cyrillic scripts, no two of which merge when normalized.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


@dataclass(frozen=True)
class Tokenization:
    """Configuration for encoding texts as token ids.

    Attributes:
        definition: the tokenizer's JSON. It is serialized with each task, so executors do not
            need the tokenizer file.
        end_id: the token id appended to every document.
        by_word: encode each distinct word once, which is several times faster. The ids are
            identical only if the tokenizer discards whitespace, uses no context across it, and
            splits letters from punctuation. The encoder spot-checks this and raises on a mismatch.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, directory: str | None = None
    ) -> "Tokenization":
        """Load a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded words.

    Attributes:
        id_type: the smallest little-endian dtype, 16- or 32-bit, that fits every token id.
    """

    def __init__(self, tokenization: Tokenization):
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = tokenization.by_word
        max_id = max(tokenization.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array(tokenization.end_id, self.id_type).tobytes()
        self._spelling = _spelling(self._tokenizer) if self._by_word else {}
        self._plain_word = f"^[{''.join(map(chr, self._spelling))}]+$"
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids plus the end id as `id_type` bytes. Null counts as empty."""
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES):
            ids, offsets = (
                self._word_by_word(chunk)
                if self._by_word
                else _flatten_id_lists(self._whole(chunk))
            )
            ids = ids.astype(self.id_type)
            yield from (
                ids[start:end].tobytes() + self._end for start, end in pairwise(offsets)
            )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, word_offsets = _flatten_id_lists(
            self._in_parts(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        text_offsets = word_offsets[words.offsets.to_numpy()]
        if not np.array_equal(
            ids[: text_offsets[1]], _flatten_id_lists(self._whole(texts[:1]))[0]
        ):
            raise ValueError("this tokenizer cannot be applied by word")
        return ids, text_offsets

    def _in_parts(self, words: pa.Array) -> pa.Array:
        """Encode words, caching letter-only words and their trailing punctuation separately."""
        trimmed = pc.ascii_rtrim(words, _CLOSING_MARKS)
        prefixes = pc.if_else(
            pc.match_substring_regex(trimmed, self._plain_word), trimmed, words
        )
        data, word_offsets = get_bytes_and_offsets(words)
        split_offsets = np.repeat(word_offsets, 2)[:-1].astype(np.int32)
        split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
        parts = pa.StringArray.from_buffers(
            len(split_offsets) - 1, *map(pa.py_buffer, (split_offsets, data))
        )
        dict_encoded = parts.dictionary_encode()
        ids, part_offsets = _flatten_id_lists(
            self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(part_offsets[::2], ids)

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing only the cache misses."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._learned(cache_misses)])
        # Common words appear early, so nothing is evicted once the cache is full.
        self._known_words = pa.concat_arrays([self._known_words, cache_misses])[
            :_MAX_KNOWN_WORDS
        ]
        self._known_ids = ids[:_MAX_KNOWN_WORDS]
        return ids.take(cache_indices)

    def _learned(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, passing letter-only words directly to the tokenizer's model."""
        is_letters_only = pc.match_substring_regex(words, self._plain_word)
        tokenize = self._tokenizer.model.tokenize
        fast_path_ids = (
            [token.id for token in tokenize(word.translate(self._spelling))]
            for word in words.filter(is_letters_only).to_numpy(zero_copy_only=False)
        )
        fallback_ids = self._whole(words.filter(pc.invert(is_letters_only)))
        ids = pa.concat_arrays([fallback_ids, pa.array(fast_path_ids, _ID_LIST_TYPE)])
        return ids.take(pc.sort_indices(pc.sort_indices(is_letters_only)))


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that the pre-tokenizer does not split on to its normalized form."""
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        raise ValueError("this tokenizer cannot be applied by word")
    translation_table = {}
    for letter in _LETTERS:
        normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (first_token, _), *remaining_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        if not remaining_tokens:
            translation_table[ord(letter)] = first_token[1:-1]
    return translation_table


def _flatten_id_lists(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
