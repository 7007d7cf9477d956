"""Split and hash the texts of an Arrow batch with vectorized NumPy operations."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Chunks of this size keep the working arrays within the CPU cache.
_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 64

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a table for `Words` that lowercases A-Z and maps non-word bytes to spaces."""
    octets = (bytes([value]) for value in range(256))
    return b"".join(octet.lower() if is_word_byte(octet) else b" " for octet in octets)


ALPHANUMERIC = build_translation_table(
    lambda octet: octet.isalnum() or not octet.isascii()
)
NON_BLANK = build_translation_table(lambda octet: not octet.isspace())


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` without splitting a text. Nulls become empty strings.

    Working memory then scales with the longest text rather than the batch size.
    """
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield pa.concat_arrays([texts[start:end]]).cast(pa.string()).fill_null("")


def text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column in `iter_text_chunks` chunks."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(apply_to_chunks, result_type)


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all outputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        bounds: the index of each text's first word, followed by the total word count.
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        content, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise("", texts, " ")
        )
        # Padding terminates the last word and lets `hashes` read eight bytes from anywhere in it.
        self._content = content.translate(translation_table) + b" " * 8
        is_word_byte = np.frombuffer(self._content, np.uint8) != ord(" ")
        self._edges = np.append(
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1, len(content)
        )
        self._starts = self._edges[:-1:2].copy()
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words by default."""
        words_and_separators = pa.StringArray.from_buffers(
            2 * len(self),
            pa.py_buffer(self._edges.astype(np.int32)),
            pa.py_buffer(self._content),
        )
        return words_and_separators.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processed in eight-byte blocks."""
        blocks = np.ndarray(len(self._content) - 7, "<u8", self._content, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked_blocks = (
                blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                masked_blocks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA
            )

        lengths = self._edges[1::2] - self._starts
        hashes = hash_blocks(self._starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        block_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), extra_block_counts
        )
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self._starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def shingles(
        self, hashes: np.ndarray, width: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and rolling hash of each shingle of `width` consecutive words.

        With `short_texts`, a text with 1 to `width - 1` words yields one shingle of all its words.
        """
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        rolling_hashes = hashes.copy()
        for step in range(1, min(width, len(self))):
            extended_hashes = rolling_hashes[:-step] * _GOLDEN_GAMMA + hashes[step:]
            np.copyto(
                rolling_hashes[:-step],
                extended_hashes,
                where=remaining_words[:-step] > step,
            )
        is_shingle_start = remaining_words >= width
        if short_texts:
            is_shingle_start[self.bounds[:-1][self.counts > 0]] = True
        starts = np.flatnonzero(is_shingle_start)
        return starts, mix64(rolling_hashes[starts])
