"""Bloom filter pruning for the corpus side of a join on word shingles.

A corpus has roughly one shingle per word, and almost none of them have a join match. A Bloom filter
built from the other side's shingles drops those during the scan. It has no false negatives, and
its size is bounded regardless of how large the other side is.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, expr, shiftright

from wardhouse.llm.words import (
    ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    to_list_array,
    iter_text_chunks,
    concat_ranges,
    to_struct_array,
    text_udf,
)

_BITS_PER_SHINGLE = 256
_MAX_BITS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)


def words_and_shingles(text: Column | str, width: int) -> Column:
    """Split a text into `words` and hashed `shingles`.

    A text with fewer than `width` words forms a single shingle.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        starts, shingles = words.shingles(words.hashes(), width, short_texts=True)
        return to_struct_array(
            words=to_list_array(words.bounds, words.strings()),
            shingles=to_list_array(
                np.searchsorted(starts, words.bounds), shingles.view(np.int64)
            ),
        )

    return text_udf(tokenize, "struct<words: array<string>, shingles: array<bigint>>")(
        text
    )


@dataclass(frozen=True)
class ShingleFilter:
    """A Bloom filter of at most 16 MB for shingles of the given `widths`, measured in words."""

    bits: np.ndarray
    widths: Sequence[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build a filter from a DataFrame with `shingle` and `width` columns."""
        count, widths = shingles.select(F.count("*"), collect_set("width")).first()
        num_bits = min(_MAX_BITS, _BITS_PER_SHINGLE << count.bit_length())
        bit_indices = [
            shiftright("shingle", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_cells = (
            shingles.select(explode(array(*bit_indices)).alias("bit"))
            .groupBy(expr("bit div 64").alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, "<i8")
        bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(bitset.view(np.uint8), sorted(widths) or [1])

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Count the `occurrences` across `docs` of each `shingle` that passes the filter."""

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in iter_text_chunks(batch["text"]):
                    _, shingles = self._passing(Words(texts, ALPHANUMERIC))
                    value_counts = np.unique(shingles, return_counts=True)
                    yield pa.record_batch(
                        list(value_counts), ["shingle", "occurrences"]
                    )

        partial_counts = docs.select("text").mapInArrow(
            count_shingles, "shingle bigint, occurrences bigint"
        )
        return partial_counts.groupBy("shingle").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def probe(self, text: Column | str, before: int, onward: int) -> Column:
        """Return a text's `n_words` and its filter `hits`, each with a `shingle` and `position`.

        A hit's `context` contains up to `before` words preceding that position and up to `onward`
        words starting at it, so matches can be verified without shuffling the full text.
        """

        def find_hits(texts: pa.Array) -> pa.Array:
            words = Words(texts, ALPHANUMERIC)
            hit_starts, shingles = self._passing(words)
            text_indices = np.searchsorted(words.bounds, hit_starts, side="right") - 1
            starts = np.maximum(hit_starts - before, words.bounds[text_indices])
            lengths = (
                np.minimum(hit_starts + onward, words.bounds[text_indices + 1]) - starts
            )
            hits = to_struct_array(
                shingle=shingles,
                position=hit_starts - words.bounds[text_indices],
                context=to_list_array(
                    lengths_to_offsets(lengths),
                    words.strings(concat_ranges(starts, lengths)),
                ),
            )
            hit_offsets = np.searchsorted(hit_starts, words.bounds)
            return to_struct_array(
                n_words=words.counts, hits=to_list_array(hit_offsets, hits)
            )

        hit_schema = "struct<shingle: bigint, position: bigint, context: array<string>>"
        return text_udf(
            find_hits, f"struct<n_words: bigint, hits: array<{hit_schema}>>"
        )(text)

    def _passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of each shingle passing the filter, in text order."""
        hashes = words.hashes()
        shingles_by_width = [words.shingles(hashes, width) for width in self.widths]
        starts, shingles = (
            np.concatenate(arrays).view(np.int64) for arrays in zip(*shingles_by_width)
        )
        for shift in _PROBE_SHIFTS:
            bit_index = (shingles >> shift) & (8 * len(self.bits) - 1)
            hit_indices = np.flatnonzero(
                (self.bits[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)) & 1 == 1
            )
            starts = starts[hit_indices]
            shingles = shingles[hit_indices]
        order = np.argsort(starts, kind="stable")
        return starts[order], shingles[order]
