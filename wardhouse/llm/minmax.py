"""Min-max hashing of shingle sets (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased signature values
per pass over the shingles. They are sampled without replacement, so their mean also has lower
variance than that of two minima.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from wardhouse.llm.words import (
    NON_BLANK,
    Words,
    lengths_to_offsets,
    to_list_array,
    mix64,
    to_struct_array,
    text_udf,
)

_PERMUTATIONS_PER_BAND = 3


def compute_num_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of LSH bands that meets `false_negative_rate` at `similarity`."""
    band_match_prob = similarity ** (2 * _PERMUTATIONS_PER_BAND)
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
    )


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct 64-bit hashes of a text's shingles, each `shingle_words` words long."""

    def compute(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        return to_list_array(offsets, shingles.view(np.int64))

    return text_udf(compute, "array<bigint>")(text)


def signature(text: Column | str, shingle_words: int, bands: int, seed: int) -> Column:
    """Compute the size (`n_shingles`), 128-bit `digest` and LSH `buckets` of a text's shingle set."""

    def compute(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        hashes = compute_minmax_hashes(
            shingles, offsets[:-1][sizes > 0], bands * _PERMUTATIONS_PER_BAND, seed
        )
        # View each permutation's minimum and maximum as one 64-bit value to hash them together.
        band_hashes = hashes.view(np.uint64).reshape(
            len(hashes), bands, _PERMUTATIONS_PER_BAND
        )
        buckets = np.arange(bands, dtype=np.uint64)
        for permutation in range(_PERMUTATIONS_PER_BAND):
            buckets = mix64(buckets) + band_hashes[:, :, permutation]
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(digests, pa.binary()),
            buckets=to_list_array(
                lengths_to_offsets(bands * (sizes > 0)), buckets.ravel().view(np.int64)
            ),
        )

    result_type = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"
    return text_udf(compute, result_type)(text)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(texts, NON_BLANK)
    shingle_starts, shingles = words.shingles(
        words.hashes(), shingle_words, short_texts=True
    )
    offsets = np.searchsorted(shingle_starts, words.bounds)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][words.counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minmax_hashes(
    shingles: np.ndarray, starts: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Return the min and max hashes of each non-empty set, with shape (sets, permutations, 2).

    The shingles are already hashed, so multiplying by an odd number suffices as a permutation.
    """
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=permutations, dtype=np.uint32
    )
    elements = shingles.astype(np.uint32)
    permuted = np.empty_like(elements)
    hashes = np.empty((len(starts), permutations, 2), np.uint32)
    for i, multiplier in enumerate(multipliers | 1):
        np.multiply(elements, multiplier, out=permuted)
        hashes[:, i, 0] = np.minimum.reduceat(permuted, starts)
        hashes[:, i, 1] = np.maximum.reduceat(permuted, starts)
    return hashes
