"""Fixed-size, locality-sensitive text fingerprints.

Byte triplets from a sliding window are counted in hash buckets. The digest records which quartile
each bucket's count falls into, after a short header encoding the text length and the quartile
ratios (Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", 2013). This module uses custom
hash functions, so its digests are not comparable with those of other TLSH implementations.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, unhex

from wardhouse.llm.words import mix64, get_bytes_and_offsets, text_udf

_BUCKET_BITS = 9
_NUM_BUCKETS = 1 << _BUCKET_BITS
_WINDOW_BYTES = 5
# Combine a window's first byte with each pair of the other four, so no triplet is counted twice.
_TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
_MULTIPLIERS = (
    mix64(np.arange(1, len(_TRIPLETS) + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + _NUM_BUCKETS // 4
_CODE_SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Distance penalty when a bucket's quartile codes differ by 0, 1, 2 or 3.
_QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
# Distance penalty per unit of difference in the length code and in each quartile ratio.
_HEADER_COSTS = np.array([8, 2, 2])
_MAX_HEADER_STEPS = 12
# Expected total bucket penalty for two unrelated digests.
MAX_DIFFERENCE = _NUM_BUCKETS * 13 // 8


def fingerprint(text: Column | str = "text") -> Column:
    """Compute the digest of the full text's UTF-8 bytes, as 262 hexadecimal digits.

    The digest depends only on the text, so duplicate rows get the same value. Null is treated as
    empty, and there is no minimum text length.
    """
    return lower(F.hex(text_udf(_compute_digests, "binary")(text)))


def difference(first: Column | str, second: Column | str) -> Column:
    """Compute the distance between two fingerprints, from 0 to `MAX_DIFFERENCE`.

    The result is null if either input is null or not a valid fingerprint.
    """
    return arrow_udf(_compute_differences, "int")(unhex(first), unhex(second))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Convert `difference` to a similarity score, from 0 (unrelated) to 1 (equal fingerprints)."""
    return 1 - difference(first, second) / MAX_DIFFERENCE


def _compute_digests(texts: pa.Array) -> pa.Array:
    counts = _compute_bucket_counts(texts)
    quartiles = np.sort(counts, axis=1)[
        :, _NUM_BUCKETS // 4 - 1 : -1 : _NUM_BUCKETS // 4
    ]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    body = sum(codes[:, i::4] << shift for i, shift in enumerate(_CODE_SHIFTS))

    length_codes = np.floor(4 * np.log2(pc.binary_length(texts).to_numpy() + 1.0))
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.column_stack(
        [length_codes.astype(np.uint8), ratios.astype(np.uint8), body]
    )
    return pa.array([digest.tobytes() for digest in digests], pa.binary())


def _compute_bucket_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's triplets per hash bucket. Trailing windows are zero-padded."""
    padding = _WINDOW_BYTES - 1
    content, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, "", "\0" * padding)
    )
    byte_values = np.frombuffer(content + bytes(padding), np.uint8).astype(np.uint32)
    window = [byte_values[i : i + len(content)] for i in range(_WINDOW_BYTES)]

    # Windows that start in the padding are counted in an extra row, which is discarded.
    bucket_offsets = np.repeat(np.arange(len(texts)) * _NUM_BUCKETS, np.diff(offsets))
    bucket_offsets[offsets[1:, None] - np.arange(1, _WINDOW_BYTES)] = (
        len(texts) * _NUM_BUCKETS
    )
    counts = np.zeros((len(texts) + 1) * _NUM_BUCKETS, np.int64)
    for (second, third), multiplier in zip(_TRIPLETS, _MULTIPLIERS):
        hashes = (window[0] | window[second] << 8 | window[third] << 16) * multiplier
        counts += np.bincount(
            bucket_offsets + (hashes >> 32 - _BUCKET_BITS), minlength=len(counts)
        )
    return counts.reshape(-1, _NUM_BUCKETS)[:-1]


def _compute_differences(first: pa.Array, second: pa.Array) -> pa.Array:
    has_valid_length = [
        pc.equal(pc.binary_length(digests), _DIGEST_BYTES)
        for digests in (first, second)
    ]
    both_valid = pc.and_(*has_valid_length).fill_null(False)

    def to_byte_matrix(digests: pa.Array) -> np.ndarray:
        filled = pc.if_else(both_valid, digests.cast(pa.binary()), bytes(_DIGEST_BYTES))
        return np.frombuffer(get_bytes_and_offsets(filled)[0], np.uint8).reshape(
            -1, _DIGEST_BYTES
        )

    a = to_byte_matrix(first).astype(np.int16)
    b = to_byte_matrix(second).astype(np.int16)
    distances = (
        np.minimum(np.abs(a - b)[:, :_HEADER_BYTES], _MAX_HEADER_STEPS) @ _HEADER_COSTS
    )
    for shift in _CODE_SHIFTS:
        code_diffs = np.abs((a >> shift & 3) - (b >> shift & 3))[:, _HEADER_BYTES:]
        distances += _QUARTILE_COSTS[code_diffs].sum(axis=1, dtype=np.int64)
    return pc.if_else(
        both_valid, pa.array(np.minimum(distances, MAX_DIFFERENCE), pa.int32()), None
    )
