"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each register stores its bucket's minimum hash in floating-point form: 6 bits for the leading-zero
count, and a mantissa of the 10 bits after the first set bit. Zero marks an empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfscout.llm import minhash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Register collision probability for two unrelated sets of equal size, taken from the paper.
COLLISION_RATE = 0.169919487159739 / (1 << MANTISSA_BITS)

_FLOAT_BITS = 53


def compute_sketches(hashed_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers for each array of 64-bit hashes."""
    hashes = np.concatenate(hashed_sets)
    row_indices = np.repeat(np.arange(len(hashed_sets)), list(map(len, hashed_sets)))
    bin_indices = row_indices * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    minima = minhash.min_hash_per_bin(
        bin_indices, hashes << BUCKET_BITS, len(hashed_sets), BUCKETS
    )
    fraction, exponent = np.frexp((minima >> (64 - _FLOAT_BITS) | 1).astype(np.float64))
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return np.where(minima == minhash.EMPTY_BIN, 0, registers).astype(REGISTER_DTYPE)


def estimate_jaccard(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of ``others``. No set may be empty.

    The estimate is the fraction of non-empty buckets that match, corrected for expected collisions.
    """
    in_both = (others != 0) & (sketch != 0)
    matches = np.count_nonzero(in_both & (others == sketch), axis=1)
    size_balance = 4 * size * other_sizes / (size + other_sizes) ** 2
    collisions = COLLISION_RATE * size_balance * np.count_nonzero(in_both, axis=1)
    return np.maximum(matches - collisions, 0) / np.count_nonzero(
        others | sketch, axis=1
    )
