"""One-permutation MinHash signatures and LSH banding.

Each shingle is hashed once and assigned to one bin (Li, Owen and Zhang, 2012). Densification fills
empty bins from non-empty ones (Shrivastava, 2017), so corresponding bins of two sets of any size
collide with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from shelfscout.llm.arrays import GOLDEN_GAMMA, mix64

EMPTY_BIN = np.iinfo(np.uint64).max


def required_band_count(threshold: float, band_rows: int, miss_rate: float) -> int:
    """Return the band count that keeps false negatives at ``threshold`` within ``miss_rate``."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_rows)))


def min_hash_per_bin(
    flat_indices: np.ndarray, hashes: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Return a matrix of the minimum hash per set and bin.

    ``flat_indices`` holds ``set * n_bins + bin`` for each hash.
    """
    min_hashes = np.full(n_sets * n_bins, EMPTY_BIN, np.uint64)
    np.minimum.at(min_hashes, flat_indices, hashes)
    return min_hashes.reshape(n_sets, n_bins)


def build_probe_table(n_bins: int) -> np.ndarray:
    """Return the bin to probe per attempt (row) and bin (column); each column is a permutation."""
    return np.argsort(
        mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(n_bins, n_bins),
        axis=0,
    )


def densify_signatures(
    signatures: np.ndarray, empty_value: int, probe_table: np.ndarray
) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its ``probe_table`` sequence."""
    n_bins = len(probe_table)
    source = signatures.ravel()
    is_empty = signatures == empty_value
    empty_indices = np.flatnonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    bin_indices = empty_indices % n_bins
    densified = source.copy()
    for probes in probe_table:
        if not len(empty_indices):
            break
        densified[empty_indices] = probed_values = source[
            empty_indices - bin_indices + probes[bin_indices]
        ]
        still_empty = np.flatnonzero(probed_values == empty_value)
        empty_indices = empty_indices[still_empty]
        bin_indices = bin_indices[still_empty]
    return densified.reshape(signatures.shape)


def compute_band_keys(
    signatures: np.ndarray, n_bands: int, band_rows: int
) -> pa.BinaryArray:
    """Hash each band of ``band_rows`` consecutive bins to a 64-bit key.

    Each signature's keys are packed into one binary value, which is far cheaper for Spark to
    transfer than an array.
    """
    keys = np.arange(1, n_bands + 1, dtype=np.uint64)
    for row in range(band_rows):
        keys = mix64(
            keys * GOLDEN_GAMMA + signatures[:, row : n_bands * band_rows : band_rows]
        )
    offsets = np.arange(len(signatures) + 1, dtype=np.int32) * n_bands * keys.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(keys.astype("<u8").tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(signatures), buffers)
