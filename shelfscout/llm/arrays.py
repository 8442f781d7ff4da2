"""NumPy and Arrow helpers for code that runs on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item) + 1
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's contiguous bytes and the offsets that delimit its values."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD, using Arrow's validation as a fast check."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], texts.type)
    return texts


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of a string column, or one value."""
    for batch in filter(len, batches):
        starts = run_starts(byte_view(batch[column])[1][:-1] // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch[start:end]


def rows_of(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    mismatches = (left[: len(right)] != right[: len(left)]).nonzero()[0]
    return int(mismatches[0]) if len(mismatches) else min(len(left), len(right))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative int64 keys and return them with their original indices.

    If they fit, indices are packed into the keys' low bits, as sort is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64s, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``window_size``, at most doubling each time."""
    current_size = 1
    while current_size < window_size:
        yield (step := min(current_size, window_size - current_size))
        current_size += step


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` symbols."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(window_size)):
        scaled = hashes[:-step] * pow(GOLDEN_GAMMA, 1 << level, 1 << 64)
        hashes = np.add(scaled, hashes[step:], out=scaled)
    return mix64(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
