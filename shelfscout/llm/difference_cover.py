"""Suffix array construction with the difference cover {1, 2} modulo 3 (the DC3 algorithm).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

from __future__ import annotations

import numpy as np

from shelfscout.llm.arrays import sort_with_indices


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``symbols`` in lexicographic order.

    Recursion stops once ``depth`` symbols of every suffix have been compared, so suffixes that share
    a prefix of that length are adjacent but in unspecified order.
    """
    size = len(symbols)
    text = np.zeros(size + 3, np.int64)
    np.add(symbols, 1, out=text[:size], dtype=np.int64)
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, size + 2) >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    sample = _sort_sample_suffixes(text, pairs, alphabet_size, depth)
    return _merge_non_sample_suffixes(text, pairs, sample[sample < size])


def _sort_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, alphabet_size: int, depth: int
) -> np.ndarray:
    """Sort the positions not divisible by 3 by their triples, recursing on ranks to break ties."""
    size = len(text) - 3
    # The 1 mod 3 positions may end with a sentinel past the text, separating them from 2 mod 3.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples, order = sort_with_indices((pairs[:-1] * alphabet_size + text[2:])[sample])
    is_new_triple = triples[1:] != triples[:-1]
    if depth > 3 and not is_new_triple.all():
        triple_ranks = np.zeros(len(sample), np.int64)
        triple_ranks[order[1:]] = np.cumsum(is_new_triple)
        order = build_suffix_array(triple_ranks, -(-depth // 3))
    return sample[order]


def _merge_non_sample_suffixes(
    text: np.ndarray, pairs: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at positions divisible by 3 into the sorted sample.

    After skipping one or two symbols, both suffixes are in the sample and can be compared by rank.
    """
    size = len(text) - 3
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    one_symbol_keys = text[:-1] * (size + 2) + rank[1:]
    two_symbol_keys = pairs[:-1] * (size + 2) + rank[2:]

    non_sample_keys, non_sample = sort_with_indices(one_symbol_keys[:size:3])
    non_sample *= 3
    is_mod1 = sample % 3 == 1
    num_smaller = np.searchsorted(
        one_symbol_keys[sample.compress(is_mod1)], non_sample_keys
    )
    num_smaller += np.searchsorted(
        two_symbol_keys[sample.compress(~is_mod1)], two_symbol_keys[non_sample]
    )
    insert_positions = np.maximum.accumulate(num_smaller) + np.arange(len(non_sample))

    merged = np.empty(size, np.int64)
    is_free = np.ones(size, bool)
    merged[insert_positions], is_free[insert_positions] = non_sample, False
    merged[np.flatnonzero(is_free)] = sample
    return merged
