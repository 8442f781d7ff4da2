"""Re-Pair compression of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces all
occurrences that do not overlap a more frequent pair, and passes continue until no pair is frequent
enough to justify a rule. An infrequent pair can never become frequent, however its two symbols are
later merged, so each pass only scans positions whose pairs were frequent in the previous pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfscout.llm import arrays

# A rule takes about as much space as four symbols, so less frequent pairs do not justify one.
MIN_PAIR_FREQUENCY = 4

# An odd multiplier, which permutes the 32-bit integers.
_HASH_MULTIPLIER = arrays.GOLDEN_GAMMA >> 32


@dataclass(frozen=True)
class Grammar:
    """A grammar where symbol ``terminals + i`` is the pair ``rules[i]``, of ``lengths[i]`` ids."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of token ids that each symbol expands to."""
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in the range ``[start, stop)`` from ``symbols``.

        Rule lengths give each symbol's output offset, so rules outside the range are not expanded.
        """
        sizes = self.sizes()
        offsets = arrays.lengths_to_offsets(sizes[symbols]) - start
        is_partial = offsets[0] < 0 or offsets[-1] > stop - start
        ids = np.empty(stop - start, np.uint32)
        offsets = offsets[:-1]
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(ids)) & (offsets + sizes[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            terminal_indices = np.flatnonzero(symbols < self.terminals)
            ids[offsets[terminal_indices]] = symbols[terminal_indices]
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.terminals, axis=0
            ).T
            offsets = offsets[nonterminal_indices]
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + sizes[left]])
        return ids


def _non_overlapping_pair_starts(
    symbols: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Return active pair starts, skipping every second pair in a run of one symbol as an overlap."""
    repeats = np.flatnonzero(is_active[:-1] & (symbols[:-1] == symbols[1:]))
    run_starts = arrays.run_starts(repeats - np.arange(len(repeats)))
    offset_in_run = repeats - repeats[run_starts].repeat(
        np.diff(run_starts, append=len(repeats))
    )
    is_countable = is_active.copy()
    is_countable[repeats[offset_in_run % 2 == 1]] = False
    return np.flatnonzero(is_countable)


def _choose_pairs(
    symbols: np.ndarray, is_active: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one pass's new rules, and the position and rule id of each replacement.

    Infrequent pairs are deactivated by updating ``is_active`` in place.
    """
    starts = _non_overlapping_pair_starts(symbols, is_active)
    pairs, order = arrays.sort_with_indices(
        (symbols[:-1] * alphabet_size + symbols[1:]).take(starts)
    )
    run_starts = arrays.run_starts(pairs)
    counts = np.diff(run_starts, append=len(pairs))
    is_frequent = counts >= MIN_PAIR_FREQUENCY
    is_active[starts] = False
    starts = starts.take(order.compress(is_frequent.repeat(counts)))
    is_active[starts] = True
    pairs = pairs.take(run_starts.compress(is_frequent))
    counts = counts.compress(is_frequent)

    # Break ties by pair rather than position, so all copies of a passage are compressed alike.
    pair_ids = np.arange(len(pairs))
    ranks = np.empty(len(pairs), np.int32)
    ranks[np.argsort(counts << 32 | pair_ids * _HASH_MULTIPLIER & 0xFFFFFFFF)] = (
        pair_ids + 1
    )
    priority = np.zeros(len(symbols) + 2, np.int32)
    priority[1:][starts] = ranks.repeat(counts)
    is_local_max = (
        (priority[1:-1] > priority[:-2]) & (priority[1:-1] > priority[2:])
    ).take(starts)
    starts = starts.compress(is_local_max)
    selected_ids = pair_ids.repeat(counts).compress(is_local_max)
    has_rule = np.bincount(selected_ids, minlength=len(pairs)) >= MIN_PAIR_FREQUENCY
    is_replaced = has_rule.take(selected_ids)
    rules = np.column_stack(np.divmod(pairs[has_rule], alphabet_size))
    return (
        rules,
        starts.compress(is_replaced),
        (has_rule.cumsum() - 1).take(selected_ids.compress(is_replaced)),
    )


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ``ids`` into a grammar and a symbol sequence that expands back to them."""
    sequence = ids.astype(np.int64)
    keep_mask = np.ones(len(ids), bool)
    num_terminals = int(sequence.max(initial=0)) + 1
    rules = []
    sizes = np.ones(num_terminals, np.int64)
    # Track the still-replaceable symbols, their positions, and whether each can pair with the next.
    symbols = sequence.copy()
    positions = np.arange(len(ids), dtype=np.int32)
    is_active = positions < len(ids) - 1
    while not rules or len(rules[-1]):
        pairs, starts, rule_ids = _choose_pairs(symbols, is_active, len(sizes))
        sequence[positions.take(starts)] = symbols[starts] = len(sizes) + rule_ids
        keep_mask[positions.take(ends := starts + 1)] = False
        is_active[starts] = is_active.take(ends)
        in_active_pair = is_active | np.roll(is_active, 1)
        in_active_pair[ends] = False
        remaining = np.flatnonzero(in_active_pair)
        symbols = symbols.take(remaining)
        positions = positions.take(remaining)
        is_active = is_active.take(remaining)
        rules.append(pairs)
        sizes = np.concatenate([sizes, sizes[pairs].sum(axis=1)])
    return Grammar(
        num_terminals, np.concatenate(rules), sizes[num_terminals:]
    ), sequence.compress(keep_mask)
