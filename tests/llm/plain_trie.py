"""Naive reference implementation of a prefix trie that enumerates every prefix."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

Turn = tuple[str, str]

COLUMNS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs"),
    *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
)


def build_reference_nodes(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Return one row per trie node, with fields in ``COLUMNS`` order."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    rows, leaf_counts, saved_tokens = [], {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_tokens[node] = sum(map(saved_tokens.get, child_nodes)) + (
            len(ids) - 1
        ) * len(node[-1][1] if node else "")
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (len(ids), len(child_nodes), leaf_counts[node], saved_tokens[node])
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows
