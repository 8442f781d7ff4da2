"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree packing.

Conversations are split into blocks of a fixed number of turns and grouped by their successive block
digests, so identical blocks are processed once. Only blocks that share their first node with a
sibling and then diverge are regrouped turn by turn; every other block is a linear chain of nodes.

A prefix digest is the sum of its turns' 128-bit hashes, each salted with its depth
(Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). A running sum can be
distributed across tasks, so no step collects a whole conversation or all members of a node, and the
number of steps is independent of the trie depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    length,
    lit,
    min_by,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from shelfscout.llm import arrays
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.ordering import add_group_window_columns, slice_skewed_groups
from shelfscout.scaling.skew import lookup

TURNS_PER_BLOCK = 4

# Columns that are identical for all members of a node. ``tokens_above`` counts ancestor tokens.
_NODE_COLUMNS = ("depth", "node", "parent", "n_tokens", "tokens_above")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix, whose members are the conversations that share it.

    ``nodes`` is keyed by the smallest member ``conv_id`` and the ``depth``. Each row has
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children`` and the ``n_tokens`` of the
    last turn. ``n_leaves`` and ``saved_tokens`` cover the subtree, including the node itself; the
    latter counts the tokens saved by storing each node once instead of once per member.

    ``endings`` maps each ``conv_id`` to the ``node_conv_id`` and ``depth`` of its final node.
    ``reused_tokens`` counts the prefix tokens it shares with conversations that have smaller ids.
    """

    nodes: DataFrame
    endings: DataFrame


def _with_turn_digests(turns: DataFrame, tokens: Column | None) -> DataFrame:
    """Compute ``digest`` and ``tokens`` for each turn, dropping rows with a null ``conv_id``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    tokens = length(text) if tokens is None else coalesce(tokens, lit(0))
    return turns.select(
        col("conv_id").cast("bigint"),
        "turn",
        unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).alias(
            "digest"
        ),
        tokens.cast("bigint").alias("tokens"),
        role.alias("role"),
        text.alias("text"),
    ).dropna(subset="conv_id")


def _build_paths(turns: DataFrame) -> DataFrame:
    """Compute ``_NODE_COLUMNS`` for each turn, with ``goes_on`` true if another turn follows."""

    def salted_hash(digest_half: str) -> Column:
        return expr(f"CAST(xxhash64(position, {digest_half}) AS DECIMAL(20,0))")

    def node_key_sql(high: str, low: str) -> str:
        return f"unhex(md5(concat_ws(' ', {high}, {low})))"

    numbered = add_group_window_columns(
        slice_skewed_groups(turns, ["conv_id"], ["turn", "digest"]), ["conv_id"]
    )
    hashed = numbered.select(
        *("conv_id", "tokens", "_slice"),
        # Order by position: duplicate rows tie in the original order but now hash differently.
        col("position").alias("_order"),
        salted_hash("substr(digest, 1, 16)").alias("high"),
        salted_hash("substr(digest, 17)").alias("low"),
    )
    running_totals = {f"{name}_so_far": col(name) for name in ("high", "low", "tokens")}
    return add_group_window_columns(
        hashed, ["conv_id"], totals=running_totals
    ).selectExpr(
        "conv_id",
        "position < group_size AS goes_on",
        "position AS depth",
        f"{node_key_sql('high_so_far', 'low_so_far')} AS node",
        f"IF(position = 1, X'', {node_key_sql('high_so_far - high', 'low_so_far - low')}) AS parent",
        "tokens AS n_tokens",
        "tokens_so_far - tokens AS tokens_above",
    )


def _build_blocks(turns: DataFrame, conv_ids: DataFrame, block_turns: int) -> DataFrame:
    """Split each conversation into blocks, the first of which contains only the root.

    Each block has its ``nodes`` and the keys of the first (``opening``) and last (``digest``) node.
    """
    roots = turns.selectExpr("conv_id", "true AS goes_on").union(
        conv_ids.selectExpr("conv_id", "false")
    )
    return (
        _build_paths(turns)
        .union(roots.selectExpr("*", "0L", "X''", "NULL", "0L", "0L"))
        .groupBy("conv_id", expr(f"(depth + {block_turns - 1}) DIV {block_turns}"))
        .agg(
            sort_array(collect_set(struct(*_NODE_COLUMNS))).alias("nodes"),
            expr("max(struct(depth, goes_on)).goes_on AS goes_on"),
        )
        .selectExpr(
            *("conv_id", "goes_on", "nodes"),
            "nodes[0].node AS opening",
            "element_at(nodes, -1).node AS digest",
        )
    )


def _find_branch_points(blocks: DataFrame) -> DataFrame:
    """Return the ``opening`` keys after which sibling blocks diverge."""
    siblings = blocks.groupBy("opening").agg(
        expr("min(digest) < max(digest) AS diverges")
    )
    return siblings.filter("diverges")


def _aggregate_by_block(
    blocks: DataFrame, branch_points: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the members of each distinct block, then explode its nodes, indexed by ``step``."""
    distinct_blocks = blocks.groupBy("digest", "opening", "nodes").agg(*aggregates)
    block_nodes = lookup(distinct_blocks, branch_points, ["opening"]).selectExpr(
        "*", "posexplode(nodes) AS (step, it)"
    )
    return block_nodes.select("*", "it.*")


def _aggregate_by_node(block_nodes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per node. Only diverging sibling blocks share nodes and need aggregation."""
    shared_nodes = (
        block_nodes.filter("diverges").groupBy(*_NODE_COLUMNS).agg(*aggregates)
    )
    return shared_nodes.union(
        block_nodes.filter("diverges IS NULL").select(*shared_nodes.columns)
    )


def _build_branches(blocks: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Compute the branch that each conversation adds to the trie of those with smaller ids.

    A conversation is the smallest member of its nodes at depths ``own_from`` to ``n_turns``, a
    range that may be empty. ``reused_tokens`` counts the tokens before that range, and ``n_leaves``
    is 1 if the branch ends in a leaf.
    """
    member_aggs = F.min("conv_id").alias("conv_id"), F.max("goes_on").alias("goes_on")
    block_nodes = _aggregate_by_block(blocks, branch_points, *member_aggs)
    nodes = _aggregate_by_node(
        block_nodes.withColumn("goes_on", expr("goes_on OR node != digest")),
        *member_aggs,
    )
    end_nodes = blocks.filter("NOT goes_on").selectExpr(
        "conv_id", "inline(slice(nodes, -1, 1))"
    )
    return (
        nodes.select("conv_id", "depth", "tokens_above", "goes_on")
        .union(
            end_nodes.selectExpr(
                "conv_id", "depth + 1", "tokens_above + n_tokens", "true"
            )
        )
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("own_from"),
            (F.max("depth") - 1).alias("n_turns"),
            F.min("tokens_above").alias("reused_tokens"),
            expr("count_if(NOT goes_on) AS n_leaves"),
        )
    )


def _build_nodes(
    blocks: DataFrame, branch_points: DataFrame, branches: DataFrame, block_turns: int
) -> DataFrame:
    """Compute each node's subtree statistics by summing over its members, avoiding a traversal.

    Every child and leaf below a node is added by one of its members. Every member except the
    smallest reuses all ancestor tokens, and any further tokens it reuses are saved in the subtree.
    """
    member_aggs = (
        F.min("conv_id").alias("conv_id"),
        min_by("reused_by_smallest", "conv_id").alias("reused_by_smallest"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "reused_tokens")),
    )
    child_counts = (
        expr(f"count_if(nodes[0].depth + {step + 1} BETWEEN own_from AND n_turns)")
        for step in range(block_turns)
    )
    enriched_blocks = lookup(blocks, branches, ["conv_id"]).selectExpr(
        "*", "1L AS n_convs", "reused_tokens AS reused_by_smallest"
    )
    block_nodes = _aggregate_by_block(
        enriched_blocks,
        branch_points,
        *member_aggs,
        array(*child_counts).alias("children"),
    )
    with_child_counts = block_nodes.withColumn("n_children", expr("children[step]"))
    return _aggregate_by_node(
        with_child_counts, *member_aggs, F.sum("n_children").alias("n_children")
    ).withColumn(
        "saved_tokens",
        expr("reused_tokens - reused_by_smallest - (n_convs - 1) * tokens_above"),
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values, which end at the root. ``tokens``
    computes a turn's length from its role and text, and defaults to the text's code point count.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest so that the order is
    consistent across conversations. Duplicate rows count as separate turns, a null role or text is
    treated as empty, and text is never truncated. Rows with a null ``conv_id`` and any extra
    columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if block_turns < 1:
        raise ValueError(f"A block needs at least one turn, not {block_turns}.")
    extra_conversations = turns.limit(0) if conversations is None else conversations
    conv_ids = extra_conversations.select(col("conv_id").cast("bigint")).dropna()
    with Workspace(turns.sparkSession) as workspace:
        hashed_turns = workspace.table(
            _with_turn_digests(turns, tokens).drop("role", "text")
        )
        blocks = workspace.table(_build_blocks(hashed_turns, conv_ids, block_turns))
        branch_points = workspace.table(_find_branch_points(blocks))
        branches = workspace.table(_build_branches(blocks, branch_points))
        nodes = workspace.table(
            _build_nodes(blocks, branch_points, branches, block_turns)
        )

        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        nodes_with_parents = lookup(nodes, parents, ["parent"]).select(
            *("conv_id", "depth", "parent_conv_id", "n_convs"),
            *("n_children", "n_leaves", "saved_tokens", "n_tokens"),
        )
        nodes_by_digest = nodes.selectExpr(
            "node AS digest", "conv_id AS node_conv_id", "depth"
        )
        endings = lookup(
            blocks.filter("NOT goes_on"), nodes_by_digest, ["digest"]
        ).join(branches, "conv_id")
        endings = endings.select("conv_id", "node_conv_id", "depth", "reused_tokens")
        return PrefixTrie(materialize(nodes_with_parents), materialize(endings))


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node to the ``role`` and ``text`` of its last turn; both are null only at the root.

    ``turns`` must be the DataFrame the trie was built from. Each shared turn appears once, and
    following parent links from a row of ``endings`` reconstructs the full conversation.
    """
    sliced = slice_skewed_groups(
        _with_turn_digests(turns, None), ["conv_id"], ["turn", "digest"]
    )
    turns_with_depth = add_group_window_columns(sliced, ["conv_id"]).withColumnRenamed(
        "position", "depth"
    )
    join_keys = ["conv_id", "depth"]
    return trie.nodes.join(
        turns_with_depth.select(*join_keys, "role", "text"), join_keys, "left"
    )


def drop_prefix_conversations(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Filter ``turns`` to the fewest conversations that cover every prefix, keeping all columns.

    A conversation is dropped if it is a strict prefix of another or duplicates one with a smaller
    id. Logs that snapshot a chat after every turn are therefore reduced to the latest snapshot.
    Rows with a null ``conv_id`` are also dropped.
    """
    leaves = trie.nodes.filter("n_children = 0").select("conv_id")
    keyed_turns = turns.select(col("conv_id").cast("bigint"), struct("*").alias("row"))
    return lookup(keyed_turns, leaves, ["conv_id"], "semi").select("row.*")


def _concat_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each node's ids within a sorted batch; a chunk's first id is its sort key."""
    for batch in filter(len, batches):
        key_starts = (
            arrays.run_starts(batch[key].to_numpy())
            for key in ("node_conv_id", "depth")
        )
        node_starts = np.union1d(*key_starts)
        ids = pa.ListArray.from_arrays(
            [*node_starts, len(batch)], batch["conv_id"].cast(pa.string())
        )
        yield batch.take(node_starts).append_column("ids", pc.binary_join(ids, ","))


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        for node_key, chunks in groupby(arrays.rows_of(batches), lambda row: row[:2]):
            digest = hashlib.sha256(next(chunks)[-1].encode())
            for chunk in chunks:
                digest.update(f",{chunk[-1]}".encode())
            yield *node_key, digest.hexdigest()

    for rows in arrays.batch_by_weight(iter_digests(), len, 40_000):
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with an ``ends_sha256`` checksum for comparing two builds of a trie.

    The checksum is the SHA-256 of the comma-separated, ascending ids of the conversations that end
    at the node. Sorting and string formatting are distributed across the cluster. Only the hashing,
    which cannot be split, reads a node's chunks sequentially.
    """
    node_keys = ["node_conv_id", "depth"]
    digests = (
        trie.endings.select(*node_keys, "conv_id")
        .repartitionByRange(*node_keys, "conv_id")
        .sortWithinPartitions(*node_keys, "conv_id")
        .mapInArrow(
            _concat_node_ids,
            "node_conv_id BIGINT, depth BIGINT, conv_id BIGINT, ids STRING",
        )
        .repartition(*node_keys)
        .sortWithinPartitions(*node_keys, "conv_id")
        .mapInArrow(_hash_id_chunks, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING")
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        {"ends_sha256": empty_digest}
    )
