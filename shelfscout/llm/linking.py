"""Cluster verified near duplicates from LSH signatures without materializing candidate pairs.

1. Items with identical content are collapsed into one *node*.
2. Each LSH bucket selects its most connected node as its *hub*. The union of a hub's buckets is
   its *candidate group*, so a near-duplicate cluster mostly falls in one group, and every
   candidate pair shares at least one.
3. Groups are split into blocks of bounded size, each including the hub. A task verifies a block on
   the full shingle sets and returns only a spanning forest, which union-find merges across tasks.
4. In a multi-block group, members outside the largest component are compared with all other
   blocks so that no edge is missed. If there are many such members, e.g. due to a shared
   template, ``crowds`` first splits the groups by their members' rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscout.llm import arrays, crowds
from shelfscout.llm.buckets import find_band_collisions
from shelfscout.llm.workspace import Workspace
from shelfscout.scaling.components import connected_components
from shelfscout.scaling.skew import (
    first_per_group,
    lookup,
    ensure_min_partitions,
    without_copies,
)
from shelfscout.session import get_shuffle_partitions

# Target number of shingles per verification block.
SHINGLES_PER_BLOCK = 1 << 18

PrefilterFn = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingles`` reach a Jaccard similarity of ``threshold``.

    ``screen`` is an optional prefilter. Given the sketch bytes and sizes of one member and its
    candidates, it returns a mask of the candidates to verify. A member with none is dropped from
    its group before its text is fetched. ``overlap`` is an optional fast path for two-text blocks,
    the most common case, and returns their exact intersection and union sizes.
    """

    shingles: Callable[[str], set]
    threshold: Fraction
    screen: PrefilterFn | None = None
    block_shingles: int = SHINGLES_PER_BLOCK
    overlap: Callable[[str, str], tuple[int, int]] | None = None


def _parity_bitmaps(sets: Sequence[set], words: int) -> np.ndarray:
    """Build one bitmap per set, as a column of 64-bit words in which each element toggles one bit.

    The Hamming distance of two bitmaps never exceeds the size of their sets' symmetric difference.
    """
    hashes = np.fromiter(map(hash, chain.from_iterable(sets)), np.int64).view(np.uint64)
    set_indices = np.arange(len(sets)).repeat(list(map(len, sets)))
    flat_indices = ((hashes >> 6) % words).view(np.int64) * len(sets) + set_indices
    bitmaps = np.zeros(words * len(sets), np.uint64)
    np.bitwise_xor.at(bitmaps, flat_indices, 1 << (hashes & 63))
    return bitmaps.reshape(words, len(sets))


def spanning_links(
    labels: Sequence[int], texts: Sequence[str], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of a block's similarity graph.

    Each set is stored as its symmetric difference from the first, which is small for near
    duplicates and preserves pairwise distances. A vectorized parity bitmap check prunes nearly
    all dissimilar pairs, and only the rest are compared as sets.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    if similarity.overlap and len(labels) == 2:
        intersection_size, union_size = similarity.overlap(*texts)
        if intersection_size * denominator >= union_size * numerator:
            yield labels[0], labels[1]
        return

    base = similarity.shingles(texts[0])
    sizes, deltas = [len(base)], [set()]
    for shingles in map(similarity.shingles, texts[1:]):
        sizes.append(len(shingles))
        deltas.append(shingles ^ base)
    sizes = np.array(sizes)
    components = np.array(labels)
    bitmaps = None
    distances = np.array(list(map(len, deltas[1:])))
    for i in range(len(labels) - 1):
        remaining = slice(i + 1, None)
        if not (is_disconnected := components[remaining] != components[i]).any():
            return
        max_distances = (
            (sizes[i] + sizes) * (denominator - numerator) // (denominator + numerator)
        )
        if i > 0:
            if bitmaps is None:
                bitmaps = _parity_bitmaps(
                    deltas,
                    2
                    + int(sizes.mean()) * (denominator - numerator) // denominator // 8,
                )
            distances = np.bitwise_count(
                bitmaps[:, remaining] ^ bitmaps[:, i, None]
            ).sum(axis=0)
        candidates = (
            i
            + 1
            + np.flatnonzero(is_disconnected & (distances <= max_distances[remaining]))
        )
        for j in candidates.tolist():
            if components[j] == components[i]:
                continue
            if i == 0 or len(deltas[i] ^ deltas[j]) <= max_distances[j]:
                components[components == components[j]] = components[i]
                yield labels[i], labels[j]


def _verify_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        list(zip(*rows))
        for _, rows in groupby(arrays.rows_of(batches), lambda row: row[:2])
    )
    edges = chain.from_iterable(spanning_links(*tile[2:], similarity) for tile in tiles)
    for batch in arrays.batch_by_weight(edges, len, 30_000):
        yield pa.record_batch(list(np.array(batch, np.int64).T), ["one", "other"])


def _links(
    members: DataFrame, tiles: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member to the given ``tiles`` of its group and return the verified edges."""
    return (
        members.withColumn("tile", explode(tiles))
        .repartition(get_shuffle_partitions(members.sparkSession), "hub", "tile")
        .sortWithinPartitions("hub", "tile", col("node") != col("hub"), "node")
        .select("hub", "tile", "label", "text")
        .mapInArrow(partial(_verify_tiles, similarity), "one BIGINT, other BIGINT")
    )


def _build_candidate_groups(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``hubs`` of each ``node`` that has a band collision."""
    collisions = workspace.table(
        find_band_collisions(nodes)
        .groupBy("node")
        .agg(F.sum("company").alias("company"), collect_list("band").alias("bands"))
    ).select("node", "company", explode("bands").alias("band"))
    hubs = (
        collisions.groupBy("band")
        .agg(
            F.max(struct("company", "node"))["node"].alias("hub"), count("*").alias("n")
        )
        .filter("n > 1")
    )
    return (
        lookup(collisions, hubs, ["band"], "inner")
        .groupBy("node")
        .agg(collect_set("hub").alias("hubs"))
    )


def _prefilter_group_batches(
    screen: PrefilterFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def prefilter_group(
        hubs: tuple, nodes: tuple, sizes: tuple, sketches: tuple
    ) -> Iterator[tuple]:
        sketch_matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(
            len(nodes), -1
        )
        sizes = np.array(sizes)
        has_candidate = np.zeros(len(nodes), bool)
        for i in range(len(nodes)):
            if not has_candidate[i]:
                # Earlier nodes with no candidate have already been compared with this one.
                candidates = np.flatnonzero(has_candidate | (np.arange(len(nodes)) > i))
                candidates = candidates[
                    screen(
                        sketch_matrix[i],
                        sizes[i],
                        sketch_matrix[candidates],
                        sizes[candidates],
                    )
                ]
                has_candidate[candidates] = has_candidate[i] = len(candidates) > 0
        return compress(zip(hubs, nodes), has_candidate)

    groups = (
        zip(*rows) for _, rows in groupby(arrays.rows_of(batches), lambda row: row[0])
    )
    members = chain.from_iterable(prefilter_group(*group) for group in groups)
    for batch in arrays.batch_by_weight(members, len, 30_000):
        yield pa.record_batch(list(np.array(batch, np.int64).T), ["hub", "node"])


def _find_oversized_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate groups that need multiple ``blocks``."""
    n_blocks = crowds.count_required_blocks(similarity.block_shingles).alias("blocks")
    return members.groupBy("hub").agg(n_blocks).filter("blocks > 1")


def _prefilter_candidate_groups(
    groups: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Filter each node's ``hubs`` to groups that have a sketch match or span multiple blocks."""
    node_sketches = workspace.table(
        groups.join(nodes.select("node", "size", "sketch"), "node")
    )
    members = ensure_min_partitions(node_sketches).select(
        explode("hubs").alias("hub"), "node", "size", "sketch"
    )
    members_with_blocks = lookup(
        members, _find_oversized_groups(members, similarity), ["hub"]
    )
    prefiltered = (
        members_with_blocks.filter("blocks IS NULL")
        .drop("blocks")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "hub")
        .sortWithinPartitions("hub")
        .mapInArrow(
            partial(_prefilter_group_batches, similarity.screen),
            "hub BIGINT, node BIGINT",
        )
    )
    candidates = prefiltered.union(
        members_with_blocks.filter("blocks IS NOT NULL").select("hub", "node")
    )
    return candidates.groupBy("node").agg(collect_list("hub").alias("hubs"))


def _find_cross_block_edges(
    oversized_members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Find edges between components that per-block verification missed in oversized groups."""
    labeled_members = oversized_members.join(components, "node", "left").selectExpr(
        "hub", "node", "nvl(component, node) AS label", "size"
    )
    members = crowds.split_crowds(
        workspace.table(crowds.flag_outside_members(labeled_members)),
        texts,
        similarity.shingles,
        similarity.threshold,
        similarity.block_shingles,
        workspace,
    )
    n_outer = col("outer")
    n_inner = col("inner")
    is_outside = col("outside")

    # Members outside the largest component fill the first (outer) blocks. A tile is a pair of
    # blocks, at least one of which is an outer block.
    node_hash = xxhash64("node")
    block = when(is_outside, pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    tiles = transform(
        paired_blocks, lambda p: greatest(p, block) * n_outer + least(p, block)
    )
    members_with_layout = lookup(
        members,
        crowds.plan_block_layouts(members, similarity.block_shingles),
        ["hub"],
        "inner",
    )
    return _links(
        lookup(members_with_layout, texts, ["node"], "inner"), tiles, similarity
    )


def find_cluster_representatives(
    signatures: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return each distinct ``digest``, its first ``origin`` and its cluster's ``leader``.

    ``signatures`` has an ``origin`` used for ordering, a content ``digest``, a ``size`` that is an
    upper bound on the shingle set's size, the LSH ``bands`` and, if prefiltering, a ``sketch``.
    ``with_text`` adds ``text`` to rows by origin. Only candidates are looked up, and each is
    verified once, even if its origin is duplicated in the input. The representative (``leader``)
    is the smallest origin in the connected component. The result reads tables in ``workspace``.
    """
    nodes = workspace.table(
        first_per_group(signatures, ["digest"], ["origin"]).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    groups = _build_candidate_groups(nodes, workspace)
    if similarity.screen:
        groups = _prefilter_candidate_groups(groups, nodes, similarity, workspace)
    candidate_nodes = nodes.select("node", "origin", "size").join(groups, "node")
    candidates = workspace.table(
        without_copies(with_text(candidate_nodes), ["node"]).select(
            "node", "hubs", "size", "text"
        )
    )
    members = ensure_min_partitions(candidates).withColumns(
        {"hub": explode("hubs"), "label": col("node")}
    )
    oversized_groups = workspace.table(_find_oversized_groups(members, similarity))

    assigned_blocks = expr(
        "CASE WHEN blocks IS NULL THEN array(0L) WHEN node = hub THEN sequence(0L, blocks - 1)"
        " ELSE array(pmod(xxhash64(node), blocks)) END"
    )
    components = connected_components(
        _links(lookup(members, oversized_groups, ["hub"]), assigned_blocks, similarity)
    )
    if not oversized_groups.isEmpty():
        oversized_members = lookup(members, oversized_groups, ["hub"], "semi")
        texts = candidates.select("node", "text")
        cross_block_edges = _find_cross_block_edges(
            oversized_members, texts, components, similarity, workspace
        )
        components = connected_components(
            cross_block_edges.union(components.select("node", "component"))
        )

    origins = nodes.select("node", "digest", "origin")
    clustered_origins = origins.join(components, "node")
    representatives = clustered_origins.groupBy("component").agg(
        F.min("origin").alias("leader")
    )
    node_representatives = lookup(components, representatives, ["component"], "inner")
    return origins.join(node_representatives, "node", "left").selectExpr(
        "digest", "origin", "nvl(leader, origin) AS leader"
    )
