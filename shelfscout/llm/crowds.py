"""Split large candidate groups of similar but non-matching texts, such as templated documents.

These texts share LSH bands because of their template, and comparing them block by block takes
quadratic time. Instead, shingles are ordered by frequency within the cluster, rarest first, for
prefix and positional filtering: two matching texts must share a shingle early in that order and
have enough shingles remaining after it (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008). The texts containing each such shingle form a much smaller
candidate group, which may be split again. No match is lost.

Each row of ``seats`` records the membership of a ``node`` in the candidate group identified by
``hub``, with the node's ``size``, the ``label`` of its known connected component, and whether it is
``outside`` the group's largest component. ``crowd`` identifies a cluster of groups split together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from shelfscout.llm import arrays
from shelfscout.llm.workspace import Workspace
from shelfscout.scaling.components import connected_components
from shelfscout.scaling.skew import keep_where, lookup
from shelfscout.session import get_shuffle_partitions

# Minimum weight of a member, in shingles. This also caps the number of members per block.
MIN_MEMBER_WEIGHT = 256

# Up to this many blocks of outside members, direct comparison is cheaper than counting shingles.
SMALL_GROUP_MAX_BLOCKS = 4

_MEMBERSHIP_COLUMNS = ["hub", "node", "label", "size"]
_MEMBER_SHINGLES_SCHEMA = (
    "crowd BIGINT, node BIGINT, label BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
)


def _total_weight_sql(condition: str) -> str:
    return f"sum(IF({condition}, greatest(size, {MIN_MEMBER_WEIGHT}), 0))"


def count_required_blocks(block_shingles: int, condition: str = "true") -> Column:
    """Return an aggregate counting the blocks needed for the members that satisfy ``condition``."""
    return expr(
        f"least(ceil({_total_weight_sql(condition)} / {block_shingles}), count_if({condition}))"
    )


def flag_outside_members(seats: DataFrame) -> DataFrame:
    """Keep the groups that span multiple components and add the ``outside`` flag to their rows."""
    largest_components = (
        seats.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "label")).alias("main"),
            F.sum("count").alias("members"),
        )
        .filter("main.count < members")
    )
    # Dedicated blocks are only worthwhile for a component covering at least a quarter of the group.
    is_outside = "label != main.label OR 4 * main.count < members"
    joined = lookup(seats, largest_components, ["hub"], "inner")
    return joined.selectExpr(*seats.columns, f"{is_outside} AS outside")


def plan_block_layouts(seats: DataFrame, block_shingles: int, *kept: str) -> DataFrame:
    """Compute each group's ``outer`` and ``inner`` block counts and its comparison ``cost``."""
    return (
        seats.groupBy("hub", *kept)
        .agg(
            count_required_blocks(block_shingles, "outside").alias("outer"),
            count_required_blocks(block_shingles, "NOT outside").alias("inner"),
            expr(f"{_total_weight_sql('true')} AS weight"),
            expr(f"{_total_weight_sql('outside')} AS outer_weight"),
        )
        .withColumn(
            "cost", expr("double(weight) * `outer` + double(outer_weight) * `inner`")
        )
    )


def _hash_shingles(
    shingles_of: Callable[[str], set], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text", 1 << 18):
        shingle_sets = list(map(shingles_of, batch["text"].to_pylist()))
        encoded = (
            s if isinstance(s, bytes) else s.encode()
            for shingles in shingle_sets
            for s in shingles
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).view(
            np.int64
        )
        offsets = arrays.lengths_to_offsets(list(map(len, shingle_sets))).astype(
            np.int32
        )
        column = pa.ListArray.from_arrays(offsets, hashes)
        yield batch.drop_columns("text").append_column("shingles", column)


def _build_prefix_index(member_shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each node by every shingle that could be the first it shares with a matching node.

    Shingles that occur in the same set of nodes are collapsed into one entry. Shingles confined to
    one component are dropped, since they cannot connect components. ``rest`` counts a node's
    shingles from the indexed one onwards, out of ``total``.
    """
    member_columns = ["crowd", "node", "label", "size", "total"]
    postings = member_shingles.withColumn(
        "total", size("shingles").cast("bigint")
    ).select(*member_columns, explode("shingles").alias("shingle"))
    cross_component_shingles = (
        postings.groupBy("crowd", "shingle")
        .agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("node")).alias("kind"),
            expr("min(label) < max(label) AS links"),
        )
        .filter("links")
    )
    frequency_window = Window.partitionBy("crowd", "node").orderBy(
        desc("holders"), "kind"
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        keep_where(
            lookup(postings, cross_component_shingles, ["crowd", "shingle"]), "links"
        )
        .groupBy(*member_columns, "holders", "kind")
        .count()
        .withColumn("rest", F.sum("count").over(frequency_window))
        .filter(f"rest * {denominator} >= total * {numerator}")
        .select(
            *member_columns, "rest", xxhash64("crowd", "holders", "kind").alias("hub")
        )
    )


def _apply_positional_filter(prefix_index: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the members with enough remaining shingles to match the smallest eligible candidate.

    The smaller text of a pair needs at least as much overlap as it would with a text of equal size.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def overlap_condition(size_column: str) -> str:
        return (
            f"rest * {denominator + numerator} >= (total + {size_column}) * {numerator}"
        )

    min_sizes = (
        prefix_index.filter(overlap_condition("total"))
        .groupBy("hub")
        .agg(F.min("total").alias("least"))
    )
    memberships = lookup(prefix_index, min_sizes, ["hub"], "inner").filter(
        overlap_condition("least")
    )
    return memberships.select(*_MEMBERSHIP_COLUMNS, "crowd")


def _merge_overlapping_groups(seats: DataFrame) -> DataFrame:
    """Assign one ``crowd`` id to groups that share members, so each member is processed once."""
    min_hubs = seats.groupBy("node").agg(F.min("hub").alias("other"))
    components = connected_components(
        seats.join(min_hubs, "node").selectExpr("hub AS one", "other")
    )
    clustered = lookup(seats, components.withColumnRenamed("node", "hub"), ["hub"])
    return clustered.selectExpr(*seats.columns, "nvl(component, hub) AS crowd")


def split_crowds(
    seats: DataFrame,
    texts: DataFrame,
    shingles_of: Callable[[str], set],
    threshold: Fraction,
    block_shingles: int,
    work: Workspace,
) -> DataFrame:
    """Split expensive groups so that matching nodes of different components still share a group.

    ``texts`` maps each ``node`` to its ``text``. A cluster is split as long as that halves its cost.
    """

    def estimate_cost(memberships: DataFrame, cost_column: str) -> DataFrame:
        by_cluster = plan_block_layouts(memberships, block_shingles, "crowd").groupBy(
            "crowd"
        )
        return by_cluster.agg(
            F.sum("cost").alias(cost_column),
            F.max("outer").alias(f"{cost_column}_blocks"),
        )

    if (
        plan_block_layouts(seats, block_shingles)
        .filter(col("outer") > SMALL_GROUP_MAX_BLOCKS)
        .isEmpty()
    ):
        return seats
    seats = work.table(_merge_overlapping_groups(seats))
    finalized = seats.limit(0)
    while True:
        expensive = work.table(
            estimate_cost(seats, "old").filter(
                col("old_blocks") > SMALL_GROUP_MAX_BLOCKS
            )
        )
        if expensive.isEmpty():
            return finalized.unionByName(seats).drop("crowd")
        nodes = (
            lookup(seats, expensive, ["crowd"], "semi")
            .select("crowd", *_MEMBERSHIP_COLUMNS[1:])
            .distinct()
        )
        member_shingles = work.table(
            lookup(nodes, texts, ["node"], "inner")
            .repartition(get_shuffle_partitions(seats.sparkSession), "crowd", "node")
            .mapInArrow(partial(_hash_shingles, shingles_of), _MEMBER_SHINGLES_SCHEMA)
        )
        prefix_index = work.table(_build_prefix_index(member_shingles, threshold))
        subgroups = work.table(
            flag_outside_members(_apply_positional_filter(prefix_index, threshold))
        )
        costs = expensive.join(estimate_cost(subgroups, "new"), "crowd", "left")
        clusters_to_split = work.table(
            costs.filter("2 * nvl(new, 0) <= old").select("crowd")
        )
        finalized = finalized.unionByName(
            lookup(seats, clusters_to_split, ["crowd"], "anti")
        )
        seats = lookup(subgroups, clusters_to_split, ["crowd"], "semi").withColumn(
            "crowd", col("hub")
        )
