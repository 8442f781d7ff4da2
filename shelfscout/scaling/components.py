"""Connected components by randomised contraction.

Each iteration maps every node to a representative, the node with the lowest random priority among
those it is known to be connected to, and rewrites the edges to connect the representatives. The
number of nodes with edges shrinks by a constant factor each time, so even long chains need only a
logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). No step builds adjacency lists, so even a node with a third of all edges is not a
bottleneck.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from shelfscout.scaling.scratch import materialize_to_scratch
from shelfscout.scaling.skew import lookup

# Number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def _find_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Map every ``node`` to a representative (``leader``) in the same component.

    Components are fully resolved within each chunk of edges, which contracts the graph much more
    per iteration than considering only direct neighbours.
    """

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["one"], chunk["other"]])
        priorities = np.concatenate([chunk["one_priority"], chunk["other_priority"]])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priority_order = np.argsort(priorities[first_indices], kind="stable")
        nodes = nodes[priority_order]
        priorities = priorities[first_indices][priority_order]
        src, dst = np.argsort(priority_order)[inverse_indices].reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(src := parent[src], dst := parent[dst]):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        columns = {
            "node": nodes,
            "leader": nodes[parent],
            "priority": priorities[parent],
        }
        return pa.record_batch(columns)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while len(buffer) >= chunk_size:
                yield contract_chunk(buffer[:chunk_size])
                buffer = buffer[chunk_size:]
        if buffer:
            yield contract_chunk(buffer)

    return (
        edges.withColumns(
            {
                f"{endpoint}_priority": xxhash64(lit(seed), endpoint)
                for endpoint in edges.columns
            }
        )
        .mapInArrow(contract_partition, "node BIGINT, leader BIGINT, priority BIGINT")
        .groupBy("node")
        .agg(min_by("leader", "priority").alias("leader"))
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and write them to scratch storage."""
    return materialize_to_scratch(
        edges.filter("one != other")
        .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
        .distinct()
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge to another node.

    A component is identified by the id of one of its nodes. ``edges`` is undirected and has the
    bigint columns ``one`` and ``other``.
    """
    contractions = []
    for seed in count():
        edges = _materialize_edges(edges)
        # Full chunks contract the most, and a single chunk needs no further iteration.
        num_chunks = max(1, math.ceil(edges.count() / chunk_size))
        representatives = materialize_to_scratch(
            _find_representatives(edges.coalesce(num_chunks), seed, chunk_size)
        )
        if num_chunks == 1:
            break
        contractions.append(representatives)
        for endpoint in ("one", "other"):
            joined = lookup(
                edges,
                representatives.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            edges = joined.withColumn(endpoint, col("leader")).drop("leader")

    components = representatives.withColumnRenamed("leader", "component")
    for representatives in reversed(contractions):
        component_lookup = components.withColumnRenamed("node", "leader")
        components = lookup(representatives, component_lookup, ["leader"]).selectExpr(
            "node", "nvl(component, leader) AS component"
        )
    return components
