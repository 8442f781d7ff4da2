"""Find LSH band collisions: the small fraction of nodes that share a band with another node.

One row per node and band would make this the most expensive shuffle in near-duplicate detection.
Instead, entries are packed into binary blobs and shuffled to bounded-size shards sorted in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscout.llm import arrays
from shelfscout.session import get_shuffle_partitions

# The number of nodes a task packs per batch, and the target shard size in nodes.
NODES_PER_BATCH = 1 << 13
NODES_PER_SHARD = 1 << 13

# Shards are hash-partitioned, so each partition needs several to balance the load.
SHARDS_PER_PARTITION = 4

ENTRY_DTYPE = np.dtype([("band", "<i8"), ("node", "<i8"), ("company", "<i4")])


def _sort_and_count_bands(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by band and add collision counts to ``company``; return the entries and band offsets."""
    entries = entries.take(np.argsort(entries["band"]))
    band_starts = arrays.run_starts(entries["band"])
    bucket_sizes = np.diff(band_starts, append=len(entries))
    entries["company"] += np.repeat(bucket_sizes - 1, bucket_sizes)
    return entries, band_starts


def _pack_shards(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each band's first entry in a batch to that band's shard, and salt the rest evenly.

    The salted entries are already marked as collisions, so a hot band does not skew any shard.
    """
    for group in arrays.batch_by_weight(filter(len, batches), len, NODES_PER_BATCH):
        nodes = pa.concat_batches(group)
        packed, offsets = arrays.byte_view(nodes["bands"])
        entries = np.zeros(len(bands := packed.view(ENTRY_DTYPE["band"])), ENTRY_DTYPE)
        entries["band"] = bands
        entries["node"] = (
            nodes["node"].to_numpy().repeat(np.diff(offsets) // bands.itemsize)
        )
        entries, band_starts = _sort_and_count_bands(entries)
        shard_keys = np.arange(len(entries))
        shard_keys[band_starts] = 0
        shard_keys, order = arrays.sort_with_indices(
            (entries["band"] + shard_keys) % shards
        )
        shard_starts = arrays.run_starts(shard_keys)
        payloads = [
            chunk.tobytes() for chunk in np.split(entries.take(order), shard_starts[1:])
        ]
        yield pa.record_batch({"shard": shard_keys[shard_starts], "parcel": payloads})


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, shard_rows in groupby(arrays.rows_of(batches), itemgetter(0)):
        entries, _ = _sort_and_count_bands(
            np.frombuffer(b"".join(row[1] for row in shard_rows), ENTRY_DTYPE)
        )
        collisions = entries[entries["company"] > 0]
        yield pa.record_batch(
            {name: collisions[name].copy() for name in ENTRY_DTYPE.names}
        )


def find_band_collisions(nodes: DataFrame) -> DataFrame:
    """Given ``node`` and ``bands`` columns, return the (``node``, ``band``) pairs that collide.

    ``company`` counts observed collisions: it is at least 1 and grows with the bucket size.
    """
    min_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    num_shards = max(min_shards, nodes.count() // NODES_PER_SHARD)
    return (
        nodes.select("node", "bands")
        .mapInArrow(partial(_pack_shards, num_shards), "shard BIGINT, parcel BINARY")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_unpack_shards, "band BIGINT, node BIGINT, company INT")
    )
