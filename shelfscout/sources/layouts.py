"""Parquet partitioning and sort order of warehouse tables, chosen to limit scans and rewrites."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Use small row groups and pages of about one buffered read, so that statistics let lookups skip
# non-matching data. Dictionary encoding is off to avoid reading a dictionary with every page.
LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PartitionSpec:
    """Hive-style ``label=value`` partitioning, where ``value`` is a non-null SQL expression."""

    label: str
    value: str


def _partition_by_day(column: str) -> PartitionSpec:
    return PartitionSpec(
        "day", f"nvl(CAST(CAST({column} AS DATE) AS STRING), 'undated')"
    )


# Tables that receive updates or deletes. Only the affected partitions are rewritten.
PARTITION_SPECS = {
    "products": _partition_by_day("created_at"),
    "product_metrics": _partition_by_day("date_analyzed"),
    "merged_updates": _partition_by_day("date_analyzed"),
    "collection_counts": _partition_by_day("hour_start"),
    "current_scores": PartitionSpec("ids", "CAST(id_range AS STRING)"),
}

# The bigint sort key of each table that serves point lookups for small batches.
SORT_KEYS = {
    "offer_keys": "key",
    "title_words": "key",
    "word_stems": "key",
    "last_sightings": "key",
    "market_positions": "id",
    "deleted_products": "product_id",
    "alerts_products": "product_id",
    "alerts_waiting": "product_id",
    "live_alert_outbox": "product_id",
    "product_alerts_products": "product_id",
    "product_alerts_waiting": "product_id",
    "product_alert_outbox": "product_id",
    "scoring_times": "product_id",
    "unscored_queue": "product_id",
}


def partition_expr(table: str) -> Column:
    """Return the expression that computes a row's partition name in ``table``."""
    return expr(PARTITION_SPECS[table].value)


def collect_partition_names(df: DataFrame, table: str) -> list[str]:
    """Collect the names of the partitions of ``table`` that the rows in ``df`` belong to."""
    return [name for (name,) in df.select(partition_expr(table)).distinct().collect()]


def write_partitioned(df: DataFrame, table: str, path: str) -> None:
    """Write ``df`` to a new directory using the partition spec of ``table``."""
    partition_col = PARTITION_SPECS[table].label
    partitioned_df = df.withColumn(partition_col, partition_expr(table)).hint(
        "rebalance", partition_col
    )
    partitioned_df.write.partitionBy(partition_col).parquet(path)


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    # Salt with a row hash so that a hot key can span multiple files.
    return df.repartitionByRange(key, F.hash(*df.columns))


def write_unpartitioned(df: DataFrame, table: str, path: str) -> None:
    """Write ``df`` to a new directory, globally sorted if ``table`` has a lookup sort key."""
    if sort_key := SORT_KEYS.get(table):
        _repartition_by_key(df, sort_key).sortWithinPartitions(sort_key).write.options(
            **LOOKUP_WRITE_OPTIONS
        ).parquet(path)
    else:
        df.write.parquet(path)


def write_key_ranges(df: DataFrame, table: str, path: str, prefix_bits: int) -> None:
    """Write a lookup table partitioned by the leading bits of its hashed key.

    For example, partition ``5of8`` holds the keys whose first three bits equal 5.
    """
    sort_key = SORT_KEYS[table]
    partition_name = expr(
        f"shiftrightunsigned({sort_key}, {64 - prefix_bits}) || 'of{1 << prefix_bits}'"
    )
    partitioned_df = (
        _repartition_by_key(df, sort_key)
        .withColumn("keys", partition_name)
        .sortWithinPartitions("keys", sort_key)
    )
    partitioned_df.write.options(**LOOKUP_WRITE_OPTIONS).partitionBy("keys").parquet(
        path
    )


def find_key_range_partitions(
    keys: np.ndarray, existing_partitions: Iterable[str | None]
) -> list[str]:
    """Return the partition names for hashed keys, inferring partition counts from existing names."""
    partition_counts = {
        int(name.partition("of")[2]) for name in existing_partitions if name
    }
    return [
        f"{partition_id}of{num_partitions}"
        for num_partitions in partition_counts
        for partition_id in np.unique(
            keys.view(np.uint64) // np.uint64(2**64 // num_partitions)
        )
    ]
