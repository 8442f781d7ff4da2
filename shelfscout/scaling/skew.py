"""Join, ranking and partitioning helpers that keep tasks balanced on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr

from shelfscout.scaling.scratch import checkpoint_df


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The join is null-safe. AQE splits a skewed join partition only if both sides come directly from
    a shuffle, and a table just aggregated by the same keys would skip its shuffle. Null-safe join
    keys are partitioned differently from plain ones, which forces a shuffle on both sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(max_rows: int, table: DataFrame) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if it has at most ``max_rows`` rows.

    Without the hint, Spark learns the size only after it has shuffled the other side of the join.
    """
    table = checkpoint_df(table)
    return broadcast(table) if table.count() <= max_rows else table


def keep_where(rows: DataFrame, condition: str) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    A regular filter is pushed down, which evaluates an expensive column twice. It also turns a
    left join into an inner join, whose left side Spark may then broadcast. That is risky for
    exploded rows, because Spark's size estimates ignore the rows added by ``explode``.
    """
    filter_barrier = explode(expr(f"IF({condition}, array(true), NULL)"))
    return rows.withColumn("_passes", filter_barrier).drop("_passes")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies limits below 1000 on the map side, so a skewed group shuffles only ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1).drop("place")


def without_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, assuming that rows with the same key are identical."""
    return first_per_group(rows, key, key)


def estimate_num_tasks(rows: DataFrame, rows_per_task: int) -> int | None:
    """Estimate the number of tasks needed to process at most about ``rows_per_task`` rows each.

    Return None if one task per core is enough. AQE sizes tasks by compressed bytes and never
    exceeds the session's partition count. This triggers a count, so pass a scan or a checkpoint.
    """
    num_tasks = rows.count() // rows_per_task + 1
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure that a scan has at least one partition per core before expensive per-row work.

    A large table already has enough input splits and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
