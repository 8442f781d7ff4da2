"""Data skipping: read only the rows of a large table that match a batch's keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from shelfscout.session import IN_FILTER_THRESHOLD_KEY

# Maximum number of 8-byte keys to collect and broadcast.
MAX_LISTED_KEYS = 2_000_000

# Maximum number of IN lists per predicate. Every file reader has to evaluate all of them.
MAX_IN_LISTS = 200

# Point lookups are only worthwhile if the table has more than this many bytes per requested key.
BYTES_PER_LOOKUP = 1 << 15


def _build_in_predicate(column: str, keys: Sequence[int], max_list_size: int) -> str:
    """Build SQL that binary-searches sorted keys using IN lists short enough to be pushed down."""
    if len(keys) <= max_list_size:
        return f"{column} IN ({', '.join(f'{key}L' for key in keys)})"
    mid = len(keys) // 2
    lower, upper = (
        _build_in_predicate(column, part, max_list_size)
        for part in (keys[:mid], keys[mid:])
    )
    return (
        f"({column} < {keys[mid]}L AND {lower} OR {column} >= {keys[mid]}L AND {upper})"
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class KeySet:
    """The distinct values of a bigint key in a batch, used to prune table scans."""

    def __init__(self, batch_df: DataFrame, key: Column | str) -> None:
        self._keys = batch_df.select(key).toDF("_wanted").dropna().distinct()
        self._listed = (
            self._keys.limit(MAX_LISTED_KEYS + 1).toArrow().sort_by("_wanted")
        )

    @property
    def listed(self) -> np.ndarray | None:
        """The keys in ascending order, or None if there are too many to collect."""
        return (
            None
            if len(self._listed) > MAX_LISTED_KEYS
            else self._listed["_wanted"].to_numpy()
        )

    def rows_of(self, table: DataFrame, column: str) -> DataFrame:
        """Filter a stored table to the rows whose ``column`` matches one of the keys.

        Small key sets are pushed into the scan, where Parquet statistics skip the non-matching
        files, row groups and pages of a sorted table. Larger sets are broadcast, and only their
        range is pushed down. Sets too large to broadcast fall back to a regular semi join. All
        three strategies return the same rows.
        """
        spark = table.sparkSession
        keys = self._listed["_wanted"]
        join_condition = col(column) == col("_wanted")
        if len(keys) == 0:
            return table.limit(0)
        if len(keys) > MAX_LISTED_KEYS:
            return table.join(self._keys, join_condition, "left_semi")
        max_list_size = max(int(spark.conf.get(IN_FILTER_THRESHOLD_KEY)), 1)
        max_pushdown_keys = min(
            max_list_size * MAX_IN_LISTS,
            _estimate_size_bytes(table) // BYTES_PER_LOOKUP,
        )
        if len(keys) <= max(max_list_size, max_pushdown_keys):
            return table.filter(
                _build_in_predicate(column, keys.to_pylist(), max_list_size)
            )
        in_range_df = table.filter(
            col(column).between(keys[0].as_py(), keys[-1].as_py())
        )
        broadcast_keys = broadcast(spark.createDataFrame(self._listed))
        return in_range_df.join(broadcast_keys, join_condition, "left_semi")
