"""Compaction that keeps streaming state proportional to the catalogue rather than its history.

Streams record the products and scores they have seen in state tables to handle arbitrarily late
data. Once the clean-up job deletes a product, they ignore any further rows for it. Its state rows
can then no longer affect results and are safe to remove at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.warehouse import Replace, Warehouse

# Maps each streaming state table to its product id column.
STATE_TABLE_KEYS = {
    "alerts_products": "product_id",
    "alerts_waiting": "product_id",
    "product_alerts_products": "product_id",
    "product_alerts_waiting": "product_id",
    "scoring_times": "product_id",
    "market_positions": "id",
}

# Maps each table of pending scores to the table that records their products on arrival.
_PENDING_TO_PRODUCT_TABLE = {
    "alerts_waiting": "alerts_products",
    "product_alerts_waiting": "product_alerts_products",
}

_REPORT_SCHEMA = "table_name STRING, rows_before BIGINT, rows_after BIGINT"


def _anti_join_products(
    rows: DataFrame, key_column: str, products: DataFrame
) -> DataFrame:
    return lookup(
        rows, products.select(col("product_id").alias(key_column)), [key_column], "anti"
    )


def exclude_deleted_products(
    warehouse: Warehouse, batch: DataFrame, key_column: str = "product_id"
) -> DataFrame:
    """Filter out rows for deleted products. ``batch`` must be stored or checkpointed."""
    if not warehouse.has("deleted_products"):
        return batch
    deleted = KeySet(batch, key_column).rows_of(
        warehouse.table("deleted_products"), "product_id"
    )
    return (
        batch
        if deleted.isEmpty()
        else checkpoint_df(_anti_join_products(batch, key_column, deleted))
    )


def _get_retained_rows(warehouse: Warehouse, table: str) -> DataFrame:
    rows = warehouse.table(table).distinct()
    key_column = STATE_TABLE_KEYS[table]
    if warehouse.has("deleted_products"):
        rows = _anti_join_products(
            rows, key_column, warehouse.table("deleted_products")
        )
    if table in _PENDING_TO_PRODUCT_TABLE:
        known_products = (
            warehouse.table(_PENDING_TO_PRODUCT_TABLE[table])
            .select("product_id")
            .distinct()
        )
        rows = _anti_join_products(rows, key_column, known_products)
    return rows


def compact_state_tables(warehouse: Warehouse) -> DataFrame:
    """Compact the state tables and return each table's row counts before and after.

    Removes duplicates, rows for deleted products, and pending scores whose product has arrived.
    Outboxes are not modified. If a micro-batch runs concurrently with this job, whichever commits
    second fails and can be retried, so run it while the streams are idle.
    """
    snapshots = {
        table: warehouse.table(table)
        for table in STATE_TABLE_KEYS
        if warehouse.has(table)
    }
    warehouse.commit(
        *(Replace(table, _get_retained_rows(warehouse, table)) for table in snapshots)
    )
    row_counts = [
        (table, snapshots[table].count(), warehouse.table(table).count())
        for table in snapshots
    ]
    return warehouse.spark.createDataFrame(row_counts, _REPORT_SCHEMA)
