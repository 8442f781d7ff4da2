"""Warehouse maintenance jobs: retention, deduplication and compaction."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators import catalogue, offers
from shelfscout.plans.indexing import INDEXES, build_indexes, build_index_changes
from shelfscout.rules import RETENTION_DAYS
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.scaling.skipping import KeySet
from shelfscout.session import run_concurrently
from shelfscout.sources.layouts import collect_partition_names
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Replace, Warehouse

logger = logging.getLogger(__name__)

# Tables that product deletes cascade to, mapped to their product id column.
_CASCADE_DELETE_KEYS = {
    "products": "id",
    "product_metrics": "product_id",
    "current_scores": "product_id",
}


def _build_delete_change(
    warehouse: Warehouse, table: str, column: str, expired: DataFrame, ids: KeySet
) -> Replace:
    """Build the change that deletes expired products by rewriting a table's affected partitions."""
    partitions = collect_partition_names(
        ids.rows_of(warehouse.table(table), column), table
    )
    expired_keys = expired.select(col("product_id").alias(column))
    return Replace(
        table,
        lookup(warehouse.table(table, partitions), expired_keys, [column], "anti"),
        partitions,
    )


def apply_retention(
    warehouse: Warehouse, as_of: datetime, days: int = RETENTION_DAYS
) -> int:
    """Delete old products that never had a winning score and return the number deleted.

    Deletes cascade to their analyses and ``current_scores``, are committed atomically and are
    logged in ``deleted_products``. Only partitions containing those products are rewritten.
    """
    products = warehouse.table("products")
    metrics = warehouse.table("product_metrics")
    expired = checkpoint_df(
        catalogue.find_expired_products(products, metrics, as_of, days)
    )
    deleted_count = expired.count()
    changes = [
        Append(
            "deleted_products",
            expired.withColumn("deleted_at", timestamp_ntz_literal(as_of)),
        )
    ]
    if deleted_count:
        ids = KeySet(expired, "product_id")
        changes += build_index_changes(warehouse, ids.rows_of(products, "id"), sign=-1)
        delete_tasks = (
            partial(_build_delete_change, warehouse, table, column, expired, ids)
            for table, column in _CASCADE_DELETE_KEYS.items()
            if warehouse.has(table)
        )
        changes += run_concurrently(warehouse.spark, *delete_tasks)
    warehouse.commit(*changes)
    logger.info("Deleted %d products older than %d days", deleted_count, days)
    return deleted_count


def repair_duplicates(warehouse: Warehouse) -> DataFrame:
    """Merge duplicate products and keep one analysis per product and day.

    Both tables are updated atomically, and ``merged_products`` maps removed ids to surviving ids.
    Returns each analysis's old and new product id and whether it was kept.
    """
    products = warehouse.table("products")
    metrics = warehouse.table("product_metrics")
    duplicates = checkpoint_df(catalogue.find_duplicate_products(products))
    repaired = checkpoint_df(catalogue.repair_history(metrics, duplicates))
    removed_ids = duplicates.selectExpr("removed_id AS id")
    warehouse.commit(
        Replace("products", products.join(removed_ids, "id", "left_anti")),
        Replace(
            "product_metrics",
            conform_to_schema(repaired.filter("kept"), "product_metrics"),
        ),
        Append("merged_products", duplicates),
        *build_index_changes(
            warehouse, products.join(removed_ids, "id", "left_semi"), sign=-1
        ),
    )
    return repaired.selectExpr(
        "id AS metric_id", "old_product_id", "product_id", "kept"
    )


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table built from many small commits into one directory of well-sized files.

    Also drops superseded rows from the inverted indexes and ``last_sightings``.
    """
    if table in INDEXES:
        build_indexes(warehouse, table)
        return
    df = warehouse.table(table)
    if table == "last_sightings":
        df = offers.get_latest_per_series(df)
    index_changes = (
        build_index_changes(warehouse, df.limit(0)) if table == "products" else []
    )
    warehouse.commit(Replace(table, df.hint("rebalance")), *index_changes)
