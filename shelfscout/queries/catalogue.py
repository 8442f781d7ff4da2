"""Queries that maintain the product catalogue and the score history."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators import catalogue, history
from shelfscout.operators.listings import validate_listings
from shelfscout.plans import analysis, ingest, maintenance, setup
from shelfscout.queries.snapshot import AS_OF, Snapshot
from shelfscout.rules import RETENTION_DAYS
from shelfscout.sources.schemas import RESEARCH_TABLES
from shelfscout.sources.tables import create_single_row_df

DEFAULT_RETENTION_RUNS = 3


def load_research_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four research tables, register both views and audit every stored column."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    setup.load_research_tables(
        warehouse, {table: snapshot.path(table) for table in RESEARCH_TABLES}
    )
    setup.register_views(warehouse)
    return setup.audit_research_tables(warehouse)


def store_products(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest all listings and return the products inserted into the catalogue."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    first_new_id = setup.get_next_product_id(warehouse)
    ingest.store_products(warehouse, snapshot["listings"], as_of)
    return warehouse.table("products").filter(col("id") >= first_new_id)


def todays_new_offers(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest earlier listings, then the current day's, and return the products the latter insert.

    The second load looks offers up by key, like any small incremental load into a large catalogue.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    is_today = (col("collected_at").cast("date") >= as_of.date()).eqNullSafe(True)
    ingest.store_products(
        warehouse, snapshot["listings"].filter(~is_today), as_of - timedelta(days=1)
    )
    first_new_id = setup.get_next_product_id(warehouse)
    ingest.store_products(warehouse, snapshot["listings"].filter(is_today), as_of)
    inserted = warehouse.table("products").filter(col("id") >= first_new_id)
    return inserted.select("title", "platform", "category", "price")


def storage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings per session that would be stored, rejected and inserted as new."""
    snapshot = Snapshot(spark, folder)
    return catalogue.summarize_storage(
        validate_listings(snapshot["listings"]), snapshot["products"]
    )


def upsert_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log of completed analyses and return the updated score history."""
    snapshot = Snapshot(spark, folder)
    return analysis.merge_metric_updates(
        snapshot.warehouse("product_metrics"), snapshot["metric_updates"]
    )


def retention_cleanup(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired products that never had a winning score and return each product's outcome."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    maintenance.apply_retention(warehouse, as_of, days)
    deleted = warehouse.table("deleted_products").selectExpr(
        "product_id",
        "true AS deleted",
        "analysis_count AS metrics_deleted",
        "0L AS metrics_kept",
    )
    analysis_counts = (
        warehouse.table("product_metrics")
        .groupBy(col("product_id").alias("id"))
        .count()
    )
    retained = warehouse.table("products").join(analysis_counts, "id", "left")
    return deleted.union(retained.selectExpr("id", "false", "0L", "nvl(count, 0)"))


def nightly_retention(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    nights: int = DEFAULT_RETENTION_RUNS,
) -> DataFrame:
    """Run retention on each of the last ``nights`` days; count deletes and rewritten partitions."""
    count_column_by_table = {
        "products": "product_days",
        "product_metrics": "history_days",
    }
    warehouse = Snapshot(spark, folder).warehouse(*count_column_by_table)
    for table in count_column_by_table:
        warehouse.partition(table)
    runs = []
    for run_at in (
        as_of - timedelta(days=days_ago) for days_ago in reversed(range(nights))
    ):
        folders_before = {
            table: warehouse.folders(table).items() for table in count_column_by_table
        }
        maintenance.apply_retention(warehouse, run_at)
        rewritten_partition_counts = {
            column: lit(
                len(
                    {
                        day
                        for _, day in folders_before[table]
                        ^ warehouse.folders(table).items()
                    }
                )
            )
            for table, column in count_column_by_table.items()
        }
        runs.append(
            create_single_row_df(
                spark,
                run_at=timestamp_ntz_literal(run_at),
                **rewritten_partition_counts,
            )
        )
    deleted_by_run = warehouse.table("deleted_products").groupBy(
        col("deleted_at").alias("run_at")
    )
    deletion_counts = deleted_by_run.agg(
        count("*").alias("products_deleted"),
        F.sum("analysis_count").alias("metrics_deleted"),
    )
    return (
        reduce(DataFrame.union, runs).join(deletion_counts, "run_at", "left").fillna(0)
    )


def repair_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate products and analyses, and return the outcome for each analysis."""
    warehouse = Snapshot(spark, folder).warehouse("products", "product_metrics")
    return maintenance.repair_duplicates(warehouse)


def orphan_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return analyses whose product is missing from the catalogue."""
    snapshot = Snapshot(spark, folder)
    return catalogue.find_orphan_metrics(
        snapshot["product_metrics"], snapshot["products"]
    )


def products_due(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return products that were never analysed or have a stale analysis."""
    snapshot = Snapshot(spark, folder)
    due_products = history.find_due_products(
        snapshot["products"], snapshot["product_metrics"], as_of
    )
    return due_products.selectExpr(
        "id AS product_id", "reason", "last_analyzed_at", "due_by_latest"
    )


def next_analysis_batch(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 100 newest products that are due for analysis."""
    snapshot = Snapshot(spark, folder)
    due_products = history.find_due_products(
        snapshot["products"], snapshot["product_metrics"], as_of
    )
    batch = history.select_next_analysis_batch(due_products)
    return batch.selectExpr(
        "place", "id AS product_id", "title", "platform", "created_at"
    )
