"""Warehouse setup: loading the four research tables, registering views and allocating ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfscout.operators.catalogue import audit_columns
from shelfscout.plans.reporting import LiveReports
from shelfscout.sources.schemas import RESEARCH_TABLES, get_schema_ddl
from shelfscout.sources.tables import scan_validated_table
from shelfscout.sources.warehouse import Replace, Warehouse

# Columns that can still reference a deleted product. New products must not reuse those ids.
_PRODUCT_REFERENCES = {
    "products": "id",
    "product_metrics": "product_id",
    "model_replies": "product_id",
    "keywords": "array_max(related_products)",
    "deleted_products": "product_id",
    "merged_products": "removed_id",
}


def load_research_tables(warehouse: Warehouse, paths: Mapping[str, str]) -> None:
    """Load the research tables into a warehouse, creating an empty table where no path is given.

    Existing tables are skipped. If any file fails validation against its declared schema,
    nothing is loaded.
    """
    spark = warehouse.spark
    changes = [
        Replace(
            table,
            (
                scan_validated_table(spark, paths[table], table)
                if table in paths
                else spark.createDataFrame([], get_schema_ddl(table))
            ),
        )
        for table in RESEARCH_TABLES
        if not warehouse.has(table)
    ]
    if changes:
        warehouse.commit(*changes)


def register_views(warehouse: Warehouse) -> LiveReports:
    """Register ``winning_products`` and ``platform_summary`` as SQL views and keep them current.

    The views refresh on every commit made by this application. Queries run through the returned
    object's ``sql`` method also see commits from other applications.
    """
    live_reports = LiveReports(warehouse.spark, warehouse.root)
    warehouse.on_commit("views", live_reports.register)
    live_reports.register()
    return live_reports


def audit_research_tables(warehouse: Warehouse) -> DataFrame:
    """Count rows, nulls and over-length strings for every column of the research tables."""
    audits = (audit_columns(table, warehouse.table(table)) for table in RESEARCH_TABLES)
    return reduce(DataFrame.union, audits)


def next_id(warehouse: Warehouse, table: str) -> int:
    """Return the next id after the table's current maximum."""
    return warehouse.next_id({table: "id"})


def get_next_product_id(warehouse: Warehouse) -> int:
    """Return the next id after the highest product id referenced by any warehouse table."""
    return warehouse.next_id(_PRODUCT_REFERENCES)
