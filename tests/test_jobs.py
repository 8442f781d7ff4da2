"""Warehouse output and idempotency of the batch jobs."""

import json
from datetime import timedelta

import pytest
from shelfscout.operators.catalogue import find_orphan_metrics
from shelfscout.operators.history import find_due_products
from shelfscout.plans import maintenance, setup
from shelfscout.queries.snapshot import AS_OF
from shelfscout.sources.schemas import RESEARCH_TABLES
from shelfscout.sources.tables import SchemaMismatchError
from shelfscout.sources.warehouse import Replace
from tests.support.compare import assert_same_rows
from tests.support.tables import frame, rows_of


def _run_and_assert_idempotent(job, warehouse, *tables):
    """Run a job twice, assert the rerun leaves the tables unchanged, and return their rows."""
    job()
    first_run = [rows_of(warehouse.table(table)) for table in tables]
    job()
    for table, rows in zip(tables, first_run, strict=True):
        assert_same_rows(rows_of(warehouse.table(table)), rows)
    return first_run


def _has_unique_key(rows, *key_columns):
    return len({tuple(row[name] for name in key_columns) for row in rows}) == len(rows)


def test_setup_reports_missing_columns_and_type_mismatches(spark, warehouse, tmp_path):
    path = str(tmp_path / "products")
    spark.sql("SELECT '1' AS id, 'eBay' AS platform").write.parquet(path)
    with pytest.raises(
        SchemaMismatchError, match="id is string, expected bigint; title is missing"
    ):
        setup.load_research_tables(warehouse, {"products": path})
    assert not any(map(warehouse.has, RESEARCH_TABLES))


def test_deleted_product_ids_are_not_reused(spark, warehouse):
    old = {
        "id": 7,
        "title": "Mug",
        "platform": "Etsy",
        "created_at": AS_OF - timedelta(days=31),
    }
    warehouse.commit(Replace("products", frame(spark, "products", old)))
    setup.load_research_tables(warehouse, {})
    assert maintenance.apply_retention(warehouse, AS_OF, days=31) == 0
    assert maintenance.apply_retention(warehouse, AS_OF) == 1
    assert setup.get_next_product_id(warehouse) == 8
