"""Test the CLI end to end, starting from an empty warehouse."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from shelfscout.cli import build_parser, main
from shelfscout.queries.index import all_queries
from tests.support.tables import frame, rows_of


def test_converts_timezone_aware_timestamps_to_utc():
    args = build_parser().parse_args(
        "monitor --warehouse w --as-of 2024-01-31T13:00+01:00".split()
    )
    assert args.as_of == datetime(2024, 1, 31, 12)


def test_documentation_lists_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE))
        == all_queries().keys()
    )


def test_import_and_later_rescore_propagate_to_streams_in_follow_mode(
    spark, warehouse, tmp_path
):
    def run_cli(*args):
        main([*args, "--warehouse", warehouse.root])
        warehouse.refresh()

    def write_input(table, row):
        frame(spark, table, row).write.parquet(str(tmp_path / table))
        return "--input", str(tmp_path / table)

    # Synthetic export record.
    export_row = {
        "export_id": 1,
        "record_text": '{"title": "Mug", "platform": "Amazon"}',
    }
    now = datetime(2024, 1, 31, 12, 30)
    update = {
        "update_id": 7,
        "product_id": 1,
        "date_analyzed": now.date(),
        "saved_at": now,
    }
    run_cli("setup")
    run_cli("index")
    run_cli(
        "import-and-rescore",
        *write_input("listing_exports", export_row),
        "--as-of",
        "2024-01-31T12:00"
    )
    run_cli(
        "merge-updates",
        *write_input("metric_updates", {**update, "opportunity_score": 9})
    )
    run_cli("stream", "product-alerts", str(tmp_path), "--follow")
    run_cli("stream", "unscored", str(tmp_path), "--follow", "--lateness", "5")
    (alert,) = rows_of(warehouse.table("product_alert_outbox"))
    assert (alert["title"], alert["source"], alert["source_id"]) == ("Mug", "update", 7)
    assert warehouse.table("unscored_queue").isEmpty()
