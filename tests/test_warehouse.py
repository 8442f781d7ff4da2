"""Tests for atomic warehouse commits and snapshot isolation for readers."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from shelfscout.plans.analysis import merge_metric_updates
from shelfscout.plans.maintenance import compact
from shelfscout.plans.setup import load_research_tables
from shelfscout.queries.snapshot import AS_OF
from shelfscout.scaling import scratch
from shelfscout.sources import warehouse as storage
from shelfscout.sources.tables import SchemaMismatchError, build_range_predicates
from shelfscout.sources.warehouse import (
    Append,
    ConcurrentCommitError,
    Replace,
    Warehouse,
)
from tests.support.tables import frame


@pytest.fixture
def numbers(spark):
    def make_df(*values):
        return spark.createDataFrame(pa.table({"n": pa.array(values, pa.int32())}))

    return make_df


def _read_stored_values(warehouse, table):
    df = Warehouse(warehouse.spark, warehouse.root).table(table)
    return [row.n for row in df.orderBy("n").collect()]


def test_append_and_replace(warehouse, numbers):
    warehouse.commit(Append("a", numbers(None, 1, 2, 5)), Append("b", numbers(1)))
    warehouse.commit(Replace("a", numbers(None, 1, 3, 5)), Replace("b", numbers()))
    warehouse.commit(warehouse.append_once("a", numbers(2, 5), ["n"]))
    assert _read_stored_values(warehouse, "a") == [None, 1, 2, 3, 5]
    assert _read_stored_values(warehouse, "b") == []


def test_failed_commit_changes_nothing(warehouse, numbers):
    warehouse.commit(Append("a", numbers(1)), Append("b", numbers(1)))
    failing_df = numbers(2).selectExpr("CAST(raise_error('disk full') AS INT) AS n")
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.commit(
            Replace("a", numbers(2)), Replace("b", failing_df), progress={"job": 1}
        )
    assert (
        _read_stored_values(warehouse, "a")
        == _read_stored_values(warehouse, "b")
        == [1]
    )
    assert warehouse.progress("job") is None


def test_reader_keeps_snapshot_until_refresh(spark, warehouse, numbers):
    warehouse.commit(Append("a", numbers(1)))
    reader = Warehouse(spark, warehouse.root)
    for batch_id in range(11):
        warehouse.commit(progress={"job": batch_id})
    warehouse.commit(Replace("a", numbers(2)))
    assert reader.table("a").first().n == 1
    reader.refresh()
    assert (reader.table("a").first().n, reader.progress("job"), reader.version) == (
        2,
        10,
        13,
    )


def test_concurrent_commits_conflict_only_on_same_table(spark, warehouse, numbers):
    other_writer = Warehouse(spark, warehouse.root)
    warehouse.commit(Append("a", numbers(1)))
    other_writer.commit(Append("b", numbers(2)))
    with pytest.raises(ConcurrentCommitError):
        other_writer.commit(Append("a", numbers(3)))
    assert (
        _read_stored_values(warehouse, "a"),
        _read_stored_values(warehouse, "b"),
    ) == ([1], [2])


def test_schema_mismatch_and_missing_table_raise_errors(warehouse, numbers):
    warehouse.commit(Append("a", numbers(1)))
    with pytest.raises(SchemaMismatchError):
        warehouse.commit(Append("a", numbers(1).selectExpr("string(n) AS n")))
    with pytest.raises(LookupError):
        warehouse.table("b")


def _files(warehouse):
    return set(warehouse.table("product_metrics").inputFiles())


@pytest.mark.parametrize("attached", [False, True])
def test_merge_rewrites_only_affected_day_partitions(
    spark, warehouse, tmp_path, attached
):
    days = [None, *(date(2024, 1, day) for day in range(1, 6))]
    history = [
        {"id": i, "product_id": i, "date_analyzed": days[i % 6]} for i in range(60)
    ]
    paths = {"product_metrics": str(tmp_path / "history")}
    frame(spark, "product_metrics", *history).write.parquet(paths["product_metrics"])

    def merge_updates(*ids):
        updates = (
            {**history[i], "update_id": i, "saved_at": AS_OF, "trend_score": 9}
            for i in ids
        )
        merge_metric_updates(warehouse, frame(spark, "metric_updates", *updates))

    if attached:
        warehouse.attach(paths)
        merge_updates()
    else:
        load_research_tables(warehouse, paths)
    files_before = _files(warehouse)
    merge_updates(1, 5)
    rewritten_partitions = {
        Path(file).parent.name for file in _files(warehouse) ^ files_before
    }
    assert rewritten_partitions == {"day=2024-01-01", "day=2024-01-05"}
    parquet_df = spark.read.parquet(*_files(warehouse))
    assert (parquet_df.count(), parquet_df.filter("trend_score = 9").count()) == (60, 2)


def test_compaction_leaves_one_folder(warehouse, numbers):
    for value in range(3):
        warehouse.commit(Append("a", numbers(value)))
    compact(warehouse, "a")
    assert _read_stored_values(warehouse, "a") == [0, 1, 2]
    assert len({Path(file).parent for file in warehouse.table("a").inputFiles()}) == 1


def test_small_appends_are_auto_compacted(spark, warehouse, numbers, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 4)
    warehouse.commit(Append("a", spark.range(10, 20_000).selectExpr("int(id) AS n")))
    (large_folder,) = warehouse.folders("a")
    for value in range(10):
        warehouse.commit(Append("a", numbers(value)))
        assert (
            large_folder in warehouse.folders("a") and len(warehouse.folders("a")) <= 4
        )
    assert _read_stored_values(warehouse, "a") == list(range(20_000))


def test_change_feed_contains_exactly_the_committed_rows(spark, warehouse, monkeypatch):
    def append_product(writer, product_id):
        writer.commit(Append("products", frame(spark, "products", {"id": product_id})))

    def read_change_feed():
        feed_uri = warehouse.feed_folder("products").uri
        return (
            spark.read.schema("id BIGINT")
            .parquet(feed_uri, recursiveFileLookup=True)
            .collect()
        )

    stale_writer, crashing_writer = (Warehouse(spark, warehouse.root) for _ in range(2))
    monkeypatch.setattr(crashing_writer, "release_news", lambda: None)
    append_product(crashing_writer, 1)
    with pytest.raises(ConcurrentCommitError):
        append_product(stale_writer, 2)
    assert read_change_feed() == []
    append_product(Warehouse(spark, warehouse.root), 3)
    assert sorted(read_change_feed()) == [(1,), (3,)]


def test_next_id_scans_only_folders_added_since_last_call(warehouse, numbers, tmp_path):
    assert warehouse.next_id({"a": "n"}) == 1
    warehouse.commit(Append("a", numbers(7)))
    assert warehouse.next_id({"a": "n"}) == 8
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("ruined on purpose")
    warehouse.commit(Append("a", numbers(9)))
    assert warehouse.next_id({"a": "n"}) == 10


@pytest.mark.parametrize(
    "value",
    [
        "9007199254740992 + id",
        "TIMESTAMP_NTZ '2023-03-12 02:30:00' + id * INTERVAL 1 MICROSECOND",
    ],
)
def test_range_predicate_selects_exact_min_max_range(spark, value):
    df = spark.range(9).selectExpr("id", f"{value} AS value")
    (predicate,) = build_range_predicates(df.filter("id IN (3, 5)"), "value")
    assert [row.id for row in df.filter(predicate).collect()] == [3, 4, 5]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_scratch_root(spark)
