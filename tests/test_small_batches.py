"""Small batches on a large catalogue process only relevant data and match a full run's results."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, sort_array

from shelfscout.inference.batch import no_replies
from shelfscout.operators.competition import count_competitors
from shelfscout.plans import analysis, indexing, ingest, maintenance
from shelfscout.plans.setup import load_research_tables
from shelfscout.queries.snapshot import AS_OF
from shelfscout.scaling import skipping
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, ConcurrentCommitError, Warehouse
from shelfscout.streaming.catalogue import stream_research
from shelfscout.streaming.feeds import Feed, replay
from tests.support.tables import frame, rows_of
from tests.support.work import measured

MUG = {
    "title": "Steel Mug",
    "platform": "Etsy",
    "category": "Home",
    "created_at": AS_OF,
}


def _make_populated_warehouse(spark, root, num_unrelated):
    """Build a warehouse with two mugs and older, unrelated products sharing one word with them."""
    products = spark.range(10, 10 + num_unrelated).selectExpr(
        "id",
        "'steel ' || translate(left(md5(string(id)), 7), '0123456789', 'hijknopqrs') AS title",
        "'eBay' AS platform",
        "'Home' AS category",
        "TIMESTAMP_NTZ '2024-01-20 00:00:00' AS created_at",
    )
    analyses = products.selectExpr(
        "*", "id AS product_id", "date(created_at) AS date_analyzed"
    )
    mugs = frame(
        spark,
        "products",
        {**MUG, "id": 1},
        {**MUG, "id": 2, "title": "Steely smug cat", "platform": "Amazon"},
    )
    warehouse = Warehouse(spark, str(root))
    warehouse.commit(
        Append("products", conform_to_schema(products, "products").union(mugs)),
        Append("product_metrics", conform_to_schema(analyses, "product_metrics")),
    )
    return warehouse


def _make_store_page(page_id, *titles):
    """Build a synthetic Shopify store feed page."""
    body = json.dumps({"products": [{"title": title} for title in titles]})
    page = {
        "page_id": page_id,
        "platform": "Shopify",
        "page_rank": 1,
        "status_code": 200,
    }
    return {**page, "body": body}


def _make_search_page(page_id, title):
    """Build a synthetic eBay search results page with one listing."""
    body = (
        f'<div class="s-item__wrapper"><h3 class="s-item__title">{title}</h3>'
        '<span class="s-item__price">$5</span></div>'
    )
    return {
        "page_id": page_id,
        "platform": "eBay",
        "page_rank": 1,
        "status_code": 200,
        "body": body,
    }


def test_micro_batch_reads_stay_bounded_as_catalogue_grows_10x(spark, tmp_path):
    run_metrics = []
    for num_unrelated in (10_000, 100_000):
        root = _make_populated_warehouse(
            spark, tmp_path / str(num_unrelated), num_unrelated
        ).root
        feed = Feed(spark, f"{root}-pages", "raw_pages")

        def run_batch(*pages):
            batches = {feed: [frame(spark, "raw_pages", *pages)]}
            replay(
                lambda stream: stream_research(stream, Warehouse(spark, root)), batches
            )

        run_batch(_make_store_page(1, "Jug"))
        with measured(spark, tmp_path) as metrics:
            run_batch(
                _make_store_page(2, "Jug", "Vase"), _make_search_page(3, "Steel Mug")
            )
        run_metrics.append(metrics)
        discoveries = (
            Warehouse(spark, root).table("page_discoveries").orderBy("page_id")
        )
        cards = discoveries.select("card_position", "competitor_count")
        assert cards.collect() == [(1, 0), (2, 0), (1, 2)]
    small_run, large_run = run_metrics
    assert large_run["rows_read"] < 1.25 * small_run["rows_read"]
    assert large_run["bytes_read"] < 2 * small_run["bytes_read"]


def test_small_ingest_does_not_scan_all_catalogue_keys(spark, tmp_path):
    def store_listings(*titles):
        listings = (
            {**MUG, "listing_id": n, "title": title} for n, title in enumerate(titles)
        )
        warehouse = Warehouse(spark, root)
        return ingest.store_products(
            warehouse, frame(spark, "listings", *listings), AS_OF
        )

    root = _make_populated_warehouse(spark, tmp_path / "warehouse", 100_000).root
    assert store_listings("Jug", "Steel Mug").products_inserted == 1
    with measured(spark, tmp_path) as metrics:
        assert store_listings("Jug", "Steel Mug", "steel mug").products_inserted == 1
    assert metrics["rows_read"] < 20_000


def test_analysis_with_limit_does_not_shuffle_unrelated_products(spark, tmp_path):
    rows_shuffled = []
    for num_unrelated in (5_000, 50_000):
        warehouse = _make_populated_warehouse(
            spark, tmp_path / str(num_unrelated), num_unrelated
        )
        with measured(spark, tmp_path) as metrics:
            counts = analysis.analyze_due_products(
                warehouse, AS_OF, no_replies, limit=200
            )
        assert counts["total_analyzed"] == 200
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 1.1 * rows_shuffled[0]


def _get_match_counts(probes, catalogue):
    counts = count_competitors(probes, catalogue)
    return rows_of(counts.selectExpr("id AS product_id", "match_count"))


def test_stale_index_is_never_read(spark, warehouse):
    load_research_tables(warehouse, {})
    indexing.ensure_indexes(warehouse, "offer_keys")
    stale_warehouse = Warehouse(spark, warehouse.root)
    mug = frame(spark, "products", {**MUG, "id": 1})
    warehouse.commit(Append("products", mug))
    assert not indexing.is_index_current(warehouse, "offer_keys")
    assert indexing.lookup_known_offers(warehouse, mug).count() == 1
    with pytest.raises(ConcurrentCommitError):
        indexing.build_indexes(stale_warehouse, "offer_keys")
    indexing.ensure_indexes(warehouse, "offer_keys")
    assert warehouse.table("offer_keys").count() == 1


@pytest.mark.parametrize(
    "limits", [{"BYTES_PER_LOOKUP": 1}, {}, {"MAX_LISTED_KEYS": 10}]
)
def test_all_key_lookup_strategies_return_same_rows(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(skipping, name, value)
    edge_cases = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (None,)], "id BIGINT"
    )
    table = spark.range(-900, 900).union(edge_cases)
    keys = KeySet(spark.range(-3000, 3000, 3).union(edge_cases).union(edge_cases), "id")
    matched_ids = sorted(row.id for row in keys.rows_of(table, "id").collect())
    assert matched_ids == [-(2**63), *range(-900, 900, 3), 2**63 - 1]


def test_retention_rewrites_only_affected_date_partitions(spark, warehouse):
    days = [AS_OF - timedelta(days=age) for age in (50, 45, 40, 35, 5)]
    products = [{**MUG, "id": key, "created_at": day} for key, day in enumerate(days)]
    analyses = [
        {
            "id": key,
            "product_id": key % 5,
            "date_analyzed": day.date(),
            "opportunity_score": score,
        }
        for key, (day, score) in enumerate(zip(days + days[::-1], [8, 3, 8, 8, 8] * 2))
    ]
    warehouse.commit(
        Append("products", frame(spark, "products", *products)),
        Append("product_metrics", frame(spark, "product_metrics", *analyses)),
    )

    def list_partitions():
        return {*warehouse.folders("products"), *warehouse.folders("product_metrics")}

    before = list_partitions()
    assert maintenance.apply_retention(warehouse, AS_OF) == 1
    assert {
        (Path(p).parents[1].name, Path(p).name) for p in list_partitions() ^ before
    } == {
        ("products", f"day={days[1].date()}"),
        ("product_metrics", f"day={days[1].date()}"),
        ("product_metrics", f"day={days[3].date()}"),
    }
    remaining_ids = (
        warehouse.table("product_metrics")
        .agg(sort_array(collect_list("id")))
        .first()[0]
    )
    assert (warehouse.table("products").count(), remaining_ids) == (
        4,
        [0, 2, 3, 4, 5, 7, 8, 9],
    )
