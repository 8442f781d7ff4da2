"""Streaming state compaction evicts only deleted products."""

from datetime import timedelta
from functools import partial

from shelfscout.cli import main
from shelfscout.plans.maintenance import apply_retention
from shelfscout.queries.snapshot import AS_OF
from shelfscout.sources.warehouse import Append
from shelfscout.streaming import alerts
from shelfscout.streaming.feeds import Feed, create_clock_tick, replay
from shelfscout.streaming.memory import compact_state_tables
from tests.support.tables import frame

LONG_AGO = AS_OF - timedelta(days=40)
YESTERDAY = AS_OF - timedelta(days=1)

# Creation time of each product. The retention job deletes product 1.
CREATED_AT_BY_ID = {1: LONG_AGO, 2: YESTERDAY, 3: YESTERDAY, 4: YESTERDAY}


def _make_products(spark, *ids):
    rows = (
        {"id": i, "title": "Mug", "platform": "Etsy", "created_at": CREATED_AT_BY_ID[i]}
        for i in ids
    )
    return frame(spark, "products", *rows)


def _make_analyses(spark, scores):
    rows = (
        {
            "id": 10 * product_id + score,
            "product_id": product_id,
            "opportunity_score": score,
        }
        for product_id, score in scores.items()
    )
    timestamped = (
        {**row, "created_at": CREATED_AT_BY_ID[row["product_id"]]} for row in rows
    )
    return frame(spark, "product_metrics", *timestamped)


def _run_retention(spark, warehouse):
    warehouse.commit(
        Append("products", _make_products(spark, 1, 2, 3)),
        Append("product_metrics", _make_analyses(spark, {1: 3})),
    )
    assert apply_retention(warehouse, AS_OF) == 1


def _make_feeds(spark, base_dir, *tables):
    return [Feed(spark, str(base_dir / table), table) for table in tables]


def _ids(warehouse, table):
    return sorted(row.product_id for row in warehouse.table(table).collect())


def test_compaction_does_not_drop_or_duplicate_alerts(spark, warehouse, tmp_path):
    products, metrics = _make_feeds(spark, tmp_path, "products", "product_metrics")
    start_stream = partial(alerts.stream_product_alerts, warehouse=warehouse)
    early = _make_analyses(spark, {2: 9, 4: 9})
    replay(
        start_stream,
        {products: [None, _make_products(spark, 1, 2, 3, 3)], metrics: [early, None]},
    )
    _run_retention(spark, warehouse)
    assert compact_state_tables(warehouse).collect() == [
        ("product_alerts_products", 4, 2),
        ("product_alerts_waiting", 2, 1),
    ]

    late = _make_analyses(spark, {1: 9, 2: 8, 3: 9})
    replay(start_stream, {products: [_make_products(spark, 1, 2, 4)], metrics: [late]})
    assert _ids(warehouse, "product_alert_outbox") == [2, 3, 4]
    assert _ids(warehouse, "product_alerts_waiting") == [4]


def test_redelivered_deleted_product_is_not_flagged_as_unscored(
    spark, warehouse, tmp_path
):
    feeds = _make_feeds(spark, tmp_path, "products", "product_metrics", "clock_ticks")

    def run_batches(*batches):
        start_stream = partial(alerts.stream_unscored_products, warehouse=warehouse)
        replay(start_stream, {feed: [batch] for feed, batch in zip(feeds, batches)})

    run_batches(
        _make_products(spark, 1, 2, 3), _make_analyses(spark, {1: 3, 2: 3}), None
    )
    _run_retention(spark, warehouse)
    main(["trim", "--warehouse", warehouse.root])
    run_batches(_make_products(spark, 1, 2), None, create_clock_tick(spark, AS_OF))
    assert _ids(warehouse, "scoring_times") == [2]
    assert _ids(warehouse, "unscored_queue") == [3]


def test_compaction_is_noop_without_streaming_state(warehouse):
    assert compact_state_tables(warehouse).isEmpty()
