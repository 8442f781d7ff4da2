"""Tests for streaming jobs with late data, cross-batch duplicates and failure recovery."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from shelfscout.inference.batch import live_response_source
from shelfscout.inference.models import Model
from shelfscout.operators.matching import without_unrelated_titles
from shelfscout.operators.scoring import compute_trend_scores
from shelfscout.plans.analysis import merge_metric_updates
from shelfscout.plans.maintenance import compact
from shelfscout.plans.setup import load_research_tables
from shelfscout.queries.snapshot import AS_OF
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Warehouse
from shelfscout.streaming import alerts, catalogue, scores, sightings
from shelfscout.streaming.feeds import Feed, get_change_feed, replay
from tests.support.tables import frame
from tests.support.work import measured

MUG = {"title": "Mug", "platform": "Etsy", "currency": "USD"}


def _time_at_offset(minutes, microseconds=0):
    return AS_OF + timedelta(minutes=minutes, microseconds=microseconds)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to a job's input feeds, keyed by table name, and process all available data."""
    load_research_tables(warehouse, {})

    def run(job, **rows_by_table):
        batches_by_feed = {
            Feed(spark, str(tmp_path / table), table): [
                frame(spark, table, *rows_by_table[table])
            ]
            for table in rows_by_table
        }
        replay(lambda *streams: job(*streams, warehouse), batches_by_feed)

    return run


def _read_stored_rows(warehouse, table, *columns):
    return sorted(map(tuple, warehouse.table(table).select(*columns).collect()))


def test_counts_include_late_rows_and_deduplicate_across_batches(deliver, warehouse):
    first = {**MUG, "listing_id": 5, "collected_at": _time_at_offset(1)}
    invalid = {
        **MUG,
        "listing_id": 6,
        "collected_at": _time_at_offset(59),
        "title": None,
    }
    late = {**MUG, "listing_id": 1, "collected_at": _time_at_offset(-60 * 24 * 90)}
    for batch in ([first], [first, invalid], [invalid, late, late]):
        deliver(sightings.stream_collection_counts, listings=batch)
    assert _read_stored_rows(warehouse, "collection_counts", "*") == [
        (late["collected_at"], "Etsy", 1, 0, 100.0),
        (AS_OF, "Etsy", 2, 1, 50.0),
    ]


def test_concurrent_streams_share_feed_and_warehouse(spark, warehouse, tmp_path):
    feed = Feed(spark, str(tmp_path / "listings"), "listings", max_files=1)
    queries = [
        job(feed.stream(), Warehouse(spark, warehouse.root), interval="1 second")
        for job in (sightings.stream_collection_counts, sightings.stream_price_drops)
    ]
    try:
        for index, price in enumerate([10, 5]):
            listing = {
                **MUG,
                "listing_id": index,
                "collected_at": _time_at_offset(index),
                "price": price,
            }
            feed.deliver(frame(spark, "listings", listing))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    warehouse.refresh()
    assert _read_stored_rows(warehouse, "collection_counts", "listing_count") == [(2,)]
    assert _read_stored_rows(warehouse, "price_drop_outbox", "listing_id") == [(1,)]


def test_products_and_quarantined_listings_are_deduplicated(deliver, warehouse):
    invalid = {**MUG, "listing_id": 2, "platform": None}
    deliver(
        catalogue.stream_store_products,
        listings=[{**MUG, "listing_id": 1, "price": 5}, invalid],
    )
    second_batch = [
        invalid,
        {**MUG, "listing_id": 3, "price": 6},
        {**MUG, "listing_id": 4, "title": "mug"},
    ]
    deliver(catalogue.stream_store_products, listings=second_batch)
    assert _read_stored_rows(warehouse, "products", "id", "title", "price") == [
        (1, "Mug", 5),
        (2, "mug", None),
    ]
    assert _read_stored_rows(warehouse, "rejected_listings", "reject_reason") == [
        ("null_platform",)
    ]


def test_page_redelivery_is_idempotent(deliver, warehouse):
    # Synthetic store feed.
    body = '{"products": [{"title": "Mug"}, {"title": null}]}'
    page = {
        "page_id": 1,
        "platform": "Shopify",
        "page_rank": 1,
        "status_code": 200,
        "body": body,
    }
    for _ in range(2):
        deliver(catalogue.stream_research, raw_pages=[page])
        assert _read_stored_rows(warehouse, "products", "id", "title") == [(1, "Mug")]
        assert _read_stored_rows(
            warehouse, "product_metrics", "product_id", "trend_score"
        ) == [(1, 5)]
        assert _read_stored_rows(
            warehouse, "rejected_page_listings", "reject_reason"
        ) == [("null_title",)]


def test_price_drops_span_batches_and_ignore_duplicates(deliver, warehouse):
    listings = [
        {
            **MUG,
            "listing_id": index,
            "collected_at": _time_at_offset(index),
            "price": Decimal(price),
        }
        for index, price in enumerate(["100", "90", "81.0001", "50"])
    ]
    for batch in (listings[:1], listings[:3], listings):
        deliver(sightings.stream_price_drops, listings=batch)
    price_drops = _read_stored_rows(
        warehouse, "price_drop_outbox", "listing_id", "previous_price"
    )
    assert price_drops == [(1, 100), (3, Decimal("81.0001"))]
    assert _read_stored_rows(warehouse, "last_sightings", "listing_id") == [
        (0,),
        (2,),
        (3,),
    ]
    compact(warehouse, "last_sightings")
    assert _read_stored_rows(warehouse, "last_sightings", "listing_id") == [(3,)]
    assert _read_stored_rows(warehouse, "stale_sightings", "listing_id") == [(0,), (1,)]


def _make_update(update_id, saved_minute, score):
    key = {"product_id": 1, "date_analyzed": AS_OF.date()}
    return {
        **key,
        "update_id": update_id,
        "saved_at": _time_at_offset(saved_minute),
        "opportunity_score": score,
    }


@pytest.mark.parametrize("commits_first", [False, True])
def test_upserts_recover_from_crash_before_or_after_commit(
    deliver, warehouse, monkeypatch, commits_first
):
    original_commit = warehouse.commit

    def failing_commit(*changes, progress):
        if commits_first:
            original_commit(*changes, progress=progress)
        raise OSError("connection lost")

    deliver(scores.stream_upsert_metrics, metric_updates=[_make_update(1, 20, 5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "commit", failing_commit)
        deliver(
            scores.stream_upsert_metrics, metric_updates=[_make_update(2, 30, None)]
        )
    deliver(
        scores.stream_upsert_metrics,
        metric_updates=[_make_update(3, 10, 9), _make_update(1, 20, 5)],
    )
    history = _read_stored_rows(
        warehouse, "product_metrics", "id", "opportunity_score", "created_at"
    )
    assert history == [(1, None, _time_at_offset(10))]


def test_upsert_stream_is_stateless_and_merges_late_updates(spark, warehouse, tmp_path):
    def make_update_for_day(day, update_id, minute, score):
        update = _make_update(update_id, 1440 * day + minute, score)
        return {**update, "date_analyzed": update["saved_at"].date()}

    load_research_tables(warehouse, {})
    feed = Feed(spark, str(tmp_path / "updates"), "metric_updates")
    daily_updates = [make_update_for_day(day, day, 20, 5) for day in range(30)]
    for batch in (
        daily_updates,
        [
            make_update_for_day(0, 40, 10, 1),
            make_update_for_day(1, 41, 30, 9),
            daily_updates[2],
        ],
    ):
        folders_before = warehouse.folders("merged_updates").items()
        feed.deliver(frame(spark, "metric_updates", *batch))
        (
            query := scores.stream_upsert_metrics(feed.stream(), warehouse)
        ).awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert len(warehouse.folders("merged_updates").items() - folders_before) == 3
    history = _read_stored_rows(
        warehouse, "product_metrics", "created_at", "opportunity_score"
    )
    assert (len(history), history[:3]) == (
        30,
        [
            (_time_at_offset(10), 5),
            (_time_at_offset(1460), 9),
            (_time_at_offset(2900), 5),
        ],
    )


def test_new_reply_rewrites_only_its_id_range_partition(
    spark, deliver, warehouse, monkeypatch
):
    def make_replies(first_id, product_id, score):
        # Synthetic model replies.
        reply = {"product_id": product_id, "response": f"score {score}"}
        tasks = enumerate(["trend", "demand"], first_id)
        return [
            {**reply, "reply_id": reply_id, "task": task} for reply_id, task in tasks
        ]

    monkeypatch.setattr(scores, "PRODUCTS_PER_RANGE", 2)
    products_df = frame(spark, "products", *({**MUG, "id": key} for key in range(4)))
    warehouse.commit(Append("products", products_df))
    initial_replies = [
        reply for key in range(4) for reply in make_replies(2 * key, key, 4)
    ]
    deliver(scores.stream_reply_scoring, model_replies=initial_replies)
    folders_before = warehouse.folders("current_scores").items()
    deliver(scores.stream_reply_scoring, model_replies=make_replies(10, 3, 9))
    assert {
        partition
        for _, partition in warehouse.folders("current_scores").items() ^ folders_before
    } == {"1"}
    current_scores = _read_stored_rows(
        warehouse, "current_scores", "product_id", "trend_score"
    )
    assert current_scores == [(0, 4), (1, 4), (2, 4), (3, 9)]


def _make_analysis(metric_id, product_id, created_at, score=8):
    return {
        "id": metric_id,
        "product_id": product_id,
        "created_at": created_at,
        "opportunity_score": score,
    }


def test_alert_is_deferred_until_product_arrives(deliver, warehouse):
    timestamps = [
        _time_at_offset(0, -1),
        _time_at_offset(0),
        _time_at_offset(60),
        _time_at_offset(60, 1),
    ]
    analyses = [
        _make_analysis(metric_id, 1, ts) for metric_id, ts in enumerate(timestamps)
    ]
    deliver(alerts.stream_alerts, products=[], product_metrics=analyses)
    assert _read_stored_rows(warehouse, "live_alert_outbox", "metric_id") == []
    deliver(
        alerts.stream_alerts,
        products=[{**MUG, "id": 1, "created_at": AS_OF}],
        product_metrics=[],
    )
    assert _read_stored_rows(warehouse, "live_alert_outbox", "metric_id") == [
        (1,),
        (2,),
    ]


def test_unscored_products_are_flagged_as_clock_advances(deliver, warehouse):
    def advance_and_get_flagged_ids(minute, products=(), analyses=()):
        ticks = [{"complete_until": _time_at_offset(minute)}]
        job = alerts.stream_unscored_products
        deliver(job, products=products, product_metrics=analyses, clock_ticks=ticks)
        return [
            product_id
            for (product_id,) in _read_stored_rows(
                warehouse, "unscored_queue", "product_id"
            )
        ]

    created_at_by_id = {
        1: _time_at_offset(30),
        2: _time_at_offset(30),
        3: _time_at_offset(60, -1),
        4: _time_at_offset(60),
    }
    products = [
        {**MUG, "id": key, "created_at": ts} for key, ts in created_at_by_id.items()
    ]
    assert advance_and_get_flagged_ids(60, products[:3]) == []
    metrics = [
        _make_analysis(1, 1, _time_at_offset(90)),
        _make_analysis(2, 2, _time_at_offset(90, 1)),
        _make_analysis(3, 3, _time_at_offset(70), None),
    ]
    assert advance_and_get_flagged_ids(120, products[3:], metrics) == [2, 3]
    assert advance_and_get_flagged_ids(
        180, analyses=[_make_analysis(4, 2, _time_at_offset(150))]
    ) == [2, 3, 4]


def test_timestamps_at_or_before_epoch_are_not_dropped_as_late(deliver, warehouse):
    timestamps = [
        datetime(1969, 7, 20),
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 30),
    ]
    products = [
        {**MUG, "id": key, "created_at": ts} for key, ts in enumerate(timestamps)
    ]
    analyses = [_make_analysis(key, key, ts) for key, ts in enumerate(timestamps[:2])]
    deliver(alerts.stream_alerts, products=products, product_metrics=analyses)
    assert _read_stored_rows(warehouse, "live_alert_outbox", "product_id") == [
        (0,),
        (1,),
    ]
    ticks = [{"complete_until": AS_OF}]
    deliver(
        alerts.stream_unscored_products,
        products=[],
        product_metrics=[],
        clock_ticks=ticks,
    )
    assert _read_stored_rows(warehouse, "unscored_queue", "product_id") == [(2,)]


def test_late_alert_avoids_full_history_scan(spark, deliver, warehouse, tmp_path):
    products = [
        {**MUG, "id": key, "created_at": _time_at_offset(-key)} for key in range(50_000)
    ]
    low_score_analyses = [
        _make_analysis(key, key, _time_at_offset(-key), score=3)
        for key in range(50_000)
    ]
    deliver(alerts.stream_alerts, products=products, product_metrics=low_score_analyses)
    with measured(spark, tmp_path) as job_metrics:
        late_analysis = _make_analysis(-1, 45_000, _time_at_offset(-45_000))
        deliver(alerts.stream_alerts, products=[], product_metrics=[late_analysis])
    assert _read_stored_rows(warehouse, "live_alert_outbox", "product_id") == [
        (45_000,)
    ]
    assert (
        job_metrics["rows_read"] < 10_000
        and warehouse.table("alerts_waiting").isEmpty()
    )


def test_change_feed_consumers_process_backlog_and_score_updates(
    spark, warehouse, tmp_path
):
    load_research_tables(warehouse, {})
    change_streams = [
        get_change_feed(warehouse, table).stream()
        for table in ("products", "product_metrics")
    ]
    tick_stream = Feed(spark, str(tmp_path / "ticks"), "clock_ticks").stream()

    def append_products_with_metrics(*entries):
        products = [
            {**MUG, "id": key, "created_at": _time_at_offset(minute)}
            for key, minute, _ in entries
        ]
        analyses = [
            {
                **_make_analysis(key, key, _time_at_offset(minute), score),
                "date_analyzed": AS_OF.date(),
            }
            for key, minute, score in entries
        ]
        warehouse.commit(
            Append("products", frame(spark, "products", *products)),
            Append("product_metrics", frame(spark, "product_metrics", *analyses)),
        )

    def run_consumers():
        for query in (
            alerts.stream_alerts(*change_streams, Warehouse(spark, warehouse.root)),
            alerts.stream_product_alerts(
                *change_streams, Warehouse(spark, warehouse.root)
            ),
            alerts.stream_unscored_products(
                *change_streams, tick_stream, Warehouse(spark, warehouse.root)
            ),
        ):
            query.awaitTermination()
        warehouse.refresh()

    append_products_with_metrics((1, 0, 5), (2, 0, 9))
    run_consumers()
    append_products_with_metrics((3, -180, 9), (4, -180, None))
    updates_df = frame(
        spark,
        "metric_updates",
        _make_update(7, 30, Decimal("9.5")),
        _make_update(8, 40, 2),
    )
    merge_metric_updates(warehouse, updates_df)
    run_consumers()
    merge_metric_updates(
        warehouse, frame(spark, "metric_updates", _make_update(9, 50, 10))
    )
    run_consumers()
    expected_alerts = [(1, Decimal("9.5")), (2, 9), (3, 9)]
    assert (
        _read_stored_rows(
            warehouse, "live_alert_outbox", "metric_id", "opportunity_score"
        )
        == expected_alerts
    )
    assert (
        _read_stored_rows(
            warehouse, "product_alert_outbox", "product_id", "opportunity_score"
        )
        == expected_alerts
    )
    assert _read_stored_rows(warehouse, "unscored_queue", "product_id") == [(4,)]


def test_scores_arriving_before_product_are_merged_and_trigger_alert(
    deliver, warehouse
):
    change_streams = [
        get_change_feed(warehouse, table).stream()
        for table in ("products", "product_metrics")
    ]
    analysis = {
        **_make_analysis(5, 1, _time_at_offset(1), score=3),
        "date_analyzed": AS_OF.date(),
    }
    updates = [
        _make_update(1, 10, 9),
        _make_update(2, 20, 4),
        {**_make_update(3, 20, 9), "product_id": 2},
    ]
    for products in ([], [{**MUG, "id": 1, "created_at": AS_OF}] * 2):
        score_inputs = {"product_metrics": [analysis], "metric_updates": updates}
        deliver(scores.stream_store_scorings, products=products, **score_inputs)
        alerts.stream_product_alerts(*change_streams, warehouse).awaitTermination()
    assert _read_stored_rows(
        warehouse, "product_alert_outbox", "source", "source_id"
    ) == [("update", 1)]
    history = _read_stored_rows(warehouse, "product_metrics", "id", "opportunity_score")
    assert history == [(5, 4), (scores.FIRST_RESERVED_ID, 9)]
    assert _read_stored_rows(warehouse, "products", "id") == [(1,)]


def _make_store_feed(page_id, title):
    """Build a synthetic store feed page with one high-priced product."""
    body = f'{{"products": [{{"title": "{title}", "variants": [{{"price": 200}}]}}]}}'
    page = {
        "page_id": page_id,
        "platform": "Shopify",
        "page_rank": 1,
        "status_code": 200,
    }
    return {**page, "body": body, "fetched_at": _time_at_offset(page_id)}


@pytest.mark.parametrize(
    "research", [catalogue.stream_research, catalogue.stream_research_alerts]
)
def test_raw_page_triggers_live_alert_end_to_end(deliver, warehouse, research):
    # Stub model with a fixed, synthetic reply.
    response_source = live_response_source(
        warehouse, Model("keen", lambda *prompt: "Score: 9, a hit")
    )
    feeds = [
        get_change_feed(warehouse, table) for table in ("products", "product_metrics")
    ]
    for page_id, title in enumerate(["Mug", "Jug"], 1):
        deliver(
            lambda *args: research(*args, response_source),
            raw_pages=[_make_store_feed(page_id, title)],
        )
    alerts.stream_alerts(
        *(feed.stream() for feed in feeds), warehouse
    ).awaitTermination()
    assert _read_stored_rows(warehouse, "live_alert_outbox", "title") == [
        ("Jug",),
        ("Mug",),
    ]
    replies_df = warehouse.table("model_replies")
    explanations_df = compute_trend_scores(
        warehouse.table("products"), replies_df
    ).select("explanation")
    assert (replies_df.count(), explanations_df.collect()) == (
        6,
        [("Score: 9, a hit",)] * 2,
    )


def test_unrelated_titles_are_pruned_without_shuffle(spark, warehouse, capsys):
    unrelated_df = spark.range(10, 50_000).selectExpr(
        "id", "md5(string(id)) AS title", "'eBay' AS platform", "'Home' AS category"
    )
    related_df = frame(
        spark, "products", {**MUG, "id": 1}, {**MUG, "id": 2, "title": "Smug Cat"}
    )
    warehouse.commit(
        Append(
            "products", conform_to_schema(unrelated_df, "products").union(related_df)
        )
    )
    batch_df = frame(spark, "products", {**MUG, "category": "Home"})

    competitors_df = without_unrelated_titles(warehouse.table("products"), batch_df)
    assert {title for (title,) in competitors_df.select("title").collect()} == {
        "",
        "Mug",
        "Smug Cat",
    }
    competitors_df.explain()
    assert "partitioning" not in capsys.readouterr().out
