"""Queries that replay a snapshot through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.inference.batch import live_response_source
from shelfscout.inference.dry_run import DRY_RUN_ADVISER, DRY_RUN_SCORER
from shelfscout.inference.models import Model
from shelfscout.operators import history
from shelfscout.operators.alerts import get_top_alerts_per_hour
from shelfscout.plans.maintenance import apply_retention
from shelfscout.plans.setup import load_research_tables, next_id
from shelfscout.queries.snapshot import AS_OF, Snapshot
from shelfscout.scaling.scratch import new_scratch_path
from shelfscout.sources.schemas import ANALYSIS_KEY
from shelfscout.streaming import alerts, catalogue, scores, sightings
from shelfscout.streaming.feeds import (
    Feed,
    create_clock_tick,
    split_into_batches,
    get_change_feed,
    replay,
)
from shelfscout.streaming.memory import compact_state_tables

BATCHES = 3


def _create_feed(snapshot: Snapshot, table: str) -> Feed:
    return Feed(snapshot.spark, new_scratch_path(snapshot.spark, "feed"), table)


def _build_feed_batches(
    snapshot: Snapshot, batches: int, **order_by: str
) -> dict[Feed, list[DataFrame]]:
    """Map a new feed for each named table to that table's batches, ordered by the given column."""
    return {
        _create_feed(snapshot, table): split_into_batches(
            snapshot[table], order_by[table], batches
        )
        for table in order_by
    }


def stream_research(
    spark: SparkSession, folder: str, batches: int = BATCHES, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream raw pages into the catalogue and return the new products, each scored on arrival."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    replay(
        lambda pages: catalogue.stream_research(pages, warehouse, clock=lambda: as_of),
        _build_feed_batches(snapshot, batches, raw_pages="page_id"),
    )
    return (
        warehouse.table("product_metrics")
        .filter(col("date_analyzed") == as_of.date())
        .join(warehouse.table("page_discoveries"), "product_id")
        .transform(
            history.with_product,
            warehouse.table("products"),
            "title",
            "platform",
            "price",
        )
        .select(
            "title",
            "platform",
            "price",
            "page_id",
            "card_position",
            "profit_potential",
            "market_demand",
            "competitor_count",
            "competition_level",
            "opportunity_score",
        )
    )


def stream_research_alerts(
    spark: SparkSession, folder: str, batches: int = BATCHES, model: Model | None = None
) -> DataFrame:
    """Stream raw pages and return the resulting alerts. Uses the dry-run models by default."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    response_source = live_response_source(
        warehouse, model or DRY_RUN_SCORER, lambda: AS_OF, model or DRY_RUN_ADVISER
    )
    replay(
        lambda pages: catalogue.stream_research_alerts(
            pages, warehouse, response_source
        ),
        _build_feed_batches(snapshot, batches, raw_pages="fetched_at"),
    )
    return warehouse.table("research_alert_outbox").select(
        "title",
        "platform",
        "page_id",
        "created_at",
        "competition_level",
        "opportunity_score",
        "ai_recommendation",
    )


def stream_store_products(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Stream listings into the catalogue and return each new product with its source listing."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    replay(
        lambda listings: catalogue.stream_store_products(listings, warehouse),
        _build_feed_batches(snapshot, batches, listings="listing_id"),
    )
    source_listings = warehouse.table("product_sightings").withColumnRenamed(
        "product_id", "id"
    )
    return source_listings.join(warehouse.table("products"), "id").select(
        "title",
        "platform",
        "listing_id",
        "category",
        "price",
        "sales_count",
        "created_at",
    )


def stream_collection_counts(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return hourly counts of collected and rejected listings per platform."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    replay(
        lambda listings: sightings.stream_collection_counts(listings, warehouse),
        _build_feed_batches(snapshot, batches, listings="listing_id"),
    )
    return warehouse.table("collection_counts")


def stream_price_drops(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return listings priced at least 10% below the previous observation of the same offer."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    replay(
        lambda listings: sightings.stream_price_drops(listings, warehouse),
        _build_feed_batches(snapshot, batches, listings="collected_at"),
    )
    return warehouse.table("price_drop_outbox")


def stream_reply_scoring(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return the current score of each product that has both a trend and a demand response."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    replay(
        lambda replies: scores.stream_reply_scoring(replies, warehouse),
        _build_feed_batches(snapshot, batches, model_replies="reply_id"),
    )
    return scores.current_scores(warehouse)


def stream_scores_with_cleanup(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply retention halfway through the response stream and return the current scores."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    start_query = partial(scores.stream_reply_scoring, warehouse=warehouse)
    feed = _create_feed(snapshot, "model_replies")
    first_batch, second_batch = split_into_batches(
        snapshot["model_replies"], "reply_id", 2
    )
    replay(start_query, {feed: [first_batch]})
    apply_retention(warehouse, as_of)
    replay(start_query, {feed: [second_batch]})
    return scores.current_scores(warehouse)


def stream_upsert_metrics(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Upsert a stream of completed analyses and return the score history with merge outcomes."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("product_metrics")
    first_new_id = next_id(warehouse, "product_metrics")
    replay(
        lambda updates: scores.stream_upsert_metrics(updates, warehouse),
        _build_feed_batches(snapshot, batches, metric_updates="update_id"),
    )
    updated_keys = snapshot["metric_updates"].select(*ANALYSIS_KEY).distinct()
    return history.label_merge_outcomes(
        warehouse.table("product_metrics"), updated_keys, first_new_id
    )


def stream_alerts(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return the top ten alerts per hour for products that scored highly in their first hour."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    replay(
        lambda products, metrics: alerts.stream_alerts(products, metrics, warehouse),
        _build_feed_batches(
            snapshot, batches, products="created_at", product_metrics="created_at"
        ),
    )
    return get_top_alerts_per_hour(warehouse.table("live_alert_outbox"))


def stream_backlog_alerts(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return all alerts raised when a product backlog arrives weeks late, newest batch first."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    backlog = {
        _create_feed(snapshot, "products"): split_into_batches(
            snapshot["products"], "created_at", batches
        )[::-1]
    }
    replay(
        lambda products, metrics: alerts.stream_alerts(products, metrics, warehouse),
        backlog | _build_feed_batches(snapshot, batches, product_metrics="id"),
    )
    return warehouse.table("live_alert_outbox")


def trim_alert_memory(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the alert state evicted after retention, when analyses arrive before products."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    feed_batches = {
        _create_feed(snapshot, "products"): [None, snapshot["products"]],
        _create_feed(snapshot, "product_metrics"): [snapshot["product_metrics"], None],
    }
    replay(partial(alerts.stream_alerts, warehouse=warehouse), feed_batches)
    apply_retention(warehouse, as_of)
    return compact_state_tables(warehouse)


def stream_rescore_alerts(
    spark: SparkSession, folder: str, batches: int = BATCHES
) -> DataFrame:
    """Return one alert per product that reached 8.0 in its first hour via an analysis or update.

    One stream inserts and upserts rows, and a second consumes the resulting change feeds. The first
    batch of updates arrives together with the last batch of analyses.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    load_research_tables(warehouse, {})
    change_streams = [
        get_change_feed(warehouse, table).stream()
        for table in ("products", "product_metrics")
    ]

    def store_then_alert(*streams: DataFrame) -> StreamingQuery:
        scores.stream_store_scorings(*streams, warehouse).awaitTermination()
        return alerts.stream_product_alerts(*change_streams, warehouse)

    overlap_index = batches // 2
    analysis_batches = split_into_batches(
        snapshot["product_metrics"], "id", overlap_index + 1
    )
    update_batches = split_into_batches(
        snapshot["metric_updates"], "update_id", batches - overlap_index
    )
    metric_feed_batches = {
        _create_feed(snapshot, "product_metrics"): analysis_batches
        + [None] * (len(update_batches) - 1),
        _create_feed(snapshot, "metric_updates"): [None] * overlap_index
        + update_batches,
    }
    replay(
        store_then_alert,
        _build_feed_batches(snapshot, batches, products="id") | metric_feed_batches,
    )
    return warehouse.table("product_alert_outbox")


def stream_unscored_products(
    spark: SparkSession, folder: str, batches: int = BATCHES, as_of: datetime = AS_OF
) -> DataFrame:
    """Return products that had missed their one-hour scoring deadline by ``as_of``."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    tick_batches = [*[None] * (batches - 1), create_clock_tick(spark, as_of)]
    feed_batches = _build_feed_batches(
        snapshot, batches, products="created_at", product_metrics="created_at"
    )
    replay(
        lambda *streams: alerts.stream_unscored_products(*streams, warehouse),
        {**feed_batches, _create_feed(snapshot, "clock_ticks"): tick_batches},
    )
    return warehouse.table("unscored_queue").filter(
        col("deadline") < timestamp_ntz_literal(as_of)
    )
