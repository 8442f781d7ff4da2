"""Streaming jobs that ingest new products into the catalogue.

Offers are deduplicated across all history, so the catalogue itself is the state of these jobs. They
query it through inverted indexes, so a batch's cost scales with its offers and their competitors.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from shelfscout.functions.times import timestamp_ntz_literal, utc_now
from shelfscout.inference.batch import ResponseSource, no_replies
from shelfscout.operators import history, scoring
from shelfscout.operators.alerts import filter_high_scores
from shelfscout.operators.competition import count_competitors_over_time
from shelfscout.operators.searches import collect_pages
from shelfscout.plans.analysis import score_and_advise
from shelfscout.plans.indexing import (
    TITLE_INDEXES,
    ensure_indexes,
    lookup_competitors_with_inserts,
)
from shelfscout.plans.ingest import (
    FETCHED_LISTINGS,
    PAGE_LISTINGS,
    OBSERVED_LISTINGS,
    build_storage_changes,
)
from shelfscout.plans.setup import next_id
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.session import run_concurrently
from shelfscout.sources.warehouse import Append, Change, Warehouse
from shelfscout.streaming.sink import start_idempotent_sink


def _collect_batch_listings(
    warehouse: Warehouse, pages: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Extract listings from a batch of pages, building inverted indexes concurrently if needed."""
    listings, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_df(collect_pages(pages, *passthrough_columns)),
        lambda: ensure_indexes(warehouse, *TITLE_INDEXES),
    )
    return listings


def _build_analyses(warehouse: Warehouse, scored_products: DataFrame) -> DataFrame:
    results = history.to_analysis_results(scored_products, col("created_at"))
    return history.build_new_analyses(results, next_id(warehouse, "product_metrics"))


def stream_store_products(
    listings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert new offers from a stream of listings, timestamped with their first observation.

    ``product_sightings`` records the source listing of each product.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        changes, inserted = build_storage_changes(
            warehouse, batch, OBSERVED_LISTINGS, col("collected_at")
        )
        lineage = inserted.selectExpr("id AS product_id", "listing_id")
        return [*changes, Append("product_sightings", lineage)]

    return start_idempotent_sink(
        listings, warehouse, "store_products", build_changes, interval=interval
    )


def stream_research(
    pages: DataFrame,
    warehouse: Warehouse,
    replies: ResponseSource = no_replies,
    clock: Callable[[], datetime] = utc_now,
    rules: ScoringRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract, store and score products as fetched pages arrive.

    Each new product is scored once, against the catalogue as of the end of its batch, and committed
    atomically with its analysis. ``page_discoveries`` records its source card and its competitor
    count at that time.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        listings = _collect_batch_listings(warehouse, batch)
        changes, inserted = build_storage_changes(
            warehouse, listings, PAGE_LISTINGS, timestamp_ntz_literal(clock())
        )
        if warehouse.has("page_discoveries") and inserted.isEmpty():
            return changes
        new_products = inserted.select(
            *scoring.SCORING_INPUT_COLUMNS, "created_at", *PAGE_LISTINGS.arrival
        )
        market_positions = scoring.with_market_position(
            new_products,
            lookup_competitors_with_inserts(warehouse, new_products, new_products),
            rules,
        )
        scored_products = score_and_advise(market_positions, replies, rules)
        discoveries = scored_products.selectExpr(
            "id AS product_id", *PAGE_LISTINGS.arrival, "competitor_count"
        )
        return [
            *changes,
            Append("product_metrics", _build_analyses(warehouse, scored_products)),
            Append("page_discoveries", discoveries),
        ]

    return start_idempotent_sink(
        pages, warehouse, "research", build_changes, interval=interval
    )


def stream_research_alerts(
    pages: DataFrame,
    warehouse: Warehouse,
    replies: ResponseSource = no_replies,
    rules: ScoringRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Process pages by event time and append the resulting alerts to ``research_alert_outbox``.

    Each new product is timestamped with its page's ``fetched_at`` and scored once, against the
    catalogue up to and including that page. If pages arrive in event-time order, the results are
    independent of batch boundaries.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        listings = _collect_batch_listings(warehouse, batch, "fetched_at")
        fetched_at = col("fetched_at")
        changes, inserted = build_storage_changes(
            warehouse, listings, FETCHED_LISTINGS, fetched_at
        )
        if warehouse.has("research_alert_outbox") and inserted.isEmpty():
            return changes
        ordering_key = struct("fetched_at", "page_id").alias("step")
        new_products = inserted.select(
            *scoring.SCORING_INPUT_COLUMNS, "created_at", "page_id", ordering_key
        )
        competitors = lookup_competitors_with_inserts(
            warehouse, new_products, new_products
        )
        competitor_counts = count_competitors_over_time(
            new_products, competitors, rules
        )
        scored_products = score_and_advise(
            scoring.with_profit_potential(competitor_counts, rules), replies, rules
        )
        analyses = _build_analyses(warehouse, scored_products)
        alert_columns = (
            "title",
            "platform",
            "page_id",
            "created_at",
            "competition_level",
        )
        alerts = history.with_product(
            filter_high_scores(analyses), scored_products, *alert_columns
        )
        return [
            *changes,
            Append("product_metrics", analyses),
            Append("research_alert_outbox", alerts),
        ]

    return start_idempotent_sink(
        pages, warehouse, "research_alerts", build_changes, interval=interval
    )
