"""Streaming jobs that monitor new products during their first hour.

A watermark would drop late data, such as a backlog of old pages, so these jobs join each
micro-batch against state tables instead. The tables are sorted by product, so a batch reads only
the Parquet pages containing its products. Late rows are always processed, unless the cleanup job
has already deleted their product (see ``memory``).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from shelfscout.operators.alerts import ALERT_FIELDS, is_within_first_hour
from shelfscout.rules import ALERT_SCORE_THRESHOLD, ALERT_WINDOW
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import first_per_group, lookup, without_copies
from shelfscout.scaling.skipping import KeySet
from shelfscout.session import run_concurrently
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse
from shelfscout.streaming.memory import exclude_deleted_products
from shelfscout.streaming.sink import start_idempotent_sink

ALLOWED_LATENESS = timedelta(hours=1)


def _union_event_streams(products: DataFrame, scorings: DataFrame) -> DataFrame:
    """Union the product and scoring streams, tagging each row's event type in ``kind``."""
    product_events = products.selectExpr(
        "'product' AS kind",
        "id AS product_id",
        "title",
        "platform",
        "created_at AS added_at",
    )
    score_events = conform_to_schema(scorings, "scorings").withColumn(
        "kind", lit("scoring")
    )
    score_events = score_events.withColumnsRenamed(
        {"id": "metric_id", "created_at": "scored_at"}
    )
    return product_events.unionByName(score_events, allowMissingColumns=True)


def _read_product_state(
    warehouse: Warehouse, table: str, products: KeySet, template_df: DataFrame
) -> DataFrame:
    """Read state rows for the given products; empty if the table does not exist yet."""
    if not warehouse.has(table):
        return template_df.limit(0)
    return products.rows_of(warehouse.table(table), "product_id")


def _make_alert_handler(
    warehouse: Warehouse,
    job: str,
    outbox_table: str,
    dedup_key: str,
    select_alerts: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], list[Change]]:
    """Build a batch handler that joins high scores to their products, in either arrival order.

    ``select_alerts`` reduces matches within a product's first hour to one alert per ``dedup_key``.
    """
    products_table = f"{job}_products"
    pending_table = f"{job}_waiting"

    def build_changes(batch: DataFrame) -> list[Change]:
        is_high_score = col("opportunity_score") >= ALERT_SCORE_THRESHOLD
        batch = checkpoint_df(batch.filter((col("kind") == "product") | is_high_score))
        batch = exclude_deleted_products(warehouse, batch)
        product_columns = ["title", "platform", "added_at"]
        new_products = batch.filter("kind = 'product'").select(
            "product_id", *product_columns
        )
        new_scores = batch.dropna(subset=["product_id", "scored_at"]).drop(
            "kind", *product_columns
        )
        added_ids, scored_ids = run_concurrently(
            warehouse.spark,
            lambda: KeySet(new_products, "product_id"),
            lambda: KeySet(new_scores, "product_id"),
        )
        known_products = new_products.union(
            _read_product_state(warehouse, products_table, scored_ids, new_products)
        )
        known_products = without_copies(known_products, ["product_id"])
        pending_scores = _read_product_state(
            warehouse, pending_table, added_ids, new_scores
        )
        matched_scores = lookup(
            new_scores.union(pending_scores), known_products, ["product_id"], "inner"
        )
        alerts = select_alerts(
            matched_scores.filter(is_within_first_hour("added_at", "scored_at"))
        )
        for product_ids in (added_ids, scored_ids):
            alerts = lookup(
                alerts,
                _read_product_state(warehouse, outbox_table, product_ids, alerts),
                [dedup_key],
                "anti",
            )
        return [
            Append(outbox_table, alerts),
            Append(products_table, new_products),
            Append(
                pending_table,
                lookup(new_scores, known_products, ["product_id"], "anti"),
            ),
        ]

    return build_changes


def stream_alerts(
    products: DataFrame,
    metrics: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each high-scoring analysis from a product's first hour to ``live_alert_outbox``.

    Events on either stream may be out of order, late or duplicated. An analysis redelivered with a
    higher score can trigger its alert at that point, but each analysis alerts at most once.
    """

    def select_first_per_analysis(matched_scores: DataFrame) -> DataFrame:
        first_scores = first_per_group(
            matched_scores, ["metric_id"], ["scored_at", "update_id"]
        )
        return first_scores.selectExpr(
            "scored_at AS analyzed_at", "product_id", "metric_id", *ALERT_FIELDS
        )

    build_changes = _make_alert_handler(
        warehouse, "alerts", "live_alert_outbox", "metric_id", select_first_per_analysis
    )
    events = _union_event_streams(products, metrics)
    return start_idempotent_sink(
        events, warehouse, "alerts", build_changes, interval=interval
    )


def stream_product_alerts(
    products: DataFrame,
    scorings: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert to ``product_alert_outbox`` per product that scores high in its first hour.

    The first qualifying analysis or update triggers the alert, and later scores never retract it.
    Within a batch, analyses come before updates, and each group is ordered by id.
    """

    def select_first_per_product(matched_scores: DataFrame) -> DataFrame:
        order_by = ["update_id", "metric_id", "scored_at"]
        return first_per_group(matched_scores, ["product_id"], order_by).selectExpr(
            "product_id",
            "title",
            "platform",
            "IF(update_id IS NULL, 'analysis', 'update') AS source",
            "nvl(update_id, metric_id) AS source_id",
            "scored_at",
            "opportunity_score",
            "ai_recommendation",
        )

    job = "product_alerts"
    events = _union_event_streams(products, scorings)
    build_changes = _make_alert_handler(
        warehouse, job, "product_alert_outbox", "product_id", select_first_per_product
    )
    return start_idempotent_sink(
        events, warehouse, job, build_changes, interval=interval
    )


def _union_with_stored(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    return df.union(warehouse.table(table)) if warehouse.has(table) else df


def stream_unscored_products(
    products: DataFrame,
    metrics: DataFrame,
    ticks: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = ALLOWED_LATENESS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each product with no score in its first hour to ``unscored_queue`` exactly once.

    A product stays in ``unscored_pending`` until it is scored or its deadline expires. The deadline
    expires when both streams are more than ``lateness`` past it, or when ``ticks``, a
    ``clock_ticks`` stream, advances past it. A product that arrives after its deadline is evaluated
    immediately against all scores received so far.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        event_time = coalesce("added_at", "scored_at", "complete_until").alias("time")
        batch = checkpoint_df(
            batch.select(
                "kind", "product_id", "platform", "opportunity_score", event_time
            )
        ).dropna(subset="time")
        new_products = batch.filter("kind = 'product'").selectExpr(
            "product_id", "platform", "time AS created_at"
        )
        new_scores = batch.dropna(
            subset=["product_id", "opportunity_score"]
        ).selectExpr("product_id", "time AS scored_at")
        event_times = _union_with_stored(
            warehouse, "unscored_clock", batch.select("kind", "time")
        )
        added_ids, max_event_times = run_concurrently(
            warehouse.spark,
            lambda: KeySet(new_products, "product_id"),
            lambda: checkpoint_df(
                event_times.groupBy("kind").agg(F.max("time").alias("time"))
            ),
        )
        pending_products = _union_with_stored(
            warehouse, "unscored_pending", new_products
        )
        active_products = exclude_deleted_products(
            warehouse, pending_products
        ).distinct()
        scores = new_scores.union(
            _read_product_state(warehouse, "scoring_times", added_ids, new_scores)
        )
        scores_in_window = lookup(
            scores, active_products, ["product_id"], "inner"
        ).filter(is_within_first_hour("created_at", "scored_at"))
        unscored = checkpoint_df(
            active_products.join(
                scores_in_window.select("product_id").distinct(), "product_id", "anti"
            )
            .withColumn("deadline", col("created_at") + ALERT_WINDOW)
            .withColumn("now", _compute_watermark(max_event_times, lateness).scalar())
        )
        is_overdue = expr("nvl(deadline < now, false)")
        overdue = unscored.filter(is_overdue).drop("now")
        already_queued = _read_product_state(
            warehouse, "unscored_queue", added_ids, overdue
        )
        return [
            Append(
                "unscored_queue",
                lookup(overdue, already_queued, ["product_id"], "anti"),
            ),
            Append("scoring_times", new_scores),
            Replace(
                "unscored_pending",
                unscored.filter(~is_overdue).select(*new_products.columns),
            ),
            Replace("unscored_clock", max_event_times),
        ]

    tick_events = ticks.withColumn("kind", lit("tick"))
    events = _union_event_streams(products, metrics).unionByName(
        tick_events, allowMissingColumns=True
    )
    return start_idempotent_sink(
        events, warehouse, "unscored_products", build_changes, interval=interval
    )


def _compute_watermark(max_event_times: DataFrame, lateness: timedelta) -> DataFrame:
    """Compute the event-time watermark from the latest ``time`` for each event ``kind``."""
    min_stream_time = (
        "IF(count_if(kind != 'tick') = 2, min(IF(kind != 'tick', time, NULL)), NULL)"
    )
    max_tick_time = "max(IF(kind = 'tick', time, NULL))"
    return max_event_times.agg(
        greatest(expr(min_stream_time) - lateness, expr(max_tick_time))
    )
