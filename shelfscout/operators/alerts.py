"""Alerts for new products with high opportunity scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)

from shelfscout.functions.json_values import to_json_message
from shelfscout.functions.times import hour_start, timestamp_ntz_literal
from shelfscout.operators.history import with_product
from shelfscout.operators.reports import opportunity_sort_order, collect_ranked_list
from shelfscout.rules import ALERT_SCORE_THRESHOLD, MAX_PRODUCTS_PER_ALERT, ALERT_WINDOW
from shelfscout.scaling.ordering import top
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import top_n_per_group

ALERT_TYPE = "high_opportunity"

# Fields included in an alert for each opportunity.
ALERT_FIELDS = ("title", "platform", "opportunity_score", "ai_recommendation")


def is_within_first_hour(added_at_col: str, scored_at_col: str) -> Column:
    """Check whether a product was scored within an hour of being added (both bounds inclusive)."""
    return col(scored_at_col).between(
        col(added_at_col), col(added_at_col) + ALERT_WINDOW
    )


def filter_high_scores(metrics: DataFrame) -> DataFrame:
    """Return the analyses whose score meets the alert threshold."""
    return metrics.filter(col("opportunity_score") >= ALERT_SCORE_THRESHOLD).selectExpr(
        "id AS metric_id",
        "product_id",
        "opportunity_score",
        "ai_recommendation",
        "created_at AS analyzed_at",
    )


def get_recent_high_opportunities(
    products: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    limit: int = MAX_PRODUCTS_PER_ALERT,
) -> DataFrame:
    """Return the top high-scoring analyses of products added since an hour before ``as_of``."""
    recent_products = products.filter(
        col("created_at") >= timestamp_ntz_literal(as_of - ALERT_WINDOW)
    )
    candidates = with_product(
        filter_high_scores(metrics), recent_products, "title", "platform"
    )
    return top(
        candidates.select("product_id", "metric_id", *ALERT_FIELDS),
        opportunity_sort_order(),
        limit,
    )


def build_alert_payload(opportunities: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate ranked opportunities into one alert row with a JSON ``payload``; no rows if empty."""
    message = struct(
        "alert_type",
        col("alert_time").alias("timestamp"),
        "opportunities_found",
        "products",
    )
    return (
        opportunities.agg(
            lit(ALERT_TYPE).alias("alert_type"),
            lit(as_of.isoformat()).alias("alert_time"),
            count("*").cast("int").alias("opportunities_found"),
            collect_ranked_list(*ALERT_FIELDS).alias("products"),
        )
        .filter("opportunities_found > 0")
        .withColumn("payload", to_json_message(message))
    )


def get_top_alerts_per_hour(
    alerts: DataFrame, limit: int = MAX_PRODUCTS_PER_ALERT
) -> DataFrame:
    """Return the top ``limit`` individual alerts for each clock hour of ``analyzed_at``."""
    hourly_alerts = alerts.withColumn("alert_hour", hour_start(col("analyzed_at")))
    return top_n_per_group(
        hourly_alerts, ["alert_hour"], opportunity_sort_order(), limit
    ).select("alert_hour", "place", "product_id", "metric_id", *ALERT_FIELDS)


def replay_alert_polling(
    products: DataFrame, metrics: DataFrame, limit: int = MAX_PRODUCTS_PER_ALERT
) -> DataFrame:
    """Simulate polling every hour on the hour and return each high-scoring product's outcome.

    The ``outcome`` is 'alerted', 'crowded_out' (polled but never in the top ``limit``) or
    'scored_late'. A product is visible only to the one or two polls within its first hour, so only
    those are replayed.
    """
    high_scores = (
        filter_high_scores(metrics)
        .drop("ai_recommendation")
        .filter("analyzed_at IS NOT NULL")
    )
    added_at = col("created_at")
    poll_times = sequence(
        hour_start(added_at), added_at + ALERT_WINDOW, expr("INTERVAL 1 HOUR")
    )
    visible_from = greatest(added_at, "analyzed_at")
    candidates = checkpoint_df(
        with_product(
            high_scores, products.filter(added_at.isNotNull()), "created_at"
        ).withColumn(
            "polls", F.filter(poll_times, lambda poll_time: poll_time >= visible_from)
        )
    )
    poll_candidates = candidates.withColumn("poll", explode("polls"))
    first_alerts = (
        top_n_per_group(poll_candidates, ["poll"], opportunity_sort_order(), limit)
        .groupBy("product_id")
        .agg(F.min("poll").alias("first_alert_at"))
    )
    outcome = (
        when(col("first_alert_at").isNotNull(), "alerted")
        .when(col("was_seen"), "crowded_out")
        .otherwise("scored_late")
    )
    return (
        candidates.groupBy("product_id")
        .agg(
            F.max("opportunity_score").alias("best_score"),
            bool_or(size("polls") > 0).alias("was_seen"),
        )
        .join(first_alerts, "product_id", "left")
        .select("product_id", "best_score", "first_alert_at", outcome.alias("outcome"))
    )
