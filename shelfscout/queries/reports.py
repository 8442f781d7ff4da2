"""Queries that build reports, alerts and notifications from the score history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscout.operators import alerts, history, keywords, reports
from shelfscout.plans import analysis, maintenance, publishing, reporting
from shelfscout.queries.snapshot import AS_OF, Snapshot
from shelfscout.scaling.ordering import add_global_row_number


def _load_products_and_metrics(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, folder)
    return snapshot["products"], snapshot["product_metrics"]


def _load_segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aggregate_segment_totals(*_load_products_and_metrics(spark, folder))


def market_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the market report: top opportunities, platform ranks, trending categories, summary."""
    warehouse = Snapshot(spark, folder).warehouse("products", "product_metrics")
    return publishing.publish_market_report(warehouse, as_of)


def updated_market_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the market report after the day's updates, reusing stored aggregates for other days."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    warehouse.partition("product_metrics")
    reporting.store_daily_figures(warehouse)
    todays_updates = snapshot["metric_updates"].filter(
        col("date_analyzed") == as_of.date()
    )
    analysis.merge_metric_updates(warehouse, todays_updates)
    return publishing.publish_market_report(warehouse, as_of)


def live_reports(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return platform metrics from both views after each of the load, merge and cleanup stages."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products", "product_metrics")
    live_views = reporting.LiveReports(spark, warehouse.root)

    def get_platform_metrics(stage: str) -> DataFrame:
        views = live_views.view("platform_summary"), live_views.view("winning_products")
        return reporting.platform_standings(*views).select(
            lit(stage).alias("stage"), "*"
        )

    after_load = get_platform_metrics("loaded")
    analysis.merge_metric_updates(warehouse, snapshot["metric_updates"])
    after_merge = get_platform_metrics("merged")
    maintenance.apply_retention(warehouse, as_of)
    return after_load.union(after_merge).union(get_platform_metrics("cleaned"))


def top_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 opportunities in the score history."""
    return reports.get_top_opportunities(*_load_products_and_metrics(spark, folder))


def winning_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return winning analyses with their products, ranked best first, and register a temp view."""
    winners = reports.winning_products(*_load_products_and_metrics(spark, folder))
    ranked = add_global_row_number(
        winners, reports.opportunity_sort_order("id"), "place"
    )
    result = ranked.select("metric_id", "place", *winners.drop("metric_id").columns)
    result.createOrReplaceTempView("winning_products")
    return result


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize analyses, prices, scores and winners per platform, and register a temp view."""
    summary = reports.platform_summary(_load_segment_totals(spark, folder))
    summary.createOrReplaceTempView("platform_summary")
    return summary


def platform_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank platforms by mean score."""
    return reports.rank_platforms(_load_segment_totals(spark, folder))


def trending_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 categories with the highest mean trend score."""
    return reports.get_trending_categories(_load_segment_totals(spark, folder))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five current opportunities per category and platform."""
    return reports.get_category_leaders(*_load_products_and_metrics(spark, folder))


def weekly_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's trend score and rank week over week."""
    return reports.compute_weekly_category_trends(
        *_load_products_and_metrics(spark, folder)
    )


def daily_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the platform metrics as of the end of each past day."""
    return reports.backfill_daily_reports(*_load_products_and_metrics(spark, folder))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's analyses in order, with product details and score changes."""
    return history.build_product_history(*_load_products_and_metrics(spark, folder))


def latest_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest analysis for each analysed product."""
    products, metrics = _load_products_and_metrics(spark, folder)
    product_columns = ("title", "platform", "category")
    return history.with_product(
        history.get_latest_analyses(metrics), products, *product_columns
    ).selectExpr(
        "product_id",
        *product_columns,
        "id AS metric_id",
        "created_at AS analyzed_at",
        "trend_score",
        "competition_level",
        "profit_potential",
        "market_demand",
        "opportunity_score",
        "ai_recommendation",
    )


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count tier transitions between consecutive analyses of a product, per platform."""
    return history.count_tier_transitions(*_load_products_and_metrics(spark, folder))


def keyword_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tracked keyword using the current scores of its products."""
    tracked_keywords = Snapshot(spark, folder)["keywords"]
    return keywords.score_keyword_opportunities(
        tracked_keywords, *_load_products_and_metrics(spark, folder)
    )


def recent_high_opportunities(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that trigger the hourly alert, with the ids needed for follow-up."""
    return alerts.get_recent_high_opportunities(
        *_load_products_and_metrics(spark, folder), as_of
    )


def opportunity_monitoring(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the hourly check and return the alert it raises, if any."""
    warehouse = Snapshot(spark, folder).warehouse("products", "product_metrics")
    return publishing.monitor_opportunities(warehouse, as_of)


def alert_poll_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay hourly polling over the full history to find the high scores it reports or misses."""
    return alerts.replay_alert_polling(*_load_products_and_metrics(spark, folder))


def completion_notification(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completed session's notification, with market metrics as of its completion."""
    tables = ("research_sessions", "products", "product_metrics")
    warehouse = Snapshot(spark, folder).warehouse(*tables)
    publishing.announce_completed_sessions(warehouse)
    return warehouse.table("session_outbox")
