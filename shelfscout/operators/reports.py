"""Rankings and summaries over analyses joined to their products.

Reports cover the full history, so a product is counted once per analysis. Pass
``history.get_latest_analyses(metrics)`` to report on the current state instead. Analyses are
aggregated per product before joining the catalogue, so the join key is unique on both sides.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    first,
    get,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfscout.functions.numbers import mean
from shelfscout.functions.times import week_start
from shelfscout.operators.history import get_latest_analyses, with_product
from shelfscout.rules import WINNING_SCORE_THRESHOLD
from shelfscout.scaling.ordering import top
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import top_n_per_group

MAX_TOP_OPPORTUNITIES = 20
MAX_TRENDING_CATEGORIES = 15
MAX_CATEGORY_LEADERS = 5
MIN_CATEGORY_ANALYSES = 3
NOT_AVAILABLE = "N/A"

# Opportunity columns shown in reports and messages.
OPPORTUNITY_FIELDS = (
    "title",
    "platform",
    "category",
    "price",
    "opportunity_score",
    "ai_recommendation",
)


def is_winner() -> Column:
    """Return a predicate for rows whose ``opportunity_score`` meets the winning threshold."""
    return col("opportunity_score") >= WINNING_SCORE_THRESHOLD


def opportunity_sort_order(product_id_col: str = "product_id") -> list[Column]:
    """Return the opportunity sort order: score descending, then product id, then analysis id."""
    return [desc("opportunity_score"), asc(product_id_col), asc("metric_id")]


def collect_ranked_list(*fields: str) -> Column:
    """Return an aggregate that collects a small ranking into an array sorted by ``place``."""
    entry = struct("place", struct(*fields).alias("entry"))
    return sort_array(collect_list(entry))["entry"]


def winning_products(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return every winning analysis with its full product record, highest score first."""
    metric_cols = (
        "opportunity_score",
        "trend_score",
        "profit_potential",
        "ai_recommendation",
    )
    return (
        metrics.filter(is_winner())
        .selectExpr("id AS metric_id", "product_id AS id", *metric_cols)
        .join(products, "id")
        .select("metric_id", *products.columns, *metric_cols)
        .orderBy(*opportunity_sort_order("id"))
    )


def get_top_opportunities(
    products: DataFrame, metrics: DataFrame, limit: int = MAX_TOP_OPPORTUNITIES
) -> DataFrame:
    """Return the top ``limit`` winning analyses, joining product details only after the limit."""
    winners = (
        metrics.filter(is_winner())
        .selectExpr(
            "product_id", "id AS metric_id", "opportunity_score", "ai_recommendation"
        )
        .transform(with_product, products)
    )
    top_winners = broadcast(top(winners, opportunity_sort_order(), limit))
    return (
        with_product(top_winners, products, "title", "platform", "category", "price")
        .select("place", "product_id", "metric_id", *OPPORTUNITY_FIELDS)
        .orderBy("place")
        .limit(limit)
    )


def get_daily_top_opportunities(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the top opportunities per ``date_analyzed``, a superset of the all-time top ones."""
    winners = metrics.filter(is_winner()).withColumnRenamed("id", "metric_id")
    matched_winners = with_product(winners, products)
    # Safe to broadcast: the row count is bounded by the number of calendar days.
    top_winners = broadcast(
        top_n_per_group(
            matched_winners,
            ["date_analyzed"],
            opportunity_sort_order(),
            MAX_TOP_OPPORTUNITIES,
        )
    )
    enriched = with_product(
        top_winners, products, "title", "platform", "category", "price"
    )
    return enriched.select(
        "date_analyzed", "product_id", "metric_id", *OPPORTUNITY_FIELDS
    )


def aggregate_segment_totals(
    products: DataFrame, metrics: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Aggregate the counts and sums per platform and category that all summaries are derived from.

    ``extra_group_cols`` are additional analysis columns to group by; summaries are unaffected.
    """
    agg_exprs = {
        "pairs": count("*"),
        "winners": count_if(is_winner()),
        "score_count": count("opportunity_score"),
        "score_total": F.sum("opportunity_score"),
        "trend_count": count("trend_score"),
        "trend_total": F.sum("trend_score"),
    }
    product_totals = metrics.groupBy("product_id", *extra_group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        with_product(product_totals, products, "platform", "category", "price")
        .groupBy(*extra_group_cols, "platform", "category")
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            F.expr("sum(IF(price IS NULL, 0, pairs)) AS price_count"),
            F.expr("sum(price * pairs) AS price_total"),
        )
    )


def _mean_from_totals(measure: str) -> Column:
    return mean(F.sum(f"{measure}_total"), F.sum(f"{measure}_count"))


def platform_summary(segments: DataFrame) -> DataFrame:
    """Roll up segment totals to analysis and winner counts and mean price and score by platform."""
    return segments.groupBy("platform").agg(
        F.sum("pairs").alias("total_products"),
        _mean_from_totals("price").alias("avg_price"),
        _mean_from_totals("score").alias("avg_opportunity_score"),
        F.sum("winners").alias("winning_products_count"),
    )


def platform_sort_order() -> list[Column]:
    """Return the platform sort order: mean score descending, then name."""
    return [desc_nulls_last("avg_opportunity_score"), asc("platform")]


def rank_platforms(segments: DataFrame) -> DataFrame:
    """Rank platforms by mean score, given the output of ``aggregate_segment_totals``."""
    return platform_summary(segments).select(
        "platform",
        row_number().over(Window.orderBy(*platform_sort_order())).alias("place"),
        "total_products",
        "avg_opportunity_score",
        col("winning_products_count").alias("high_opportunity_count"),
    )


def get_trending_categories(
    segments: DataFrame,
    min_analyses: int = MIN_CATEGORY_ANALYSES,
    limit: int = MAX_TRENDING_CATEGORIES,
) -> DataFrame:
    """Return the top named categories by mean trend score, from ``aggregate_segment_totals``."""
    categories = (
        segments.filter("category != ''")
        .groupBy("category")
        .agg(
            F.sum("pairs").alias("product_count"),
            _mean_from_totals("trend").alias("avg_trend_score"),
            _mean_from_totals("score").alias("avg_opportunity_score"),
        )
        .filter(col("product_count") >= min_analyses)
    )
    avg_cols = ("avg_trend_score", "avg_opportunity_score")
    ranked = top(categories, [*map(desc_nulls_last, avg_cols), "category"], limit)
    return ranked.select("category", "place", "product_count", *avg_cols)


def market_report(
    segments: DataFrame, opportunities: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a one-row report: top opportunities, platform ranking, trending categories and summary.

    ``segments`` is the output of ``aggregate_segment_totals``. ``opportunities`` must include the
    overall top opportunities.
    """
    top_opportunities = top(
        opportunities.drop("place"), opportunity_sort_order(), MAX_TOP_OPPORTUNITIES
    )
    rankings = {
        "top_opportunities": top_opportunities.select("place", *OPPORTUNITY_FIELDS),
        "platform_performance": rank_platforms(segments),
        "trending_categories": get_trending_categories(segments),
    }
    opportunities, platforms, categories = (
        ranking.agg(collect_ranked_list(*ranking.drop("place").columns).alias(name))
        for name, ranking in rankings.items()
    )
    return (
        opportunities.unionByName(platforms, allowMissingColumns=True)
        .unionByName(categories, allowMissingColumns=True)
        .agg(*(first(name, ignorenulls=True).alias(name) for name in rankings))
        .select(
            lit(as_of.isoformat()).alias("report_generated"),
            *rankings,
            size("top_opportunities").alias("total_high_opportunities"),
            _first_or_not_available("platform_performance.platform").alias(
                "best_performing_platform"
            ),
            _first_or_not_available("trending_categories.category").alias(
                "top_trending_category"
            ),
        )
    )


def _first_or_not_available(array_col: str) -> Column:
    return coalesce(get(array_col, 0), lit(NOT_AVAILABLE))


def get_category_leaders(
    products: DataFrame, metrics: DataFrame, limit: int = MAX_CATEGORY_LEADERS
) -> DataFrame:
    """Return the top ``limit`` current winners per named category and platform."""
    group_cols = ["category", "platform"]
    current_winners = (
        get_latest_analyses(metrics)
        .filter(is_winner())
        .select("product_id", "opportunity_score")
    )
    winners = checkpoint_df(
        with_product(
            current_winners,
            products.filter("category != ''"),
            *group_cols,
            "title",
            "price",
        )
    )
    winner_counts = winners.groupBy(*group_cols).agg(count("*").alias("group_winners"))
    leaders = top_n_per_group(
        winners, group_cols, [desc("opportunity_score"), "product_id"], limit
    )
    return leaders.join(winner_counts, group_cols).select(
        *group_cols,
        "place",
        "product_id",
        "title",
        "price",
        "opportunity_score",
        "group_winners",
    )


def compute_weekly_category_trends(
    products: DataFrame, metrics: DataFrame, min_analyses: int = MIN_CATEGORY_ANALYSES
) -> DataFrame:
    """Compute each category's weekly mean trend score and rank, with the previous week's values."""
    valid_metrics = metrics.dropna(subset=["date_analyzed", "trend_score"])
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("avg_trend_score"), "category"
    )
    category_window = Window.partitionBy("category").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(category_window) == date_sub(
        "week_start", 7
    )
    return (
        with_product(valid_metrics, products.filter("category != ''"), "category")
        .groupBy("category", week_start(col("date_analyzed")).alias("week_start"))
        .agg(
            count("*").alias("analysis_count"),
            mean(F.sum("trend_score"), count("*")).alias("avg_trend_score"),
        )
        .filter(col("analysis_count") >= min_analyses)
        .withColumn("place", row_number().over(rank_window))
        .withColumns(
            {
                f"previous_{name}": when(
                    is_consecutive_week, lag(name).over(category_window)
                )
                for name in ("avg_trend_score", "place")
            }
        )
    )


def backfill_daily_reports(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute end-of-day snapshots of the platform metrics for every day that has analyses.

    Analyses are reduced to daily deltas per product, which are then summed into running totals.
    Each window partition holds at most one row per day.
    """
    end_of_day_winner_flag = coalesce(max_by(is_winner(), "id").cast("int"), lit(0))
    daily_totals = (
        metrics.dropna(subset=["product_id", "date_analyzed"])
        .groupBy("product_id", "date_analyzed")
        .agg(
            count("*").alias("total_products"),
            count("opportunity_score").alias("score_count"),
            F.sum("opportunity_score").alias("score_total"),
            count_if(is_winner()).alias("high_opportunity_count"),
            end_of_day_winner_flag.alias("wins"),
        )
    )
    previous_winner_flag = lag("wins", 1, 0).over(
        Window.partitionBy("product_id").orderBy("date_analyzed")
    )
    deltas = daily_totals.withColumn(
        "current_winners", col("wins") - previous_winner_flag
    ).drop("wins")

    platform_window = Window.partitionBy("platform").orderBy("date_analyzed")
    measure_cols = deltas.drop("product_id", "date_analyzed").columns
    snapshots = (
        with_product(deltas, products, "platform")
        .groupBy("platform", "date_analyzed")
        .agg(
            *(
                F.sum(F.sum(name)).over(platform_window).alias(name)
                for name in measure_cols
            ),
            lead("date_analyzed").over(platform_window).alias("changes_on"),
        )
    )
    # Forward-fill each snapshot to every report date before the platform's next analysis.
    report_dates = metrics.agg(collect_set("date_analyzed")).scalar()
    effective_dates_sql = (
        "filter(dates, day -> day >= date_analyzed AND nvl(day < changes_on, true))"
    )
    return snapshots.withColumn("dates", report_dates).select(
        explode(F.expr(effective_dates_sql)).alias("report_date"),
        "platform",
        "total_products",
        mean(col("score_total"), col("score_count")).alias("avg_opportunity_score"),
        "high_opportunity_count",
        "current_winners",
    )
