"""Opportunity scoring for products, based on trend, profit, demand and competition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
)

from shelfscout.functions import scores
from shelfscout.functions.replies import extract_score, matched_score_pattern
from shelfscout.operators.competition import count_competitors
from shelfscout.operators.opinions import get_latest_opinions, with_latest_reply
from shelfscout.rules import DEFAULT_RULES, NEUTRAL_SCORE, ScoringRules
from shelfscout.scaling.ordering import add_global_row_number

# Product columns required by scoring and its prompts.
SCORING_INPUT_COLUMNS = (
    "id",
    "title",
    "platform",
    "category",
    "price",
    "sales_count",
    "review_count",
)

TIERS = ("high", "medium", "low")


def with_profit_potential(
    products: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``estimated_margin``, ``estimated_profit`` and the ``profit_potential`` score."""
    profit = scores.estimated_profit(col("price"), col("estimated_margin"))
    score = scores.profit_score(col("estimated_profit"), col("sales_count"), rules)
    return (
        products.withColumn(
            "estimated_margin", scores.estimated_margin(col("platform"), rules)
        )
        .withColumn("estimated_profit", profit)
        .withColumn("profit_potential", score)
    )


def compute_trend_scores(products: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute each product's trend score, with the model reply as its explanation."""
    return with_latest_reply(products, replies, "trend", "explanation").select(
        col("id").alias("product_id"),
        extract_score("explanation").alias("trend_score"),
        matched_score_pattern("explanation").isNull().alias("is_default"),
        "explanation",
    )


def compute_market_demand(
    products: DataFrame, replies: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's model demand score, both raw and adjusted for sales and reviews."""
    demand = scores.demand_score(
        col("model_score"), col("sales_count"), col("review_count"), rules
    )
    return (
        with_latest_reply(products, replies, "demand", "explanation")
        .withColumn("model_score", extract_score("explanation"))
        .withColumn("market_demand", demand)
        .selectExpr("id AS product_id", "model_score", "market_demand", "explanation")
    )


def with_market_position(
    products: DataFrame, catalogue: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the two model-independent score components: competition and profit."""
    return with_profit_potential(count_competitors(products, catalogue, rules), rules)


def combine_components(
    features: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the score and tier from market position, ``trend_opinion`` and ``demand_opinion``."""
    neutral = lit(NEUTRAL_SCORE).cast(scores.SCORE_TYPE)
    demand = scores.demand_score(
        coalesce("demand_opinion", neutral),
        col("sales_count"),
        col("review_count"),
        rules,
    )
    return (
        features.withColumns(
            {"trend_score": coalesce("trend_opinion", neutral), "market_demand": demand}
        )
        .withColumn("opportunity_score", scores.opportunity_score(rules))
        .withColumn("tier", scores.opportunity_tier(col("opportunity_score"), rules))
    )


def score_with_opinions(
    features: DataFrame, replies: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score the output of ``with_market_position`` using each product's latest model replies."""
    return combine_components(
        features.join(get_latest_opinions(replies), "id", "left"), rules
    )


def score_products(
    products: DataFrame,
    catalogue: DataFrame,
    replies: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Add all four score components, ``opportunity_score`` and ``tier`` to ``products``.

    Competitors are counted in ``catalogue``. Missing or unparseable replies score as neutral.
    """
    return score_with_opinions(
        with_market_position(products, catalogue, rules), replies, rules
    )


def with_advice(scored: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the raw text of the model's latest recommendation as ``ai_recommendation``."""
    return with_latest_reply(scored, replies, "recommendation", "ai_recommendation")


def tier_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count scored products, in total and per tier."""
    tier_counts = (
        count_if(col("tier") == tier).alias(f"{tier}_opportunity") for tier in TIERS
    )
    return [count("*").alias("total_analyzed"), *tier_counts]


def summarize_batch(scored: DataFrame) -> DataFrame:
    """Return a single row with the total and per-tier counts of scored products."""
    return scored.agg(*tier_count_aggregates())


def recency_sort_order() -> list[Column]:
    """Return the sort order for analysis and recommendations: newest product first, then id."""
    return [desc_nulls_last("created_at"), asc("id")]


def get_high_tier_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return high-tier products with their recommendations, numbered newest first."""
    high_tier = recommendations.filter("tier = 'high'").select(
        "id",
        "created_at",
        "title",
        "platform",
        "opportunity_score",
        "ai_recommendation",
    )
    return add_global_row_number(high_tier, recency_sort_order(), "place").selectExpr(
        "id AS product_id",
        "place",
        "title",
        "platform",
        "opportunity_score",
        "ai_recommendation AS recommendation",
    )
