"""Scoring rules implemented as exact decimal column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, lower, when

from shelfscout.rules import (
    DEFAULT_RULES,
    MAX_SCORE,
    NEUTRAL_SCORE,
    ScoringRules,
    ScoreBands,
)

SCORE_TYPE = "decimal(5,2)"


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def _points_by_threshold(amount: Column, bands: ScoreBands, default: int = 0) -> Column:
    return case_when(
        ((amount > threshold, points) for threshold, points in bands), default
    )


def _lookup_by_name(
    name: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    return case_when(((name == key, value) for key, value in mapping.items()), default)


def _cap_score(points: Column) -> Column:
    return least(points, lit(MAX_SCORE)).cast(SCORE_TYPE)


def estimated_margin(platform: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return the estimated seller margin for a platform, as a fraction of the price."""
    return _lookup_by_name(lower(platform), rules.margins, rules.other_margin)


def estimated_profit(price: Column, margin: Column) -> Column:
    """Estimate the profit per sale in the price's currency. A null price is treated as 0."""
    return (coalesce(price, lit(0)) * margin).cast("decimal(14,4)")


def profit_score(
    profit: Column, sales: Column, rules: ScoringRules = DEFAULT_RULES
) -> Column:
    """Score the profit per sale, with a boost for sales volume."""
    base_score = _points_by_threshold(
        profit, rules.profit_points, rules.least_profit_points
    )
    return _cap_score(
        base_score + _points_by_threshold(sales, rules.profit_sales_boost)
    )


def demand_score(
    model_score: Column,
    sales: Column,
    reviews: Column,
    rules: ScoringRules = DEFAULT_RULES,
) -> Column:
    """Return the model's demand score, boosted by sales and review counts."""
    boost = _points_by_threshold(
        sales, rules.demand_sales_boost
    ) + _points_by_threshold(reviews, rules.demand_review_boost)
    return _cap_score(model_score + boost)


def competition_level(
    competitor_count: Column, rules: ScoringRules = DEFAULT_RULES
) -> Column:
    """Map a competitor count to a competition level."""
    levels = sorted(rules.level_floors, key=rules.level_floors.get, reverse=True)
    return case_when(
        (competitor_count >= rules.level_floors[level], level) for level in levels
    )


def competition_score(level: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Map a competition level to a standalone score; less competition scores higher."""
    return _lookup_by_name(level, rules.level_scores).cast(SCORE_TYPE)


def opportunity_score(
    rules: ScoringRules = DEFAULT_RULES, without: str | None = None
) -> Column:
    """Compute the weighted mean of the component scores, rounded half up to two decimals.

    Reads the columns ``trend_score``, ``profit_potential``, ``market_demand`` and
    ``competition_level``; a null component or unknown level gets the neutral score. ``without``
    names a component to exclude.
    """
    components = {
        "trend": col("trend_score"),
        "profit": col("profit_potential"),
        "demand": col("market_demand"),
        "competition": _lookup_by_name(col("competition_level"), rules.level_worth),
    }
    weights = {
        name: weight for name, weight in rules.weights.items() if name != without
    }
    weighted_sum = sum(
        coalesce(components[name].cast(SCORE_TYPE), lit(NEUTRAL_SCORE)) * weight
        for name, weight in weights.items()
    )
    total_weight = sum(weights.values())
    return (weighted_sum if total_weight == 1 else weighted_sum / total_weight).cast(
        SCORE_TYPE
    )


def opportunity_tier(score: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Classify a score as 'high', 'medium' or 'low', or 'unscored' if it is null."""
    return (
        when(score >= rules.high_tier, "high")
        .when(score >= rules.medium_tier, "medium")
        .when(score.isNotNull(), "low")
        .otherwise("unscored")
    )
