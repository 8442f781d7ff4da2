"""Jobs that score products, run model inference and update the score history and keywords."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.inference.batch import (
    ResponseSource,
    LoggedResponseSource,
    batch_inference,
    no_replies,
)
from shelfscout.inference.models import Model
from shelfscout.inference.prompts import render_prompts
from shelfscout.operators import history, keywords, scoring
from shelfscout.operators.matching import without_unrelated_titles
from shelfscout.operators.opinions import OPINION_TASKS
from shelfscout.plans.indexing import stored_rivals
from shelfscout.plans.setup import next_id
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skipping import KeySet
from shelfscout.session import run_concurrently
from shelfscout.sources.layouts import collect_partition_names
from shelfscout.sources.schemas import ANALYSIS_KEY
from shelfscout.sources.tables import create_single_row_df
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse

logger = logging.getLogger(__name__)


def build_history_upsert(
    warehouse: Warehouse,
    results: DataFrame,
    partitions: Sequence[str],
    updates: DataFrame | None = None,
) -> Change:
    """Build an upsert into the score history that overwrites only the given date ``partitions``.

    The change feed receives each result or, if given, all the ``updates`` they were selected from.
    """
    existing = warehouse.table("product_metrics", partitions)
    merged = history.upsert_metrics(
        existing, results, next_id(warehouse, "product_metrics")
    )
    if updates is None:
        updates = results.selectExpr(
            *ANALYSIS_KEY, "result.*", "first_saved_at AS saved_at"
        )
    return Replace(
        "product_metrics",
        merged,
        partitions,
        news=history.join_updates_to_analyses(updates, merged),
    )


def merge_metric_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge a log of completed analyses and return the history with each row's merge outcome."""
    results, first_id, partitions = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_df(history.get_latest_updates(updates)),
        lambda: next_id(warehouse, "product_metrics"),
        lambda: collect_partition_names(updates, "product_metrics"),
    )
    warehouse.commit(build_history_upsert(warehouse, results, partitions, updates))
    return history.label_merge_outcomes(
        warehouse.table("product_metrics"), results, first_id
    )


def _prepare_due_products(
    products: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    replies: ResponseSource,
    limit: int | None,
    rules: ScoringRules,
    rivals: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, ResponseSource]:
    """Return the products due for analysis, with their market position, and a response source.

    With a ``limit``, only their candidate competitors (from ``rivals``) and logged responses are
    shuffled.
    """
    probes = products.select(*scoring.SCORING_INPUT_COLUMNS, "created_at")
    if limit is None:
        due_products = history.find_due_products(probes, metrics, as_of).select(
            *probes.columns
        )
        return scoring.with_market_position(due_products, products, rules), replies
    due_products = history.find_newest_due_products(
        probes, metrics, as_of, limit
    ).select(*probes.columns)
    if isinstance(replies, LoggedResponseSource):
        replies = LoggedResponseSource(
            KeySet(due_products, "id").rows_of(replies.log, "product_id")
        )
    return (
        scoring.with_market_position(due_products, rivals(due_products), rules),
        replies,
    )


def _materialize_for_inference(
    replies: ResponseSource, products: DataFrame
) -> DataFrame:
    """Checkpoint products for live inference, which reads them repeatedly; log replay never does."""
    skips_inference = replies is no_replies or isinstance(replies, LoggedResponseSource)
    return products if skips_inference else checkpoint_df(products)


def _score_with_replies(
    market_positions: DataFrame, replies: ResponseSource, rules: ScoringRules
) -> DataFrame:
    market_positions = _materialize_for_inference(replies, market_positions)
    return scoring.score_with_opinions(
        market_positions, replies(market_positions, OPINION_TASKS), rules
    )


def score_and_advise(
    market_positions: DataFrame,
    replies: ResponseSource,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score products that have a market position, add recommendations and checkpoint the result.

    Inference runs twice: first for trend and demand, then for recommendations based on the scores.
    """
    scored = _materialize_for_inference(
        replies, _score_with_replies(market_positions, replies, rules)
    )
    return checkpoint_df(
        scoring.with_advice(scored, replies(scored, ["recommendation"]))
    )


def score_due_products(
    products: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    replies: ResponseSource,
    limit: int | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score products due for analysis (or the newest ``limit``) against the full catalogue."""
    rivals = partial(without_unrelated_titles, products)
    due_products, replies = _prepare_due_products(
        products, metrics, as_of, replies, limit, rules, rivals
    )
    return _score_with_replies(due_products, replies, rules)


def _prepare_merge(warehouse: Warehouse) -> None:
    """Run the history merge steps that do not depend on the scoring results."""
    warehouse.partition("product_metrics")
    next_id(warehouse, "product_metrics")


def build_analysis_changes(
    warehouse: Warehouse,
    as_of: datetime,
    replies: ResponseSource,
    limit: int | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> tuple[list[Change], dict[str, int]]:
    """Analyze the due products and return the uncommitted changes and the counts per tier."""
    tables = warehouse.table("products"), warehouse.table("product_metrics")
    rivals = partial(stored_rivals, warehouse)
    prepare_inputs = partial(
        _prepare_due_products, *tables, as_of, replies, limit, rules, rivals
    )
    analyzed, _ = run_concurrently(
        warehouse.spark,
        lambda: score_and_advise(*prepare_inputs(), rules),
        lambda: _prepare_merge(warehouse),
    )
    results = history.to_analysis_results(analyzed, timestamp_ntz_literal(as_of))
    history_upsert, tier_counts, recommendations = run_concurrently(
        warehouse.spark,
        lambda: build_history_upsert(warehouse, results, [str(as_of.date())]),
        lambda: scoring.summarize_batch(analyzed).first().asDict(),
        lambda: scoring.get_high_tier_recommendations(analyzed),
    )
    count_columns = {
        name: lit(count).cast("bigint") for name, count in tier_counts.items()
    }
    outputs = {
        "analysis_summaries": create_single_row_df(warehouse.spark, **count_columns),
        "analysis_log": analyzed.selectExpr("id AS product_id", "platform", "tier"),
        "high_tier_recommendations": recommendations,
    }
    timestamped = (
        df.withColumn("analyzed_at", timestamp_ntz_literal(as_of))
        for df in outputs.values()
    )
    return [history_upsert, *map(Append, outputs, timestamped)], tier_counts


def _read_recorded_tier_counts(
    warehouse: Warehouse, as_of: datetime
) -> dict[str, int] | None:
    if not warehouse.has("analysis_summaries"):
        return None
    summaries = warehouse.table("analysis_summaries").filter(
        col("analyzed_at") == timestamp_ntz_literal(as_of)
    )
    summary = summaries.drop("analyzed_at").first()
    return summary and summary.asDict()


def analyze_due_products(
    warehouse: Warehouse,
    as_of: datetime,
    replies: ResponseSource,
    limit: int | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Generate scores and recommendations for the due products and upsert them atomically.

    Besides ``product_metrics``, writes tier counts to ``analysis_summaries``, analyzed products
    to ``analysis_log`` and high-tier products to ``high_tier_recommendations``.
    Idempotent for a given ``as_of``: a rerun changes nothing and returns the same counts.
    """
    if tier_counts := _read_recorded_tier_counts(warehouse, as_of):
        return tier_counts
    changes, tier_counts = build_analysis_changes(
        warehouse, as_of, replies, limit, rules
    )
    warehouse.commit(*changes)
    logger.info("Analysis at %s: %s", as_of, tier_counts)
    return tier_counts


def recommend_products(
    warehouse: Warehouse,
    opinion_source: ResponseSource,
    model: Model,
    occasion: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Score the full catalogue and write model recommendations to ``product_recommendations``.

    Responses are stored unparsed; a failed call stores an error message instead.
    """
    products = warehouse.table("products").select(*scoring.SCORING_INPUT_COLUMNS)
    scored = checkpoint_df(
        scoring.score_products(
            products, products, opinion_source(products, OPINION_TASKS), rules
        )
    )
    prompts = render_prompts(scored, ["recommendation"], keep=["opportunity_score"])
    recommendations = batch_inference(warehouse, prompts, model, occasion).selectExpr(
        "product_id", "opportunity_score", "response AS ai_recommendation", "error_text"
    )
    warehouse.commit(Replace("product_recommendations", recommendations))


def analyze_keywords(warehouse: Warehouse, replies: ResponseSource) -> None:
    """Write every product's keyword lists and commercial value to ``product_keywords``."""
    products = warehouse.table("products")
    product_keywords = keywords.build_keyword_analysis(
        products, replies(products, ["keywords"])
    )
    warehouse.commit(Replace("product_keywords", product_keywords))


def refresh_keywords(
    warehouse: Warehouse, replies: ResponseSource, as_of: datetime
) -> DataFrame:
    """Upsert primary keywords into ``keywords`` and return the table with each row's outcome."""
    products = warehouse.table("products")
    phrases = checkpoint_df(
        keywords.aggregate_title_phrases(products, replies(products, ["keywords"]))
    )
    first_id = next_id(warehouse, "keywords")
    merged = keywords.upsert_keywords(
        warehouse.table("keywords"), phrases, first_id, as_of
    )
    warehouse.commit(Replace("keywords", merged))
    return keywords.label_upsert_outcomes(
        warehouse.table("keywords"), phrases, first_id
    )
