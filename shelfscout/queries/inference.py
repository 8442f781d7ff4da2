"""Queries that run language model inference on products and parse the responses."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscout.inference import batch, prompts
from shelfscout.inference.dry_run import (
    DRY_RUN_ADVISER,
    DRY_RUN_SCORER,
    with_simulated_timeouts,
)
from shelfscout.inference.models import Model
from shelfscout.operators import history, keywords, opinions, scoring
from shelfscout.plans import analysis, rescoring
from shelfscout.queries.snapshot import AS_OF, Snapshot
from shelfscout.scaling.skew import ensure_min_partitions

RETRY_ATTEMPTS = 3


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render all four prompts for every product."""
    snapshot = Snapshot(spark, folder)
    products = snapshot["products"].select(*scoring.SCORING_INPUT_COLUMNS)
    scored = scoring.score_products(products, products, snapshot["model_replies"])
    recommendation_prompts = prompts.render_prompts(scored, ["recommendation"])
    return prompts.render_prompts(
        snapshot["products"], prompts.TASKS_WITHOUT_SCORES
    ).union(recommendation_prompts)


def batch_inference(
    spark: SparkSession, folder: str, model: Model = DRY_RUN_SCORER
) -> DataFrame:
    """Return the model's response or error for each product's trend, demand and keyword prompts."""
    snapshot = Snapshot(spark, folder)
    rendered_prompts = prompts.render_prompts(
        ensure_min_partitions(snapshot["products"]), prompts.TASKS_WITHOUT_SCORES
    )
    responses = batch.batch_inference(snapshot.warehouse(), rendered_prompts, model)
    return responses.select("product_id", "task", "response", "error_text")


def product_recommendations(
    spark: SparkSession, folder: str, model: Model = DRY_RUN_ADVISER
) -> DataFrame:
    """Return the model's recommendation or error for every scored product."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    analysis.recommend_products(
        warehouse, snapshot.replies(), model, occasion=str(AS_OF.date())
    )
    return warehouse.table("product_recommendations")


def live_model_analysis(
    spark: SparkSession, folder: str, model: Model, as_of: datetime = AS_OF
) -> DataFrame:
    """Analyse due products with a live model: trend and demand first, then recommendations.

    ``model`` should be a real model, such as ``chat_endpoint(url, name)``.
    """
    warehouse = Snapshot(spark, folder).warehouse("products", "product_metrics")
    response_source = batch.live_response_source(warehouse, model, lambda: as_of)
    analysis.analyze_due_products(warehouse, as_of, response_source)
    product_tiers = warehouse.table("analysis_log").select("product_id", "tier")
    results = warehouse.table("product_metrics").filter(
        col("date_analyzed") == as_of.date()
    )
    return (
        results.select("product_id", *history.RESULT_COLUMNS)
        .distinct()
        .join(product_tiers, "product_id")
        .withColumn("model_name", lit(model.name))
    )


def retry_failed_calls(
    spark: SparkSession,
    folder: str,
    model: Model | None = None,
    attempts: int = RETRY_ATTEMPTS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Retry the model calls that never succeeded and return the scores before and after.

    If ``model`` is omitted, the dry-run models respond after a few simulated timeouts.
    """
    scorer, adviser = (
        replace(model or with_simulated_timeouts(dry_run_model), attempts=attempts)
        for dry_run_model in (DRY_RUN_SCORER, DRY_RUN_ADVISER)
    )
    warehouse = Snapshot(spark, folder).warehouse("products", "model_replies")
    return rescoring.retry_failed_calls(warehouse, scorer, as_of, adviser)


def reply_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the score from each trend or demand response."""
    return opinions.extract_reply_scores(
        ensure_min_partitions(Snapshot(spark, folder)["model_replies"])
    )


def reply_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the primary, secondary and long-tail phrases from each keyword response."""
    return keywords.extract_reply_keywords(Snapshot(spark, folder)["model_replies"])


def reply_commercial_values(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the commercial value from each keyword response."""
    return keywords.extract_commercial_values(Snapshot(spark, folder)["model_replies"])


def model_reply_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed calls, repeated calls and unparseable scores per task and day."""
    return opinions.summarize_reply_health(Snapshot(spark, folder)["model_replies"])


def recommendation_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the verdicts in stored recommendations with the tiers of the stored scores."""
    return history.summarize_recommendation_verdicts(
        Snapshot(spark, folder)["product_metrics"]
    )


def keyword_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's keywords and commercial value."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("products")
    analysis.analyze_keywords(warehouse, snapshot.replies())
    return warehouse.table("product_keywords")


def refresh_keywords(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the products' primary keywords and return all tracked keywords."""
    snapshot = Snapshot(spark, folder)
    return analysis.refresh_keywords(
        snapshot.warehouse("products", "keywords"), snapshot.replies(), as_of
    )
