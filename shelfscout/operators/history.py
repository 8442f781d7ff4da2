"""Score history operators: due products, latest analyses, score trends and result upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from shelfscout.functions import scores
from shelfscout.functions.replies import extract_verdict
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators.scoring import recency_sort_order
from shelfscout.rules import DEFAULT_RULES, STALE_AFTER, ScoringRules
from shelfscout.scaling.ordering import (
    add_global_row_number,
    add_group_window_columns,
    slice_skewed_groups,
    top,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import first_per_group, lookup
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.schemas import ANALYSIS_KEY
from shelfscout.sources.tables import conform_to_schema

# Columns overwritten when a new analysis matches a stored one on product and day.
RESULT_COLUMNS = (
    "trend_score",
    "competition_level",
    "profit_potential",
    "market_demand",
    "ai_recommendation",
    "opportunity_score",
)

# A size-limited run first checks the newest products, up to this multiple of the batch size.
OVERFETCH_FACTOR = 20
MAX_OVERFETCH_ROWS = 100_000


def with_product(rows: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Join the given product columns on ``product_id``, dropping rows with no matching product."""
    return rows.join(products.selectExpr("id AS product_id", *columns), "product_id")


def find_due_products(
    products: DataFrame, metrics: DataFrame, as_of: datetime, latest_only: bool = False
) -> DataFrame:
    """Return the products that were never analysed or have a stale analysis.

    Adds ``reason``, ``last_analyzed_at`` and ``due_by_latest``. Any stale analysis makes a product
    due, even if it also has a fresh one, unless ``latest_only`` is set.
    """
    analysis_stats = metrics.groupBy(col("product_id").alias("id")).agg(
        F.min("created_at").alias("first_analyzed_at"),
        F.max("created_at").alias("last_analyzed_at"),
        count("*").alias("analyses"),
    )
    never_analyzed = col("analyses").isNull()
    stale_cutoff = timestamp_ntz_literal(as_of - STALE_AFTER)
    due_products = (
        products.join(analysis_stats, "id", "left")
        .filter(never_analyzed | (col("first_analyzed_at") < stale_cutoff))
        .withColumns(
            {
                "reason": when(never_analyzed, "never").otherwise("stale"),
                "due_by_latest": never_analyzed
                | (col("last_analyzed_at") < stale_cutoff).eqNullSafe(True),
            }
        )
        .drop("first_analyzed_at", "analyses")
    )
    return due_products.filter("due_by_latest") if latest_only else due_products


def select_next_analysis_batch(due_products: DataFrame, size: int = 100) -> DataFrame:
    """Return the ``size`` newest due products, for a run with a limit on model calls."""
    return top(due_products, recency_sort_order(), size)


def find_newest_due_products(
    products: DataFrame, metrics: DataFrame, as_of: datetime, size: int
) -> DataFrame:
    """Return the checkpointed result of ``select_next_analysis_batch`` over all due products.

    The newest products nearly always fill the batch, in which case neither table is shuffled.
    """
    if (overfetch_rows := size * OVERFETCH_FACTOR) <= MAX_OVERFETCH_ROWS:
        candidates = checkpoint_df(
            products.orderBy(*recency_sort_order()).limit(overfetch_rows)
        )
        candidate_metrics = KeySet(candidates, "id").rows_of(metrics, "product_id")
        batch = checkpoint_df(
            select_next_analysis_batch(
                find_due_products(candidates, candidate_metrics, as_of), size
            )
        )
        if batch.count() == size:
            return batch
    return checkpoint_df(
        select_next_analysis_batch(find_due_products(products, metrics, as_of), size)
    )


def get_latest_analyses(metrics: DataFrame) -> DataFrame:
    """Return each product's latest analysis. Null timestamps rank oldest; ties go to the highest id."""
    latest_first = [desc_nulls_last("created_at"), desc("id")]
    return first_per_group(
        metrics.filter("product_id IS NOT NULL"), ["product_id"], latest_first
    )


def _with_position_and_previous_score(metrics: DataFrame) -> DataFrame:
    """Add each analysis's ``position`` in its product's history and the ``previous`` score."""
    analyses = metrics.filter("product_id IS NOT NULL").select(
        "id", *ANALYSIS_KEY, "opportunity_score", "created_at"
    )
    sliced = slice_skewed_groups(analyses, ["product_id"], ["created_at", "id"])
    return add_group_window_columns(
        sliced, ["product_id"], neighbours=["opportunity_score"]
    )


def build_product_history(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each analysis with its product, sequence number and change from the previous score."""
    product_columns = ("title", "platform", "category", "price")
    return with_product(
        _with_position_and_previous_score(metrics), products, *product_columns
    ).selectExpr(
        "id AS metric_id",
        "product_id",
        *product_columns,
        "date_analyzed",
        "opportunity_score",
        "CAST(position AS INT) AS analysis_number",
        "opportunity_score - previous.opportunity_score AS score_change",
    )


def count_tier_transitions(
    products: DataFrame, metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count tier transitions between each product's consecutive analyses, per platform."""
    previous_score = col("previous.opportunity_score")
    current_score = col("opportunity_score")
    product_transitions = (
        _with_position_and_previous_score(
            metrics.dropna(subset=["opportunity_score", "created_at"])
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            "product_id",
            scores.opportunity_tier(previous_score, rules).alias("from_tier"),
            scores.opportunity_tier(current_score, rules).alias("to_tier"),
        )
        .agg(
            count("*").alias("moves"),
            F.sum(current_score - previous_score).alias("change"),
        )
    )
    from_tier_total = F.sum("transition_count").over(
        Window.partitionBy("platform", "from_tier")
    )
    return (
        with_product(product_transitions, products, "platform")
        .groupBy("platform", "from_tier", "to_tier")
        .agg(
            expr("sum(moves) AS transition_count"),
            expr("count(*) AS product_count"),
            expr("CAST(sum(change) / sum(moves) AS DECIMAL(10,6)) AS avg_score_change"),
        )
        .withColumn("from_share", col("transition_count") / from_tier_total)
    )


def rescore_history(
    metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute every stored score from its stored components, without calling the model again."""
    return metrics.withColumn("new_score", scores.opportunity_score(rules)).select(
        col("id").alias("metric_id"),
        col("opportunity_score").alias("stored_score"),
        "new_score",
        scores.opportunity_tier(col("new_score"), rules).alias("tier"),
        expr("new_score - opportunity_score AS score_change"),
    )


def compute_weight_sensitivity(
    products: DataFrame, metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count products by base tier and new tier when each score component is excluded in turn."""
    leave_one_out_scores = create_map(
        *(
            map_arg
            for component in rules.weights
            for map_arg in (
                lit(component),
                scores.opportunity_score(rules, without=component),
            )
        )
    )
    return (
        with_product(get_latest_analyses(metrics), products)
        .withColumn("base_score", scores.opportunity_score(rules))
        .select(
            "base_score",
            explode(leave_one_out_scores).alias("dropped_component", "new_score"),
        )
        .groupBy(
            "dropped_component",
            scores.opportunity_tier(col("base_score"), rules).alias("base_tier"),
            scores.opportunity_tier(col("new_score"), rules).alias("new_tier"),
        )
        .agg(count("*").alias("product_count"))
    )


def summarize_recommendation_verdicts(
    metrics: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distribution of stored recommendation verdicts within each score tier."""
    tier_total = F.sum("analysis_count").over(Window.partitionBy("tier"))
    return (
        metrics.groupBy(
            scores.opportunity_tier(col("opportunity_score"), rules).alias("tier"),
            extract_verdict("ai_recommendation").alias("verdict"),
        )
        .agg(count("*").alias("analysis_count"))
        .withColumn("tier_share", col("analysis_count") / tier_total)
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest ``result`` and the ``first_saved_at`` timestamp per product and day.

    Late-arriving and duplicate rows are handled, and the input may be a streaming DataFrame.
    """
    return updates.groupBy(*ANALYSIS_KEY).agg(
        max_by(struct(*RESULT_COLUMNS), struct("saved_at", "update_id")).alias(
            "result"
        ),
        F.min("saved_at").alias("first_saved_at"),
    )


def get_latest_updates_incremental(
    updates: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    """Compute ``get_latest_updates`` incrementally, adding each latest update's ``version``.

    ``previous_state`` is this function's output for earlier batches, without ``result``. Where an
    update from those batches is still the latest, ``result`` is null because it is already stored.
    """
    candidates = updates.select(
        *ANALYSIS_KEY,
        struct("saved_at", "update_id").alias("version"),
        col("saved_at").alias("first_saved_at"),
        struct(*RESULT_COLUMNS).alias("result"),
    )
    if previous_state is not None:
        candidates = candidates.unionByName(previous_state, allowMissingColumns=True)
    return candidates.groupBy(*ANALYSIS_KEY).agg(
        F.max("version").alias("version"),
        F.min("first_saved_at").alias("first_saved_at"),
        max_by("result", struct("version", isnull("result"))).alias("result"),
    )


def join_updates_to_analyses(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Join updates, or other scores with a ``saved_at``, to the analyses they were merged into."""
    analysis_ids = history.groupBy(*ANALYSIS_KEY).agg(F.min("id").alias("id"))
    renamed_updates = updates.withColumnRenamed("saved_at", "created_at")
    return conform_to_schema(
        lookup(renamed_updates, analysis_ids, ANALYSIS_KEY, "inner"), "scorings"
    )


def to_analysis_results(scored_products: DataFrame, saved_at: Column) -> DataFrame:
    """Convert scored products with recommendations to the ``get_latest_updates`` output schema."""
    return scored_products.select(
        col("id").alias("product_id"),
        saved_at.cast("date").alias("date_analyzed"),
        struct(*RESULT_COLUMNS).alias("result"),
        saved_at.alias("first_saved_at"),
    )


def build_new_analyses(results: DataFrame, first_id: int) -> DataFrame:
    """Build the rows to insert for results whose product and day are not yet in the history."""
    rows = results.selectExpr(*ANALYSIS_KEY, "result.*", "first_saved_at AS created_at")
    numbered_rows = add_global_row_number(
        rows, ["created_at", *ANALYSIS_KEY], "id", start=first_id
    )
    return conform_to_schema(numbered_rows, "product_metrics")


def upsert_metrics(
    metrics: DataFrame,
    results: DataFrame,
    first_id: int,
    backdate_from_id: int | None = None,
) -> DataFrame:
    """Upsert one result per product and day, and return the merged history.

    Every matching row has its result columns overwritten, even by nulls, and keeps its other
    columns. Unmatched results are inserted with ids starting at ``first_id``. Rows with an id of at
    least ``backdate_from_id`` also have ``created_at`` set to ``first_saved_at`` if that is earlier.
    A stream passes the first id it assigned, because a day's earliest update may arrive last.
    """
    update_exprs = {
        name: expr(f"IF(result IS NULL, {name}, result.{name})")
        for name in RESULT_COLUMNS
    }
    if backdate_from_id is not None:
        update_exprs["created_at"] = when(
            col("id") >= backdate_from_id, least("created_at", "first_saved_at")
        ).otherwise(col("created_at"))
    updated_metrics = lookup(metrics, results, ANALYSIS_KEY).withColumns(update_exprs)
    existing_keys = metrics.select(*ANALYSIS_KEY).distinct()
    unmatched = results.filter("result IS NOT NULL").join(
        existing_keys, ANALYSIS_KEY, "left_anti"
    )
    return conform_to_schema(updated_metrics, "product_metrics").union(
        build_new_analyses(unmatched, first_id)
    )


def label_merge_outcomes(
    history: DataFrame, results: DataFrame, first_id: int
) -> DataFrame:
    """Label each row of a merged history 'inserted', 'updated' or 'kept', with its ``old_id``."""
    upserted_keys = results.select(*ANALYSIS_KEY, lit(True).alias("touched"))
    is_new = col("id") >= first_id
    return lookup(history, upserted_keys, ANALYSIS_KEY).select(
        *ANALYSIS_KEY,
        when(~is_new, col("id")).alias("old_id"),
        when(is_new, "inserted")
        .when(col("touched"), "updated")
        .otherwise("kept")
        .alias("outcome"),
        *(name for name in history.columns if name not in ("id", *ANALYSIS_KEY)),
    )
