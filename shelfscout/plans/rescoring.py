"""Jobs that rescore products outside the regular schedule when their scoring inputs change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, when

from shelfscout.functions import scores
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.inference.batch import (
    RESPONSE_LOG_TABLE,
    ResponseSource,
    batch_inference_with_attempts,
    build_log_append,
)
from shelfscout.inference.models import Model
from shelfscout.inference.prompts import TASKS, TASKS_WITHOUT_SCORES, render_prompts
from shelfscout.operators import history, scoring
from shelfscout.operators.competition import cap_competitor_count, count_competitors
from shelfscout.operators.opinions import find_unanswered_tasks
from shelfscout.plans.analysis import score_and_advise, build_history_upsert
from shelfscout.plans.indexing import lookup_competitors_with_inserts, stored_rivals
from shelfscout.plans.ingest import (
    IMPORTED_LISTINGS,
    split_exports_by_validity,
    build_storage_changes,
)
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import first_per_group
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.warehouse import Append, Warehouse

_RETRY_PROGRESS_KEY = "retry_failed_calls"


def _find_affected_products(
    warehouse: Warehouse, inserted: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return new products and existing ones whose competition level changes, with updated counts.

    Existing products are first matched against the inserted ones only. Those that gain a competitor
    then get a full recount, and their previous count is that total minus the competitors gained.
    """
    existing = warehouse.table("products").select(*scoring.SCORING_INPUT_COLUMNS)
    with_new_competitors = count_competitors(existing, inserted, rules).filter(
        "match_count > 0"
    )
    candidates = checkpoint_df(
        with_new_competitors.selectExpr(
            *existing.columns, "id AS old_id", "match_count AS gained"
        ).unionByName(
            inserted.select(*existing.columns, "export_id"), allowMissingColumns=True
        )
    )
    previous_level = scores.competition_level(
        cap_competitor_count(expr("match_count - gained"), rules), rules
    )
    return (
        count_competitors(
            candidates,
            lookup_competitors_with_inserts(warehouse, candidates, inserted),
            rules,
        )
        .withColumn("level_before", when(col("old_id").isNotNull(), previous_level))
        .filter("level_before IS DISTINCT FROM competition_level")
    )


def import_and_rescore(
    warehouse: Warehouse,
    exports: DataFrame,
    as_of: datetime,
    replies: ResponseSource,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert the new offers in ``exports`` and rescore the affected products.

    Affected products are the new ones and any existing ones whose competition level changes, even
    if they are not due for analysis. The catalogue, the score history and the ``rejected_exports``
    quarantine table are updated atomically, and reimporting the same lines is a no-op. Returns the
    rows appended to the ``import_rescorings`` log.
    """
    listings, rejected = split_exports_by_validity(exports)
    changes, inserted = build_storage_changes(
        warehouse, listings, IMPORTED_LISTINGS, timestamp_ntz_literal(as_of)
    )
    scoring_inputs = scoring.with_profit_potential(
        _find_affected_products(warehouse, inserted, rules), rules
    )
    scored = score_and_advise(scoring_inputs, replies, rules)
    rescoring_log = scored.select(
        col("id").alias("product_id"),
        *("title", "platform", "old_id", "export_id", "level_before"),
        *("competitor_count", "competition_level", "opportunity_score", "tier"),
        timestamp_ntz_literal(as_of).alias("imported_at"),
    )
    warehouse.commit(
        *changes,
        warehouse.append_once("rejected_exports", rejected, ["export_id"]),
        build_history_upsert(
            warehouse,
            history.to_analysis_results(scored, timestamp_ntz_literal(as_of)),
            [str(as_of.date())],
        ),
        Append("import_rescorings", rescoring_log),
    )
    return rescoring_log


def retry_failed_calls(
    warehouse: Warehouse,
    model: Model,
    as_of: datetime,
    adviser: Model | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Retry the model calls in ``model_replies`` that never received a response.

    Each prompt gets up to ``model.attempts`` attempts, all of which are logged. Recommendations use
    ``adviser`` if provided and are requested last, so that they reflect the recovered scores.
    Rerunning with the same ``as_of`` resumes the job without duplicating calls or log entries.

    Returns one row per product and task with its ``attempts``, the final attempt's ``response`` or
    ``error_text``, and the product's ``score_before`` and ``score_after``.
    """
    run_state = warehouse.progress(_RETRY_PROGRESS_KEY)
    if run_state is None or run_state["as_of"] != as_of.isoformat():
        first_id = warehouse.next_id({RESPONSE_LOG_TABLE: "reply_id"})
        run_state = {"as_of": as_of.isoformat(), "first_id": first_id, "tasks": []}
    is_prior_call = col("reply_id") < run_state["first_id"]
    prior_calls = warehouse.table(RESPONSE_LOG_TABLE).filter(is_prior_call)
    unanswered_tasks = checkpoint_df(find_unanswered_tasks(prior_calls, TASKS))
    product_ids = KeySet(unanswered_tasks, "product_id")
    products = checkpoint_df(product_ids.rows_of(warehouse.table("products"), "id"))
    scoring_inputs = checkpoint_df(
        scoring.with_market_position(
            products, stored_rivals(warehouse, products), rules
        )
    )

    def read_response_log() -> DataFrame:
        return product_ids.rows_of(warehouse.table(RESPONSE_LOG_TABLE), "product_id")

    def retry_tasks(
        prompt_inputs: DataFrame, tasks: Sequence[str], task_model: Model
    ) -> None:
        if set(tasks) <= set(run_state["tasks"]):
            return
        prompts = render_prompts(prompt_inputs, tasks).join(
            unanswered_tasks, ["product_id", "task"], "semi"
        )
        attempts = batch_inference_with_attempts(
            warehouse, checkpoint_df(prompts), task_model, f"retry at {as_of}"
        )
        updated_state = {**run_state, "tasks": sorted({*TASKS_WITHOUT_SCORES, *tasks})}
        warehouse.commit(
            build_log_append(warehouse, attempts, as_of),
            progress={_RETRY_PROGRESS_KEY: updated_state},
        )

    def compute_scores(replies: DataFrame, score_column: str) -> DataFrame:
        scored = scoring.score_with_opinions(scoring_inputs, replies, rules)
        return scored.selectExpr(
            "id AS product_id", f"opportunity_score AS {score_column}"
        )

    retry_tasks(scoring_inputs, TASKS_WITHOUT_SCORES, model)
    retry_tasks(
        scoring.score_with_opinions(scoring_inputs, read_response_log(), rules),
        ["recommendation"],
        adviser or model,
    )

    call_keys = ["product_id", "task"]
    retry_attempts = (
        read_response_log()
        .filter(~is_prior_call & (col("replied_at") == timestamp_ntz_literal(as_of)))
        .join(unanswered_tasks, call_keys)
    )
    return (
        retry_attempts.groupBy(*call_keys)
        .agg(count("*").cast("int").alias("attempts"))
        .join(first_per_group(retry_attempts, call_keys, [desc("reply_id")]), call_keys)
        .select(*call_keys, "attempts", "response", "error_text")
        .join(
            compute_scores(read_response_log().filter(is_prior_call), "score_before"),
            "product_id",
        )
        .join(compute_scores(read_response_log(), "score_after"), "product_id")
    )
