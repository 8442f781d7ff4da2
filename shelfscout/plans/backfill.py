"""Backfill the catalogue and score history to match what the scheduled runs would have produced.

Runs are not replayed sequentially. Each product is assigned to the first run that observed it, its
age determines which later runs rescore it, and a running total gives its competitor count at each
run. The archive is therefore read once and titles are matched once, regardless of the run count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lag,
    lit,
    struct,
)

from shelfscout.functions.times import timestamp_ntz_literal, seconds_between, utc_now
from shelfscout.inference.batch import no_replies
from shelfscout.operators import history, scoring, searches
from shelfscout.operators.competition import count_competitors_over_time
from shelfscout.operators.listings import validate_listings
from shelfscout.operators.opinions import OPINION_TASKS
from shelfscout.plans.ingest import ListingSource, build_storage_changes
from shelfscout.plans.research import workflow_id
from shelfscout.plans.setup import load_research_tables, next_id
from shelfscout.rules import (
    DEFAULT_RULES,
    SCHEDULE,
    STALE_AFTER,
    PRESET_PLANS,
    Recurrence,
    ScoringRules,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.sources.schemas import ANALYSIS_KEY
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Replace, Warehouse

ARCHIVED_LISTINGS = ListingSource(
    ["step", *searches.RUN_ARRIVAL], "rejected_archived_listings"
)


def _build_runs_table(
    spark: SparkSession, run_times: Mapping[str, Sequence[datetime]]
) -> DataFrame:
    """Build one row per run, numbered chronologically by ``step``. The schedule bounds the size."""
    sorted_runs = sorted(
        (run_at, preset) for preset in run_times for run_at in run_times[preset]
    )
    columns = {
        "step": pa.array(range(len(sorted_runs)), pa.int32()),
        "run_at": pa.array(
            [run_at.isoformat() for run_at, _ in sorted_runs], pa.string()
        ),
        "preset": pa.array([preset for _, preset in sorted_runs], pa.string()),
        "workflow_id": pa.array(
            [workflow_id(run_at) for run_at, _ in sorted_runs], pa.string()
        ),
    }
    for name in ("keywords", "categories"):
        inputs = [getattr(PRESET_PLANS[preset], name) for _, preset in sorted_runs]
        columns[name] = pa.array(inputs, pa.list_(pa.string()))
    runs = spark.createDataFrame(pa.table(columns))
    return runs.withColumn("run_at", col("run_at").cast("timestamp_ntz"))


def _collect_preset_listings(
    pages: DataFrame, preset: str, run_times: Sequence[datetime], period: timedelta
) -> DataFrame:
    """Collect a preset's listings, assigning each to the first run at or after its fetch time."""
    first_run_at = timestamp_ntz_literal(run_times[0] if run_times else datetime.min)
    elapsed_seconds = seconds_between(
        first_run_at, greatest("fetched_at", first_run_at)
    )
    run_index = ceil(elapsed_seconds / int(period.total_seconds())).cast("int")
    run_pages = pages.filter(run_index < len(run_times)).withColumn(
        "run_at", first_run_at + run_index * lit(period)
    )
    listings = searches.collect_listings(run_pages, PRESET_PLANS[preset], "run_at")
    return listings.withColumn("preset", lit(preset))


def _build_analyses(
    products: DataFrame, runs: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Score each product at its first run and at every run where that first analysis is stale."""
    all_runs = runs.agg(collect_list(struct("step", "run_at"))).scalar()
    is_due = (col("step") == col("own")) | (
        col("created_at") < col("run_at") - STALE_AFTER
    )
    probes = products.selectExpr(
        *scoring.SCORING_INPUT_COLUMNS, "created_at", "step AS own"
    )
    competitor_counts = count_competitors_over_time(
        probes, products, rules, calendar=all_runs
    )
    market_positions = scoring.with_profit_potential(
        competitor_counts.filter(is_due), rules
    )
    return checkpoint_df(
        scoring.score_with_opinions(
            market_positions, no_replies(products, OPINION_TASKS), rules
        )
        .withColumn("ai_recommendation", lit(None).cast("string"))
        .selectExpr(
            "step",
            "step AS update_id",
            "id AS product_id",
            "to_date(run_at) AS date_analyzed",
            "run_at AS saved_at",
            "tier",
            *history.RESULT_COLUMNS,
        )
    )


def _summarize_runs(
    runs: DataFrame, listings: DataFrame, products: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return per-run statistics and the cumulative table row counts after each run."""
    previous_score = lag("opportunity_score").over(
        Window.partitionBy(*ANALYSIS_KEY).orderBy("step")
    )
    run_stats = [
        validate_listings(listings)
        .groupBy("step")
        .agg(
            count("*").alias("products_found"), count("reject_reason").alias("errors")
        ),
        products.groupBy("step").agg(count("*").alias("products_inserted")),
        analyses.withColumn("replaced", previous_score)
        .groupBy("step")
        .agg(
            *scoring.tier_count_aggregates(),
            expr("count_if(replaced IS NULL) AS rows_added"),
            expr("sum(opportunity_score - nvl(replaced, 0)) AS score_added"),
        ),
    ]
    totals = reduce(
        lambda left, right: left.join(right, "step", "left"), run_stats, runs
    ).fillna(0)
    cumulative_window = Window.orderBy("step")
    return totals.withColumns(
        {
            "product_rows": F.sum("products_inserted").over(cumulative_window),
            "metric_rows": F.sum("rows_added").over(cumulative_window),
            "score_sum": F.sum("score_added")
            .over(cumulative_window)
            .cast("decimal(20,2)"),
        }
    ).drop("step", "rows_added", "score_added")


def backfill_schedule(
    warehouse: Warehouse,
    pages: DataFrame,
    start: datetime,
    end: datetime | None = None,
    schedule: Mapping[str, Recurrence] = SCHEDULE,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill an empty warehouse with the scheduled runs from ``start`` to ``end`` (default: now).

    Inference is skipped, so all model opinions are neutral. Products, analyses, rejected listings
    and ``research_runs`` records are committed atomically, and backfilling the same runs again is
    a no-op. Returns ``backfill_runs``: each run's inputs, statistics and table row counts.
    """
    run_times = {
        preset: rule.between(start, end or utc_now())
        for preset, rule in schedule.items()
    }
    run_ranges = {
        preset: [*map(str, times[:1] + times[-1:])]
        for preset, times in run_times.items()
    }
    if warehouse.progress("backfill") == run_ranges:
        return warehouse.table("backfill_runs")
    load_research_tables(warehouse, {})
    if not warehouse.table("products").isEmpty():
        raise ValueError(
            f"A backfill needs an empty catalogue; {warehouse.root} has products."
        )

    runs = _build_runs_table(warehouse.spark, run_times)
    listing_dfs = (
        _collect_preset_listings(pages, name, run_times[name], rule.period)
        for name, rule in schedule.items()
    )
    run_lookup = broadcast(runs.select("preset", "run_at", "step"))
    listings = checkpoint_df(
        reduce(DataFrame.union, listing_dfs).join(run_lookup, ["preset", "run_at"])
    )
    changes, products = build_storage_changes(
        warehouse, listings, ARCHIVED_LISTINGS, col("run_at")
    )
    analyses = _build_analyses(products, runs, rules)
    results = history.get_latest_updates(analyses)
    first_id = next_id(warehouse, "product_metrics")
    run_summaries = checkpoint_df(_summarize_runs(runs, listings, products, analyses))
    run_records = run_summaries.selectExpr(
        "*",
        "run_at AS started_at",
        "run_at AS completed_at",
        "'completed' AS status",
        "products_found - errors AS products_stored",
    )
    warehouse.commit(
        *changes,
        Append("product_metrics", history.build_new_analyses(results, first_id)),
        Append("research_runs", conform_to_schema(run_records, "research_runs")),
        Replace("backfill_runs", run_summaries),
        progress={"backfill": run_ranges},
    )
    return warehouse.table("backfill_runs")
