"""Backtest opportunity scores against the sales observed in the week after each analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
)

from shelfscout.functions.scores import opportunity_tier
from shelfscout.functions.times import seconds_between
from shelfscout.operators.history import with_product
from shelfscout.operators.offers import get_sales_observations
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.ordering import (
    exact_medians,
    add_group_window_columns,
    slice_skewed_groups,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.sources.schemas import OFFER_KEY

BACKTEST_HORIZON = timedelta(days=7)
SECONDS_PER_DAY = 86_400


def _join_counters_as_of(query_times: DataFrame, listings: DataFrame) -> DataFrame:
    """As-of join each offer and ``time`` to its latest sales ``reading``, dropping unmatched rows.

    Query times and observations are unioned into one timeline per offer. A running count of the
    observations then serves as the join key, regardless of how many observations an offer has.
    """
    reading = struct(col("collected_at").alias("time"), "listing_id", "sales_count")
    observations = get_sales_observations(listings).select(
        *OFFER_KEY, col("collected_at").alias("time"), reading.alias("reading")
    )
    timeline = checkpoint_df(
        observations.unionByName(
            query_times.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*OFFER_KEY, "time")
        .agg(F.max("reading").alias("reading"), F.max("is_asked").alias("is_asked"))
    )
    sliced_timeline = slice_skewed_groups(timeline, OFFER_KEY, ["time"])
    count_exprs = {"seen": col("reading").isNotNull().cast("int")}
    indexed_timeline = checkpoint_df(
        add_group_window_columns(sliced_timeline, OFFER_KEY, totals=count_exprs).select(
            *timeline.columns, "seen"
        )
    )
    readings = indexed_timeline.filter("reading IS NOT NULL").select(
        *OFFER_KEY, "seen", "reading"
    )
    queries = indexed_timeline.filter("is_asked").select(*OFFER_KEY, "time", "seen")
    return lookup(queries, readings, [*OFFER_KEY, "seen"], "inner").drop("seen")


def backtest_scores(
    products: DataFrame,
    metrics: DataFrame,
    listings: DataFrame,
    horizon: timedelta = BACKTEST_HORIZON,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Count analyses followed by sales and compute the median sales rate, per platform and tier.

    An analysis is measured if its offer was observed at or before the analysis time and again within
    ``horizon``. Its rate is the daily increase in ``sales_count`` between the latest observation in
    each period; a decrease counts as 0.
    """
    scored_metrics = metrics.dropna(subset=["opportunity_score", "created_at"])
    analyses = checkpoint_df(
        with_product(scored_metrics, products, *OFFER_KEY).select(
            *OFFER_KEY,
            opportunity_tier(col("opportunity_score"), rules).alias("tier"),
            col("created_at").alias("start"),
            (col("created_at") + horizon).alias("end"),
        )
    )
    query_times = analyses.selectExpr(*OFFER_KEY, "explode(array(start, end)) AS time")
    counters = _join_counters_as_of(query_times, listings)
    for time_col, reading_col in {"start": "baseline", "end": "follow_up"}.items():
        renamed_counters = counters.withColumnsRenamed(
            {"time": time_col, "reading": reading_col}
        )
        analyses = lookup(analyses, renamed_counters, [*OFFER_KEY, time_col])

    baseline = col("baseline")
    follow_up = col("follow_up")
    elapsed_days = (
        seconds_between(baseline.time, follow_up.time).cast("double") / SECONDS_PER_DAY
    )
    rate = try_divide(
        greatest(follow_up.sales_count - baseline.sales_count, lit(0)), elapsed_days
    )
    group_cols = ["platform", "tier"]
    rates = checkpoint_df(analyses.select(*group_cols, rate.alias("rate")))
    counts = rates.groupBy(*group_cols).agg(
        count("*").alias("analysis_count"),
        count("rate").alias("measured_count"),
        count_if(col("rate") > 0).alias("selling_count"),
    )
    medians = exact_medians(rates, group_cols, "rate")
    return counts.join(
        medians.withColumnRenamed("median", "median_units_per_day"), group_cols, "left"
    )
