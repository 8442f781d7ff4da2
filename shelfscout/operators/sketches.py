"""Approximate aggregates over all observations, using mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from shelfscout.functions.times import week_start
from shelfscout.scaling.skew import lookup
from shelfscout.sources.schemas import OFFER_KEY

# 2**14 HyperLogLog registers give distinct counts a standard error below 1%.
REACH_SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Maximum number of decimal digits that round-trip through a double without precision loss.
_DOUBLE_DIGITS = 15


def approx_search_reach(listings: DataFrame) -> DataFrame:
    """Estimate distinct offer counts per keyword and week, per keyword, per week and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    sketches = (
        listings.dropna(subset=["keyword", *OFFER_KEY, "collected_at"])
        .groupBy("keyword", week_start(col("collected_at")).alias("week_start"))
        .agg(hll_sketch_agg(xxhash64(*OFFER_KEY), REACH_SKETCH_BITS).alias("offers"))
    )
    grain = lit(["keyword_week", "keyword", "week", "all"])[grouping_id().cast("int")]
    return (
        sketches.cube("keyword", "week_start")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("offers")).alias("distinct_offers"),
        )
        .select("grain", "keyword", "week_start", "distinct_offers")
    )


def approx_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 listing price per platform, category and currency.

    Each estimate is an actual price from its group. The sketch stores doubles, so the rare price
    that exceeds double precision is recovered by joining back to the listings.
    """
    group_cols = ["platform", "category", "currency"]
    price_type = listings.schema["price"].dataType
    priced_listings = listings.filter("price > 0").withColumn(
        "estimate", col("price").cast("double")
    )
    estimates = percentile_approx(
        "estimate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        priced_listings.select("listing_id", *group_cols, "estimate")
        .distinct()
        .groupBy(*group_cols)
        .agg(count("*").alias("listing_count"), estimates.alias("estimates"))
        .select(
            *group_cols,
            "listing_count",
            posexplode("estimates").alias("index", "estimate"),
        )
    )
    high_precision_prices = (
        priced_listings.filter(
            col("price") >= 10 ** (_DOUBLE_DIGITS - price_type.scale)
        )
        .groupBy(*group_cols, "estimate")
        .agg(F.min("price").alias("exact"))
    )
    price = coalesce("exact", col("estimate").try_cast(price_type))
    return (
        lookup(quantiles, high_precision_prices, [*group_cols, "estimate"])
        .groupBy(*group_cols, "listing_count")
        .agg(
            *(
                F.max(when(col("index") == index, price)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )
