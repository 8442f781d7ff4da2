"""Price changes, sales velocity and search quality from repeated observations of an offer.

An offer is identified by its exact title and platform. One promoted offer can account for a
large share of all observations, so every job here handles skew by either aggregating map-side
or splitting the offer into slices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lower,
    to_date,
)

from shelfscout.functions import scores
from shelfscout.functions.text import fold
from shelfscout.operators.listings import (
    filter_valid_listings,
    conform_listings,
    validate_listings,
)
from shelfscout.operators.reports import is_winner
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.ordering import add_group_window_columns, slice_skewed_groups
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import first_per_group, lookup
from shelfscout.sources.schemas import OFFER_KEY

OBSERVATION_ORDER = ["collected_at", "listing_id"]

# Prices are only comparable within one offer and currency.
PRICE_SERIES_KEY = [*OFFER_KEY, "currency"]

# An observation is a price drop if its price is at most this fraction of the previous price.
PRICE_DROP_RATIO = Decimal("0.9")


def get_price_observations(listings: DataFrame) -> DataFrame:
    """Return distinct observations with a non-null offer key, price and timestamp."""
    return (
        listings.dropna(subset=[*OFFER_KEY, "price", "collected_at"])
        .select("listing_id", *PRICE_SERIES_KEY, "collected_at", "price")
        .distinct()
    )


def get_latest_per_series(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each offer and currency."""
    return first_per_group(
        observations, PRICE_SERIES_KEY, [*map(desc, OBSERVATION_ORDER)]
    )


def build_price_history(listings: DataFrame) -> DataFrame:
    """Build each offer's periods of constant price and currency, numbered chronologically."""
    sliced = slice_skewed_groups(
        checkpoint_df(get_price_observations(listings)), OFFER_KEY, OBSERVATION_ORDER
    )
    period_starts = checkpoint_df(
        add_group_window_columns(sliced, OFFER_KEY, neighbours=["price", "currency"])
        .filter("NOT (previous.price <=> price AND previous.currency <=> currency)")
        .selectExpr(
            *sliced.columns, "position AS first_sighting", "group_size AS sightings"
        )
    )
    return add_group_window_columns(
        period_starts, OFFER_KEY, neighbours=["collected_at", "first_sighting"]
    ).selectExpr(
        *OFFER_KEY,
        "position AS period_number",
        "price",
        "currency",
        "collected_at AS valid_from",
        "following.collected_at AS valid_to",
        "nvl(following.first_sighting, sightings + 1) - first_sighting AS sighting_count",
    )


def price_drops(
    observations: DataFrame, ratio: Decimal = PRICE_DROP_RATIO
) -> DataFrame:
    """Return observations priced at most ``ratio`` times the previous one, with ``previous_price``.

    ``observations`` must be a checkpoint or table with the schema of ``get_price_observations``.
    """
    sliced = slice_skewed_groups(observations, PRICE_SERIES_KEY, OBSERVATION_ORDER)
    return (
        add_group_window_columns(sliced, PRICE_SERIES_KEY, neighbours=["price"])
        .filter(col("price") <= col("previous.price") * ratio)
        .selectExpr(
            "listing_id",
            *PRICE_SERIES_KEY,
            "collected_at",
            "previous.price AS previous_price",
            "price",
        )
    )


def get_sales_observations(listings: DataFrame) -> DataFrame:
    """Return observations with a non-null offer key and timestamp and a valid sales count."""
    dated_listings = listings.dropna(subset=[*OFFER_KEY, "collected_at"])
    return dated_listings.filter("sales_count BETWEEN 0 AND 2147483647")


def compute_sales_velocity(listings: DataFrame) -> DataFrame:
    """Compute each offer's units sold per day from sales counter increases between observed days.

    A counter decrease, for example after a relisting, adds no sales and is counted separately.
    """
    daily_counters = (
        get_sales_observations(listings)
        .groupBy(*OFFER_KEY, to_date("collected_at").alias("day"))
        .agg(F.max("sales_count").alias("counter"))
    )
    previous_counter = lag("counter").over(
        Window.partitionBy(*OFFER_KEY).orderBy("day")
    )
    return (
        daily_counters.withColumn("change", col("counter") - previous_counter)
        .groupBy(*OFFER_KEY)
        .agg(
            expr("CAST(count(*) AS INT) AS days_seen"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("sum(greatest(change, 0)) AS units_sold"),
            expr("CAST(count_if(change < 0) AS INT) AS counter_falls"),
        )
        .filter("days_seen > 1")
        .withColumn("units_per_day", expr("units_sold / datediff(last_day, first_day)"))
    )


def get_session_offers(listings: DataFrame, session_id: int) -> DataFrame:
    """Return each offer observed in a session, with its current price and all-time sales."""
    session_offers = checkpoint_df(
        listings.filter((col("session_id") == session_id) & col("title").isNotNull())
        .groupBy(*OFFER_KEY)
        .agg(count_distinct("listing_id").alias("new_sightings"))
    )
    columns = ("listing_id", *PRICE_SERIES_KEY, "collected_at", "price", "sales_count")
    observations = checkpoint_df(
        lookup(listings.select(*columns), session_offers, OFFER_KEY, "left_semi")
    )
    observation_counts = observations.groupBy(*OFFER_KEY).agg(
        count_distinct("listing_id").alias("total_sightings")
    )
    current_prices = (
        build_price_history(observations)
        .filter("valid_to IS NULL")
        .selectExpr(
            *OFFER_KEY,
            "period_number AS price_periods",
            "price AS current_price",
            "currency",
            "valid_from AS price_since",
        )
    )
    sales = compute_sales_velocity(observations).select(
        *OFFER_KEY, "units_sold", "units_per_day"
    )
    return (
        session_offers.join(observation_counts, OFFER_KEY)
        .join(current_prices, OFFER_KEY, "left")
        .join(sales, OFFER_KEY, "left")
        .fillna(0, "price_periods")
    )


def compute_catalog_drift(
    products: DataFrame, listings: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each product's price and profit score with its latest observation since creation."""
    valid_listings = filter_valid_listings(validate_listings(listings)).dropna(
        subset=["price", "currency", "collected_at"]
    )
    observations = conform_listings(valid_listings).selectExpr(
        *OFFER_KEY,
        "lower(currency) AS currency",
        "listing_id",
        "collected_at AS seen_at",
        "price AS seen_price",
        "sales_count AS seen_sales",
    )
    latest = first_per_group(
        observations, PRICE_SERIES_KEY, [desc("seen_at"), desc("listing_id")]
    )

    def compute_profit_score(price_col: str, sales: Column) -> Column:
        margin = scores.estimated_margin(col("platform"), rules)
        return scores.profit_score(
            scores.estimated_profit(col(price_col), margin), sales, rules
        )

    stored_score = compute_profit_score("price", col("sales_count"))
    observed_score = compute_profit_score(
        "seen_price", coalesce("seen_sales", "sales_count")
    )
    return (
        products.withColumn("currency", lower("currency"))
        .transform(lookup, latest, PRICE_SERIES_KEY, "inner")
        .filter("seen_at > created_at")
        .select(
            col("id").alias("product_id"),
            "listing_id",
            "seen_at",
            col("price").alias("stored_price"),
            "seen_price",
            stored_score.alias("stored_profit_potential"),
            observed_score.alias("seen_profit_potential"),
        )
    )


def compute_search_yield(
    listings: DataFrame, products: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Count the total, catalogued and winning offers returned by each search keyword."""
    search_results = listings.select(
        "listing_id", "session_id", fold("keyword").alias("keyword"), *OFFER_KEY
    ).dropna(subset=["keyword", *OFFER_KEY])
    search_volume = (
        search_results.select("keyword", "session_id", "listing_id")
        .distinct()
        .groupBy("keyword")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    winners = (
        metrics.filter(is_winner())
        .selectExpr("product_id AS id", "true AS won")
        .distinct()
    )
    catalogued_offers = (
        products.join(winners, "id", "left")
        .groupBy(*OFFER_KEY)
        .agg((count("won") > 0).alias("has_won"))
    )
    offer_counts = (
        lookup(
            search_results.select("keyword", *OFFER_KEY).distinct(),
            catalogued_offers,
            OFFER_KEY,
        )
        .groupBy("keyword")
        .agg(
            count("*").alias("offer_count"),
            count("has_won").alias("catalogued_offers"),
            count_if("has_won").alias("winning_offers"),
        )
    )
    return search_volume.join(offer_counts, "keyword").withColumn(
        "winning_share", expr("winning_offers / offer_count")
    )
