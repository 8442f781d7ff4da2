"""Validate listings against the catalogue's constraints and reconcile collection counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, lower, when

from shelfscout.functions.scores import case_when
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.rules import CARDS_PER_SEARCH, STORES_PER_SEARCH
from shelfscout.scaling.ordering import (
    nulls_last,
    add_group_window_columns,
    slice_skewed_groups,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.sources.schemas import (
    LISTING_DEFAULTS,
    LISTING_FIELDS,
    OFFER_KEY,
    MAX_TEXT_LENGTHS,
)

STALLED_AFTER = timedelta(days=1)

_BOUNDED_STRING_COLUMNS = ("title", "platform", "category", "currency")
_BOUNDED_NUMERIC_COLUMNS = ("price", "rating", "sales_count", "review_count")


def reject_reason() -> Column:
    """Return the first catalogue constraint that a listing violates, or null if it is valid."""
    violation_conditions = {
        **{f"null_{name}": f"{name} IS NULL" for name in OFFER_KEY},
        **{
            f"{name}_too_long": f"length({name}) > {MAX_TEXT_LENGTHS[name]}"
            for name in _BOUNDED_STRING_COLUMNS
        },
        **{
            f"{name}_overflow": (
                f"{name} IS NOT NULL AND try_cast({name} AS {LISTING_FIELDS[name]}) IS NULL"
            )
            for name in _BOUNDED_NUMERIC_COLUMNS
        },
    }
    return case_when(
        (expr(condition), reason) for reason, condition in violation_conditions.items()
    )


def with_listing_defaults(listings: DataFrame) -> DataFrame:
    """Add missing listing columns with their defaults. Nulls in existing columns are preserved."""
    existing_columns = set(listings.columns)
    return listings.withColumns(
        {
            name: lit(LISTING_DEFAULTS.get(name)).cast(data_type)
            for name, data_type in LISTING_FIELDS.items()
            if name not in existing_columns
        }
    )


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to listings from any source, before numeric columns are downcast."""
    return with_listing_defaults(listings).withColumn("reject_reason", reject_reason())


def validate_exports(parsed_exports: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to the result of ``parse_exports``."""
    reason = when(col("is_malformed"), "malformed").otherwise(reject_reason())
    return parsed_exports.withColumn("reject_reason", reason).drop("is_malformed")


def filter_valid_listings(validated: DataFrame) -> DataFrame:
    """Return the listings that passed validation."""
    return validated.filter("reject_reason IS NULL").drop("reject_reason")


def filter_rejected_listings(validated: DataFrame) -> DataFrame:
    """Return the listings that failed validation, unchanged and with their ``reject_reason``."""
    return validated.filter("reject_reason IS NOT NULL")


def conform_listings(listings: DataFrame) -> DataFrame:
    """Add missing columns to valid listings from any source and cast to the catalogue's types."""
    with_defaults = with_listing_defaults(listings)
    source_types = dict(with_defaults.dtypes)
    return with_defaults.withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in LISTING_FIELDS.items()
            if source_types[name] != data_type
        }
    )


def cap_per_search(
    listings: DataFrame,
    max_cards: int = CARDS_PER_SEARCH,
    max_stores: int = STORES_PER_SEARCH,
) -> DataFrame:
    """Apply the per-search limits and rank listings by arrival order per session and platform.

    Keeps the first ``max_cards`` cards of each result page or, for Shopify, all listings from the
    first ``max_stores`` stores.
    """
    is_store = lower("platform") == "shopify"
    within_limit = when(is_store, col("page_rank") <= max_stores).otherwise(
        col("card_position") <= max_cards
    )
    group_keys = ["session_id", "platform"]
    order_columns = ["search_rank", "page_rank", "card_position"]
    capped = checkpoint_df(
        listings.filter(within_limit)
        .select("listing_id", *group_keys, *order_columns)
        .distinct()
    )
    sliced = slice_skewed_groups(
        capped, group_keys, [*map(nulls_last, order_columns), "listing_id"]
    )
    return add_group_window_columns(sliced, group_keys).selectExpr(
        "listing_id", *group_keys, "position AS arrival_rank"
    )


def summarize_collection(listings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count listings per session and lower-cased platform, with 0 where a search found nothing."""
    collected_listings = (
        listings.selectExpr("listing_id", "session_id", "lower(platform) AS platform")
        .distinct()
        .selectExpr("session_id", "platform", "1 AS found")
    )
    searched_platforms = sessions.selectExpr(
        "id", "explode(platforms) AS name"
    ).selectExpr("id AS session_id", "lower(name) AS platform", "0 AS found")
    return (
        collected_listings.union(searched_platforms)
        .filter("platform IS NOT NULL")
        .groupBy("session_id", "platform")
        .agg(F.sum("found").alias("products_found"))
        .join(sessions.selectExpr("id AS session_id"), "session_id", "left_semi")
        .withColumn(
            "total_products_found",
            F.sum("products_found").over(Window.partitionBy("session_id")),
        )
    )


def audit_sessions(
    listings: DataFrame, sessions: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconcile each session record against its stored listings.

    ``unaccounted`` is the reported count minus the stored count. A session is ``stalled`` if its
    status is still active or running more than a day after its last activity.
    """
    listing_stats = listings.groupBy(col("session_id").alias("id")).agg(
        count_distinct("listing_id").alias("stored"),
        F.max("collected_at").alias("last_listing"),
    )
    last_active = greatest("created_at", "last_listing", "completed_at")
    is_in_progress = col("status").isin("active", "running")
    is_stalled = is_in_progress & (
        last_active < timestamp_ntz_literal(as_of - STALLED_AFTER)
    )
    return sessions.join(listing_stats, "id", "left").select(
        col("id").alias("session_id"),
        "status",
        "products_found",
        expr("nvl(stored, 0) AS listings_stored"),
        expr("products_found - nvl(stored, 0) AS unaccounted"),
        last_active.alias("last_active_at"),
        is_stalled.eqNullSafe(True).alias("stalled"),
    )
