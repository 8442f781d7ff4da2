"""Catalogue maintenance: inserting new offers, deduplicating products and expiring old ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit, struct

from shelfscout.functions.numbers import percentage
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators.listings import filter_valid_listings, conform_listings
from shelfscout.rules import RETENTION_DAYS, WINNING_SCORE_THRESHOLD
from shelfscout.scaling.ordering import add_global_row_number
from shelfscout.scaling.skew import first_per_group, lookup
from shelfscout.sources.schemas import ANALYSIS_KEY, OFFER_KEY, MAX_TEXT_LENGTHS


def find_new_offers(
    valid_listings: DataFrame, products: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Return the earliest listing of each offer that is not yet in the catalogue."""
    existing_keys = products.select(*OFFER_KEY).distinct()
    return first_per_group(valid_listings, OFFER_KEY, arrival_order).join(
        existing_keys, OFFER_KEY, "left_anti"
    )


def build_new_products(
    valid_listings: DataFrame,
    products: DataFrame,
    arrival_order: Sequence[str],
    first_id: int,
    created_at: Column,
) -> DataFrame:
    """Build catalogue rows for the new offers among valid listings, assigning ids in arrival order.

    The other listing columns are preserved so that callers can record each product's lineage.
    """
    new_offers = conform_listings(
        find_new_offers(valid_listings, products, arrival_order)
    )
    timestamped_offers = new_offers.withColumns(
        {"created_at": created_at, "updated_at": created_at}
    )
    return add_global_row_number(
        timestamped_offers, arrival_order, "id", start=first_id
    )


def summarize_storage(validated_listings: DataFrame, products: DataFrame) -> DataFrame:
    """Count the stored, rejected and newly inserted listings per session.

    A valid listing counts as stored even if its offer is already in the catalogue.
    """
    valid_listings = filter_valid_listings(validated_listings).select(
        "listing_id", "session_id", *OFFER_KEY
    )
    new_offers = find_new_offers(valid_listings, products, ["listing_id"])
    outcomes = (
        validated_listings.selectExpr(
            "listing_id",
            "session_id",
            "IF(reject_reason IS NULL, 'stored', 'error') AS outcome",
        )
        .distinct()
        .union(new_offers.selectExpr("listing_id", "session_id", "'inserted'"))
    )
    stored_count = expr("count_if(outcome = 'stored')")
    error_count = expr("count_if(outcome = 'error')")
    return outcomes.groupBy("session_id").agg(
        stored_count.alias("products_stored"),
        error_count.alias("errors"),
        percentage(stored_count, stored_count + error_count).alias("success_rate"),
        expr("count_if(outcome = 'inserted') AS products_inserted"),
    )


def find_expired_products(
    products: DataFrame,
    metrics: DataFrame,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Find products older than ``retention_days`` that never reached the winning score threshold.

    Returns each ``product_id`` with its ``analysis_count``.
    """
    product_stats = metrics.groupBy("product_id").agg(
        count("*").alias("analyses"), F.max("opportunity_score").alias("best")
    )
    return (
        products.filter(
            col("created_at")
            < timestamp_ntz_literal(as_of - timedelta(days=retention_days))
        )
        .selectExpr("id AS product_id")
        .join(product_stats, "product_id", "left")
        .filter(col("best").isNull() | (col("best") < WINNING_SCORE_THRESHOLD))
        .selectExpr("product_id", "nvl(analyses, 0) AS analysis_count")
    )


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Map each duplicate (``removed_id``) to the lowest id with its offer key (``surviving_id``)."""
    duplicate_groups = (
        products.groupBy(*OFFER_KEY)
        .agg(F.min("id").alias("surviving_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup(products, duplicate_groups, OFFER_KEY, "inner")
        .filter("id != surviving_id")
        .selectExpr("id AS removed_id", "surviving_id")
    )


def repair_history(metrics: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap analyses to surviving products and flag the latest per product and day as ``kept``.

    Analyses with a null product or day are always kept. ``old_product_id`` holds the original id.
    """
    id_mapping = duplicates.selectExpr("removed_id AS product_id", "surviving_id")
    remapped_metrics = lookup(metrics, id_mapping, ["product_id"]).withColumns(
        {
            "old_product_id": col("product_id"),
            "product_id": coalesce("surviving_id", "product_id"),
        }
    )
    duplicate_groups = (
        remapped_metrics.dropna(subset=ANALYSIS_KEY)
        .groupBy(*ANALYSIS_KEY)
        .agg(
            F.max(struct("created_at", "id")).alias("newest"),
            count("*").alias("rivals"),
        )
        .filter("rivals > 1")
    )
    return lookup(remapped_metrics, duplicate_groups, ANALYSIS_KEY).selectExpr(
        *metrics.columns, "old_product_id", "nvl(newest.id = id, true) AS kept"
    )


def find_orphan_metrics(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Find analyses that reference a product missing from the catalogue, ignoring null ids."""
    return (
        metrics.filter("product_id IS NOT NULL")
        .join(products.selectExpr("id AS product_id"), "product_id", "left_anti")
        .selectExpr(
            "id AS metric_id", "product_id", "date_analyzed", "opportunity_score"
        )
    )


def audit_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows, nulls and strings over the declared maximum length per column, in one pass."""
    audits = []
    for column in df.columns:
        too_long_expr = (
            f"length({column}) > {MAX_TEXT_LENGTHS[column]}"
            if column in MAX_TEXT_LENGTHS
            else "false"
        )
        audits.append(
            struct(
                lit(column).alias("column_name"),
                expr("count(*) AS row_count"),
                expr(f"count_if({column} IS NULL) AS null_count"),
                expr(f"count_if({too_long_expr}) AS too_long"),
            )
        )
    return df.agg(array(*audits).alias("audits")).select(
        lit(table_name).alias("table_name"), inline("audits")
    )
