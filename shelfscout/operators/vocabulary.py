"""Term frequencies, trending title terms and tag associations."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from shelfscout.functions.text import fold, extract_key_terms
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import keep_where, lookup

# Number of weeks before the latest week used to compute a term's baseline frequency.
BASELINE_WEEKS = 4

# Minimum support: terms and tag pairs on fewer products are treated as noise.
MIN_PRODUCTS = 3

# Minimum share of listings that must contain a term for it to count as frequent.
MIN_TERM_SHARE = Decimal("0.005")


def find_rising_title_terms(
    products: DataFrame, as_of: datetime, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Return key terms of products created in the last week, with ``growth`` over the baseline.

    Growth is 1 if the weekly rate is unchanged, and null if the term is absent from the baseline.
    """
    created_at = col("created_at")
    week_ago = as_of - timedelta(weeks=1)
    in_window = (
        created_at > timestamp_ntz_literal(week_ago - timedelta(weeks=BASELINE_WEEKS))
    ) & (created_at <= timestamp_ntz_literal(as_of))
    is_recent = created_at > timestamp_ntz_literal(week_ago)
    growth = try_divide(col("recent_products") * BASELINE_WEEKS, "earlier_products")
    return (
        products.filter(in_window)
        .withColumn("term", explode(array_distinct(extract_key_terms("title"))))
        .groupBy("term")
        .agg(
            count_if(is_recent).alias("recent_products"),
            count_if(~is_recent).alias("earlier_products"),
        )
        .filter(col("recent_products") >= min_products)
        .withColumn("growth", growth)
    )


def find_frequent_terms(
    listings: DataFrame, min_share: Decimal = MIN_TERM_SHARE
) -> DataFrame:
    """Return exact counts of key terms found in at least ``min_share`` of listings with a title.

    An approximate sketch would save little: the long tail of rare terms is smaller than the
    deduplication shuffle, and the per-task sketches would have to be merged in a single task.
    """
    # Add an empty sentinel term to every listing so that its count gives the total.
    terms = array_append(array_distinct(extract_key_terms("title")), "")
    term_counts = checkpoint_df(
        listings.filter("title IS NOT NULL")
        .select("listing_id", "title")
        .distinct()
        .select(explode(terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("listing_count"))
    )
    total_listings = term_counts.filter("term = ''").select("listing_count").scalar()
    return (
        term_counts.filter("term != ''")
        .withColumn("total_listings", total_listings)
        .filter(col("listing_count") >= col("total_listings") * min_share)
    )


def compute_tag_associations(
    products: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Compute confidence and lift for co-occurring tag pairs, in both directions.

    Pairs are generated only within each product's tag list. Beforehand, tags below the minimum
    support are pruned and products with identical remaining tags are aggregated into one row.
    """
    normalized_tags = array_distinct(array_compact(transform("tags", fold)))
    product_tags = checkpoint_df(
        products.select("id", posexplode(normalized_tags).alias("index", "tag"))
    )
    frequent_tags = (
        product_tags.groupBy("tag")
        .agg(count("*").alias("carriers"))
        .filter(col("carriers") >= min_products)
    )
    tag_sets = (
        keep_where(lookup(product_tags, frequent_tags, ["tag"]), "carriers IS NOT NULL")
        .groupBy("id")
        .agg(sort_array(collect_list(struct("tag", "carriers"))).alias("tags"))
        .groupBy("tags")
        .agg(count("*").alias("products"))
    )
    pairs = (
        tag_sets.withColumn("one", explode("tags"))
        .withColumn("other", explode("tags"))
        .filter("one.tag != other.tag")
        .groupBy(
            "one.tag",
            "one.carriers",
            col("other.tag").alias("related_tag"),
            col("other.carriers").alias("related_carriers"),
        )
        .agg(F.sum("products").alias("product_count"))
        .filter(col("product_count") >= min_products)
    )
    tagged_product_count = product_tags.agg(count_if(col("index") == 0)).scalar()
    confidence = col("product_count") / col("carriers")
    return pairs.select(
        "tag",
        "related_tag",
        "product_count",
        confidence.alias("confidence"),
        (confidence / (col("related_carriers") / tagged_product_count)).alias("lift"),
    )
