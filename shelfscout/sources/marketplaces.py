"""Extract listings from stored search pages and store feeds.

Pages are parsed map-side and duplicate deliveries are removed afterwards, so the shuffle moves
listings rather than page bodies. Every extractor preserves the page's other columns.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    col,
    concat_ws,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    transform,
    when,
)

from shelfscout.functions import json_values, numbers
from shelfscout.functions.text import strip
from shelfscout.scaling.skew import ensure_min_partitions, without_copies
from shelfscout.sources import cards

# Pickle the card parsers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cards)

MAX_CARDS_PER_PAGE = 50
LISTING_KEY = ["page_id", "card_position"]

# Approximate size of each Arrow batch of pages sent to a Python worker. The parsed cards use
# several times as much memory.
PAGE_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CARD_TEXT_FIELDS = ("title", "price_text", "sales_text", "rating_text", "product_url")
_SHOPIFY_FEED_SCHEMA = "products ARRAY<VARIANT>"
_SHOPIFY_PRODUCT_SCHEMA = (
    "STRUCT<title VARIANT, handle STRING, body_html VARIANT, tags VARIANT,"
    " variants ARRAY<STRUCT<price VARIANT>>>"
)


def _parse_page_cards(limit: int | None) -> Column:
    """Parse a page body into an array of card structs."""
    text_fields_ddl = ", ".join(f"{name} STRING" for name in _CARD_TEXT_FIELDS)
    arrow_text_fields = [(name, pa.string()) for name in _CARD_TEXT_FIELDS]
    arrow_type = pa.list_(
        pa.struct([("card_position", pa.int32()), *arrow_text_fields])
    )
    parsers = cards.CARD_PARSERS

    @arrow_udf(f"ARRAY<STRUCT<card_position INT, {text_fields_ddl}>>")
    def parse_cards(platforms: pa.Array, urls: pa.Array, bodies: pa.Array) -> pa.Array:
        pages = zip(platforms.to_pylist(), urls.to_pylist(), bodies, strict=True)
        parsed_cards = [
            list(parsers[platform](body.as_py(), url, limit))
            for platform, url, body in pages
        ]
        return pa.array(parsed_cards, arrow_type)

    return parse_cards("platform", make_valid_utf8("url"), make_valid_utf8("body"))


def extract_search_listings(
    pages: DataFrame, limit: int | None = MAX_CARDS_PER_PAGE
) -> DataFrame:
    """Extract one listing per valid card among the first ``limit`` on each eBay and Etsy page.

    The Arrow batch size is only configurable per session, and Spark reads it at execution time.
    Unless the caller has already configured it, it is set to ``PAGE_BATCH_BYTES`` and not restored.
    """
    conf = pages.sparkSession.conf
    conf.set(
        _ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(PAGE_BATCH_BYTES))
    )
    parseable_pages = pages.filter(col("platform").isin(*cards.CARD_PARSERS)).filter(
        "body IS NOT NULL"
    )
    raw_listings = (
        ensure_min_partitions(parseable_pages)
        .select("*", inline(_parse_page_cards(limit)))
        .drop("body")
    )
    title = col("title")
    return (
        raw_listings.withColumns(
            {
                "title": when(col("platform") == "eBay", strip(title)).otherwise(title),
                "price": numbers.normalize_price(col("price_text")),
                "sales_count": numbers.normalize_sales_count(col("sales_text")),
                "rating": numbers.normalize_rating(col("rating_text")),
            }
        )
        .drop("price_text", "sales_text", "rating_text")
        .transform(without_copies, LISTING_KEY)
    )


def extract_ebay_listings(
    pages: DataFrame, limit: int | None = MAX_CARDS_PER_PAGE
) -> DataFrame:
    """Extract the title, price, units sold and URL of each card on the eBay pages."""
    return extract_search_listings(pages.filter("platform = 'eBay'"), limit).drop(
        "rating"
    )


def extract_etsy_listings(
    pages: DataFrame, limit: int | None = MAX_CARDS_PER_PAGE
) -> DataFrame:
    """Extract the title, price, rating and URL of each card on the Etsy pages."""
    return extract_search_listings(pages.filter("platform = 'Etsy'"), limit).drop(
        "sales_count"
    )


def _parse_feed_text(value: Column) -> Column:
    return json_values.default_if_absent(value, lit(""), value.cast("string"))


def _parse_feed_price(value: Column) -> Column:
    price_text = json_values.default_if_absent(
        value, lit("0"), json_values.as_number_text(value)
    )
    return price_text.try_cast(numbers.WIDE_DECIMAL)


def _parse_feed_tags(value: Column) -> Column:
    split_tags = array_remove(transform(split(value.cast("string"), ","), strip), "")
    tags = when(json_values.is_string(value), split_tags).otherwise(
        value.try_cast("array<string>")
    )
    return json_values.default_if_absent(value, array(), tags)


def extract_shopify_products(pages: DataFrame) -> DataFrame:
    """Extract one listing per product from each successfully fetched store feed.

    The price comes from the first variant and defaults to 0 if missing. An unparseable price drops
    only that product.
    """
    fetched_pages = ensure_min_partitions(
        pages.filter("platform = 'Shopify' AND status_code = 200")
    )
    feeds = json_values.with_parsed_json(
        fetched_pages, "body", _SHOPIFY_FEED_SCHEMA, "feed"
    ).drop("body")
    products = (
        feeds.select("*", posexplode("feed.products").alias("index", "entry"))
        .withColumn("product", col("entry").try_cast(_SHOPIFY_PRODUCT_SCHEMA))
        .filter(json_values.is_object(col("entry")))
    )
    listings = products.withColumns(
        {
            "card_position": col("index") + 1,
            "title": _parse_feed_text(col("product.title")),
            "price": _parse_feed_price(get("product.variants", 0)["price"]),
            "product_url": concat_ws("", "url", lit("/products/"), "product.handle"),
            "description": _parse_feed_text(col("product.body_html")),
            "tags": _parse_feed_tags(col("product.tags")),
        }
    ).drop("feed", "index", "entry", "product")
    return without_copies(listings, LISTING_KEY).filter("price IS NOT NULL")


def union_platforms(*listings: DataFrame) -> DataFrame:
    """Union listings by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), listings
    )


def extract_listings(
    pages: DataFrame, limit: int | None = MAX_CARDS_PER_PAGE
) -> DataFrame:
    """Extract listings for all supported platforms, ignoring pages from other platforms."""
    return union_platforms(
        extract_search_listings(pages, limit), extract_shopify_products(pages)
    )
