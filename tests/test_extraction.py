"""Test listing extraction from pages, feeds and exports against row-by-row reference parsers."""

from collections import defaultdict

import pytest

from shelfscout.sources.marketplaces import extract_listings
from tests.support import plain_parsing as plain

EXTRACTORS = {
    "eBay": "extract_ebay_listings",
    "Etsy": "extract_etsy_listings",
    "Shopify": "extract_shopify_products",
}
QUERIES = (
    *EXTRACTORS.values(),
    "union_platforms",
    "collect_listings",
    "extraction_health",
    "store_profiles",
    "import_listing_exports",
    "normalize_listing_numbers",
)


def _get_distinct_pages(dataset):
    return plain.distinct(dataset.rows("raw_pages"), "page_id")


def test_malformed_pages_do_not_abort_extraction(spark):
    # These synthetic pages are intentionally malformed.
    card = "<div class=s-item__wrapper><span class=s-item__price>5</span><h3 class=s-item__title>"
    feed = '{"products": [{"title": "%s", "variants": [{"price": %s}]}, {"title": "Kept"}]}'
    pages = [
        ("eBay", card.encode() + b"Caf\xe9"),
        ("eBay", f"{card}Mug&#{'9' * 5000};".encode()),
        ("Shopify", b'{"products": ' + b"[" * 50_000),
        ("Shopify", (feed % ("Huge", "1e999999999")).encode()),
        ("Shopify", (feed % ("Tiny", "1e-999999999")).encode()),
    ]
    pages_df = spark.createDataFrame(pages, "platform STRING, bytes BINARY").selectExpr(
        "xxhash64(bytes) AS page_id",
        "platform",
        "'' AS url",
        "200 AS status_code",
        "string(bytes) AS body",
    )
    titles = sorted(row.title for row in extract_listings(pages_df).collect())
    assert titles == [
        "Caf\N{REPLACEMENT CHARACTER}",
        "Kept",
        "Kept",
        "Mug\N{REPLACEMENT CHARACTER}",
        "Tiny",
    ]


def _expected_imported_listing(record):
    defaults = {
        "title": "",
        "platform": "",
        "category": "",
        "price": "0",
        "currency": "USD",
    }
    record = defaultdict(lambda: None, {**defaults, "tags": [], **record})
    string_fields = (
        "title",
        "platform",
        "category",
        "currency",
        "seller_info",
        "product_url",
        "description",
    )
    listing = {
        name: record[name] if isinstance(record[name], str) else None
        for name in string_fields
    }
    for name in ("tags", "image_urls"):
        values = record[name]
        is_string_array = isinstance(values, list) and all(
            isinstance(value, str | None) for value in values
        )
        listing[name] = values if is_string_array else None
    for name in ("price", "rating"):
        listing[name] = plain.parse_json_number(record[name])
    for name in ("sales_count", "review_count"):
        number = plain.parse_json_number(record[name])
        listing[name] = (
            int(number) if number is not None and number == int(number) else None
        )
    return listing
