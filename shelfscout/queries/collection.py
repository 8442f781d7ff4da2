"""Queries that extract and validate listings from stored pages and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscout.operators import listings, offers, searches
from shelfscout.plans import ingest
from shelfscout.queries.snapshot import AS_OF, Snapshot
from shelfscout.rules import PRESET_PLANS, SearchPlan
from shelfscout.scaling.skew import without_copies
from shelfscout.sources import exports, marketplaces

_CARD_COLUMNS = ("page_id", "card_position", "title", "price")

ALL_KEYWORDS_IN_TWO_CATEGORIES = SearchPlan(
    keywords=None, categories=("Electronics", "Fashion")
)


def extract_ebay_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one listing per result card from the stored eBay pages."""
    extracted = marketplaces.extract_ebay_listings(Snapshot(spark, folder)["raw_pages"])
    return extracted.select(*_CARD_COLUMNS, "sales_count", "product_url")


def extract_etsy_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one listing per result card from the stored Etsy pages."""
    extracted = marketplaces.extract_etsy_listings(Snapshot(spark, folder)["raw_pages"])
    return extracted.select(*_CARD_COLUMNS, "rating", "product_url")


def extract_shopify_products(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one listing per product from the stored Shopify feeds."""
    extracted = marketplaces.extract_shopify_products(
        Snapshot(spark, folder)["raw_pages"]
    )
    return extracted.select(*_CARD_COLUMNS, "product_url", "description", "tags")


def union_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Union the listings extracted from all platforms, without applying a search plan."""
    extracted = marketplaces.extract_listings(Snapshot(spark, folder)["raw_pages"])
    return extracted.select(
        *_CARD_COLUMNS,
        "platform",
        "sales_count",
        "rating",
        "product_url",
        "description",
        "tags",
    )


def collect_listings(
    spark: SparkSession, folder: str, plan: SearchPlan = ALL_KEYWORDS_IN_TWO_CATEGORIES
) -> DataFrame:
    """Collect the listings for each search in ``plan`` across all platforms."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    ingest.collect_listings(warehouse, snapshot["raw_pages"], plan)
    return warehouse.table("collected_listings")


def search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the searches in the preset plans and the stored pages available to each."""
    return searches.search_grid(PRESET_PLANS, Snapshot(spark, folder)["raw_pages"])


def extraction_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether fetched pages still yield listings, per platform and day."""
    return searches.extraction_health(Snapshot(spark, folder)["raw_pages"])


def store_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each Shopify store's search visibility and product range."""
    return searches.store_profiles(Snapshot(spark, folder)["raw_pages"])


def import_listing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export line as a listing cast to catalogue types, or with its reject reason."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    ingest.import_listing_exports(warehouse, snapshot["listing_exports"])
    rejected = warehouse.table("rejected_exports").select("export_id", "reject_reason")
    return rejected.unionByName(
        warehouse.table("imported_listings"), allowMissingColumns=True
    )


def normalize_listing_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the formatted prices, sales counts and ratings in the exports into numbers."""
    return exports.parse_formatted_numbers(Snapshot(spark, folder)["listing_exports"])


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each listing against the catalogue's constraints and report any reject reason."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    ingest.validate_and_store_listings(warehouse, snapshot["listings"])
    validation_results = warehouse.table("rejected_listings").unionByName(
        warehouse.table("valid_listings"), allowMissingColumns=True
    )
    return validation_results.selectExpr(
        "listing_id", "reject_reason IS NULL AS is_valid", "reject_reason"
    )


def conform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Conform valid listings to the catalogue schema and deduplicate them."""
    valid_listings = listings.filter_valid_listings(
        listings.validate_listings(Snapshot(spark, folder)["listings"])
    )
    return without_copies(listings.conform_listings(valid_listings), ["listing_id"])


def cap_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the listings within each search's result limit, in arrival order."""
    return listings.cap_per_search(Snapshot(spark, folder)["listings"])


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the listings collected by each research session, per platform and in total."""
    snapshot = Snapshot(spark, folder)
    return listings.summarize_collection(
        snapshot["listings"], snapshot["research_sessions"]
    )


def session_audit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile each session's reported count with its stored listings; flag stalled sessions."""
    snapshot = Snapshot(spark, folder)
    return listings.audit_sessions(
        snapshot["listings"], snapshot["research_sessions"], as_of
    )


def search_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report which search keywords yield winning products."""
    snapshot = Snapshot(spark, folder)
    return offers.compute_search_yield(
        snapshot["listings"], snapshot["products"], snapshot["product_metrics"]
    )
