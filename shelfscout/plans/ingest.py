"""Ingestion jobs that collect, import, validate and store listings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators import searches
from shelfscout.operators.catalogue import build_new_products
from shelfscout.operators.listings import (
    filter_valid_listings,
    conform_listings,
    filter_rejected_listings,
    validate_exports,
    validate_listings,
)
from shelfscout.plans.indexing import build_product_insert_changes, lookup_known_offers
from shelfscout.plans.setup import get_next_product_id
from shelfscout.rules import SearchPlan
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import without_copies
from shelfscout.session import run_concurrently
from shelfscout.sources.exports import parse_exports
from shelfscout.sources.schemas import LISTING_FIELDS
from shelfscout.sources.tables import create_single_row_df, build_range_predicates
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ListingSource:
    """Key columns and quarantine table for a source of listings.

    ``arrival`` lists the columns that uniquely identify a listing and define its arrival order.
    """

    arrival: Sequence[str]
    quarantine: str

    @property
    def origin(self) -> str:
        """The name of the id column for a listing's source page, export line or observation."""
        return next(name for name in self.arrival if name.endswith("_id"))


OBSERVED_LISTINGS = ListingSource(["listing_id"], "rejected_listings")
IMPORTED_LISTINGS = ListingSource(["export_id"], "rejected_imports")
RUN_LISTINGS = ListingSource(
    [*searches.RUN_ARRIVAL, "workflow_id"], "rejected_run_listings"
)
PAGE_LISTINGS = ListingSource(["page_id", "card_position"], "rejected_page_listings")
FETCHED_LISTINGS = ListingSource(
    ["fetched_at", *PAGE_LISTINGS.arrival], "rejected_fetched_listings"
)


@dataclass(frozen=True)
class StorageSummary:
    """Ingestion counts for a batch. Valid listings count as stored even if their offer existed."""

    products_stored: int
    errors: int
    products_inserted: int

    @property
    def success_rate(self) -> float:
        """The percentage of listings that were valid, or 0 for an empty batch."""
        total_listings = self.products_stored + self.errors
        return 100 * self.products_stored / total_listings if total_listings else 0.0


def collect_listings(warehouse: Warehouse, pages: DataFrame, plan: SearchPlan) -> None:
    """Extract a search plan's listings from stored pages into ``collected_listings``."""
    warehouse.commit(
        Replace("collected_listings", searches.collect_listings(pages, plan))
    )


def validate_and_store_listings(warehouse: Warehouse, listings: DataFrame) -> None:
    """Append deduplicated listings, unmodified, to ``valid_listings`` or ``rejected_listings``."""
    validated = validate_listings(listings)
    key = OBSERVED_LISTINGS.arrival
    warehouse.commit(
        warehouse.append_once(
            "valid_listings", without_copies(filter_valid_listings(validated), key), key
        ),
        warehouse.append_once(
            OBSERVED_LISTINGS.quarantine,
            without_copies(filter_rejected_listings(validated), key),
            key,
        ),
    )


def split_exports_by_validity(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return listings parsed from valid lines, and rejected lines with their ``reject_reason``."""
    validated = checkpoint_df(validate_exports(parse_exports(exports)))
    listings = conform_listings(filter_valid_listings(validated)).select(
        "export_id", *LISTING_FIELDS
    )
    return listings, filter_rejected_listings(validated).select(
        *exports.columns, "reject_reason"
    )


def import_listing_exports(warehouse: Warehouse, exports: DataFrame) -> None:
    """Append valid lines to ``imported_listings`` and raw invalid lines to ``rejected_exports``."""
    listings, rejected = split_exports_by_validity(exports)
    warehouse.commit(
        warehouse.append_once("imported_listings", listings, ["export_id"]),
        warehouse.append_once("rejected_exports", rejected, ["export_id"]),
    )


def _build_quarantine_append(
    warehouse: Warehouse, rejected: DataFrame, source: ListingSource
) -> Append:
    """Build an idempotent quarantine append. Ids increase, so the range filter skips most files."""
    deduplicated = without_copies(rejected, source.arrival)
    if warehouse.has(source.quarantine):
        (in_range,) = build_range_predicates(rejected, source.origin)
        existing = warehouse.table(source.quarantine).filter(in_range)
        deduplicated = deduplicated.join(
            existing, list(source.arrival), "left_anti"
        ).select(*deduplicated.columns)
    return Append(source.quarantine, deduplicated)


def build_storage_changes(
    warehouse: Warehouse, listings: DataFrame, source: ListingSource, created_at: Column
) -> tuple[list[Change], DataFrame]:
    """Return the changes that store listings, and the new products with their listing columns."""
    validated = validate_listings(listings)
    known_offers, first_id, quarantine_append = run_concurrently(
        warehouse.spark,
        lambda: lookup_known_offers(warehouse, validated),
        lambda: get_next_product_id(warehouse),
        lambda: _build_quarantine_append(
            warehouse, filter_rejected_listings(validated), source
        ),
    )
    new_products = build_new_products(
        filter_valid_listings(validated),
        known_offers,
        source.arrival,
        first_id,
        created_at,
    )
    return [
        *build_product_insert_changes(warehouse, new_products),
        quarantine_append,
    ], new_products


def _count_valid_and_rejected(
    listings: DataFrame, source: ListingSource
) -> tuple[int, int]:
    """Count distinct valid and rejected listings."""
    outcomes = (
        validate_listings(listings).select(*source.arrival, "reject_reason").distinct()
    )
    return outcomes.selectExpr(
        "count_if(reject_reason IS NULL)", "count(reject_reason)"
    ).first()


def store_products(
    warehouse: Warehouse,
    listings: DataFrame,
    as_of: datetime,
    source: ListingSource = OBSERVED_LISTINGS,
) -> StorageSummary:
    """Atomically insert new offers into the catalogue and quarantine invalid listings.

    The first listing of each offer is kept and never updated, so a rerun inserts no products. The
    returned summary is also appended to ``storage_summaries``.
    """
    (changes, new_products), counts = run_concurrently(
        warehouse.spark,
        lambda: build_storage_changes(
            warehouse, listings, source, timestamp_ntz_literal(as_of)
        ),
        lambda: _count_valid_and_rejected(listings, source),
    )
    summary = StorageSummary(*counts, new_products.count())
    summary_df = create_single_row_df(
        warehouse.spark,
        stored_at=timestamp_ntz_literal(as_of),
        **{name: lit(count).cast("bigint") for name, count in asdict(summary).items()},
        success_rate=lit(summary.success_rate),
    )
    warehouse.commit(*changes, Append("storage_summaries", summary_df))
    logger.info("%s, success rate %.1f%%", summary, summary.success_rate)
    return summary
