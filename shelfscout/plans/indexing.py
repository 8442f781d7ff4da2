"""Maintain and query the catalogue's inverted indexes.

The first job that stores products builds ``offer_keys``, and the research streams build the other
two indexes. After that, every job that inserts or deletes products updates them in the same commit.
If the catalogue is modified any other way, the stale indexes are not read until they are rebuilt.

Each build range-partitions an index by key, using more partitions for a larger catalogue. A lookup
reads only the partitions covering its keys, plus any entries appended since the last build.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfscout.operators import title_index
from shelfscout.operators.matching import without_unrelated_titles
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.layouts import find_key_range_partitions
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse

INDEXES = {
    "offer_keys": title_index.offer_keys,
    "title_words": title_index.title_words,
    "word_stems": title_index.word_stems,
}
TITLE_INDEXES = ("title_words", "word_stems")

# Maximum number of products per key range, until the cap of 4,096 ranges is reached.
PRODUCTS_PER_KEY_RANGE = 250_000
MAX_KEY_BITS = 12


def is_index_current(warehouse: Warehouse, index: str) -> bool:
    """Return whether an index exists and is up to date with the catalogue."""
    return warehouse.changed_at(index) >= warehouse.changed_at("products") > 0


def _entries(index: str, products: DataFrame, sign: int) -> DataFrame:
    return INDEXES[index](products.withColumn("copies", lit(sign)))


def _build_index_replacement(
    index: str, products: DataFrame, product_count: int
) -> Replace:
    required_bits = (max(product_count - 1, 0) // PRODUCTS_PER_KEY_RANGE).bit_length()
    return Replace(
        index, _entries(index, products, 1), key_bits=min(required_bits, MAX_KEY_BITS)
    )


def entries_under(warehouse: Warehouse, index: str, keys: KeySet) -> DataFrame:
    """Read the index entries for the given keys. Pruned partitions are neither listed nor read."""
    key_values = keys.listed
    stored_partitions = warehouse.folders(index).values()
    partitions = (
        None
        if key_values is None
        else find_key_range_partitions(key_values, stored_partitions)
    )
    return keys.rows_of(warehouse.table(index, partitions), "key")


def build_indexes(warehouse: Warehouse, *indexes: str) -> None:
    """Rebuild the given indexes, which also compacts incrementally appended entries."""
    products = warehouse.table("products")
    product_count = products.count()
    changes = (
        _build_index_replacement(index, products, product_count) for index in indexes
    )
    warehouse.commit(*changes, unchanged=["products"])


def ensure_indexes(warehouse: Warehouse, *indexes: str) -> None:
    """Build any of the given indexes that are missing or stale."""
    if stale_indexes := [
        index for index in indexes if not is_index_current(warehouse, index)
    ]:
        build_indexes(warehouse, *stale_indexes)


def build_index_changes(
    warehouse: Warehouse, products: DataFrame, sign: int = 1
) -> list[Change]:
    """Build the index updates to commit with product inserts, or with deletes if ``sign`` is -1."""
    current_indexes = (index for index in INDEXES if is_index_current(warehouse, index))
    return [Append(index, _entries(index, products, sign)) for index in current_indexes]


def build_product_insert_changes(
    warehouse: Warehouse, products: DataFrame
) -> list[Change]:
    """Build the changes that insert products and keep ``offer_keys`` up to date."""
    new_products = conform_to_schema(products, "products")
    changes = [
        Append("products", new_products),
        *build_index_changes(warehouse, new_products),
    ]
    if not is_index_current(warehouse, "offer_keys"):
        all_products = warehouse.table("products").union(new_products)
        changes.append(
            _build_index_replacement("offer_keys", all_products, all_products.count())
        )
    return changes


def lookup_known_offers(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Return a superset of the stored offers that match the listings on title and platform."""
    if is_index_current(warehouse, "offer_keys"):
        return title_index.lookup_stored_offers(
            listings, partial(entries_under, warehouse, "offer_keys")
        )
    return warehouse.table("products")


def stored_rivals(warehouse: Warehouse, probes: DataFrame) -> DataFrame:
    """Return the reduced catalogue needed to count competitors for a small batch of probes.

    Falls back to a full scan if a title index is missing or stale, but still prunes unrelated
    titles before any shuffle.
    """
    if all(is_index_current(warehouse, index) for index in TITLE_INDEXES):
        read_titles, read_stems = (
            partial(entries_under, warehouse, index) for index in TITLE_INDEXES
        )
        return title_index.lookup_candidate_competitors(probes, read_titles, read_stems)
    return without_unrelated_titles(warehouse.table("products"), probes)


def lookup_competitors_with_inserts(
    warehouse: Warehouse, probes: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Return the union of ``stored_rivals`` and the new products that are not yet committed."""
    return stored_rivals(warehouse, probes).unionByName(
        new_products, allowMissingColumns=True
    )
