"""Range-partitioned inverted indexes return the same results while scanning fewer files."""

import pytest
from pyspark.sql.functions import explode, lit
from shelfscout.plans import indexing
from shelfscout.scaling import skipping
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.tables import conform_to_schema
from shelfscout.sources.warehouse import Append, Replace, Warehouse
from tests.support.tables import frame, rows_of
from tests.support.work import measured

BOUNDARY_KEYS = [-(2**63), -(2**62) - 1, -(2**62), -1, 0, 2**61 - 1, 2**61, 2**63 - 1]


def _keys(spark, keys):
    return spark.range(1).select(explode(lit(keys).cast("array<bigint>")).alias("key"))


def test_lookup_finds_keys_on_range_boundaries(spark, warehouse, monkeypatch):
    def lookup(*keys):
        key_set = KeySet(_keys(spark, list(keys)), "key")
        return indexing.entries_under(warehouse, "offer_keys", key_set)

    warehouse.commit(Replace("offer_keys", _keys(spark, BOUNDARY_KEYS), key_bits=3))
    for key in BOUNDARY_KEYS:
        entries = lookup(key)
        assert (entries.collect(), len(entries.inputFiles())) == ([(key,)], 1)
    assert lookup().isEmpty() and lookup(2**62).isEmpty()

    warehouse.commit(Append("offer_keys", _keys(spark, [0, 2**62])))
    assert sorted(lookup(0, 2**62).collect()) == [(0,), (0,), (2**62,)]
    monkeypatch.setattr(skipping, "MAX_LISTED_KEYS", 2)
    assert lookup(*BOUNDARY_KEYS).count() == len(BOUNDARY_KEYS) + 1


def test_lookup_bytes_read_are_stable_as_catalogue_grows_16x(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexing, "PRODUCTS_PER_KEY_RANGE", 1_000)
    mug = {"title": "Steel Mug", "platform": "Etsy", "category": "Home"}
    probe = frame(spark, "products", {**mug, "id": 2, "platform": "Amazon"})
    bytes_read = []
    # The range count is a power of two, so both sizes give the same number of rows per range.
    for num_unrelated in (3_000, 48_000):
        unrelated = spark.range(10, 10 + num_unrelated).selectExpr(
            "id",
            "'steel ' || translate(left(md5(string(id)), 7), '0123456789', 'hijknopqrs') AS title",
            "'eBay' AS platform",
            "'Home' AS category",
        )
        catalogue = conform_to_schema(unrelated, "products").union(
            frame(spark, "products", {**mug, "id": 1})
        )
        warehouse = Warehouse(spark, str(tmp_path / str(num_unrelated)))
        warehouse.commit(Append("products", catalogue))
        indexing.build_indexes(warehouse, *indexing.INDEXES)
        with measured(spark, tmp_path) as metrics:
            assert indexing.lookup_known_offers(warehouse, probe).isEmpty()
            competitors = indexing.stored_rivals(warehouse, probe)
        assert competitors.filter("title != ''").count() == 1
        bytes_read.append(metrics["bytes_read"])
    assert bytes_read[1] == pytest.approx(bytes_read[0], rel=0.3)
