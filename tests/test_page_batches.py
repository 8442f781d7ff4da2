"""Pages are passed to Python in small Arrow batches, regardless of partition size."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfscout.sources.marketplaces import extract_search_listings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _make_pages(spark):
    return spark.range(0, 2000, 1, 1).selectExpr(
        "id AS page_id",
        "'eBay' AS platform",
        "'' AS url",
        "repeat('x', 10000) || id AS body",
    )


def test_arrow_batches_are_limited_to_a_few_megabytes(spark):
    @arrow_udf("BIGINT")
    def batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    pages = _make_pages(spark.newSession())
    extract_search_listings(pages)
    assert pages.select(F.max(batch_bytes("body"))).first()[0] < 4 << 20


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "12345678")
    extract_search_listings(_make_pages(session))
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345678"
