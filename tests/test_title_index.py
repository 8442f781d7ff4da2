"""Tests that competitor lookup runs in linear time, even when words share a prefix."""

import time

from shelfscout.operators import title_index
from shelfscout.scaling.scratch import checkpoint_df


def test_lookup_avoids_pairwise_comparison_for_shared_stem(spark):
    num_products = 60_000
    products_df = spark.range(num_products).selectExpr(
        "'wonder' || translate(lpad(string(id), 5, '0'), '0123456789', 'abcdefghij') AS title",
        "'eBay' AS platform",
        "'Home' AS category",
        "1 AS copies",
    )
    title_words_df = checkpoint_df(title_index.title_words(products_df))
    stems_df = checkpoint_df(
        title_index.word_stems(products_df).filter("key = xxhash64('wonder')")
    )
    start_time = time.monotonic()
    competitors_df = title_index.lookup_candidate_competitors(
        products_df,
        lambda keys: keys.rows_of(title_words_df, "key"),
        lambda keys: keys.rows_of(stems_df, "key"),
    )
    assert competitors_df.filter("title != '' AND copies = 1").count() == num_products
    assert time.monotonic() - start_time < 60
