"""Skew-handling utilities match naive implementations and split hot keys across partitions."""

import random
import time
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shelfscout.functions.numbers import normalize_sales_count
from shelfscout.operators.competition import (
    compute_competition_levels,
    find_similar_products,
)
from shelfscout.operators.near_titles import find_similar_title_pairs
from shelfscout.queries import reports
from shelfscout.queries.collection import extract_shopify_products
from shelfscout.rules import DEFAULT_RULES
from shelfscout.scaling import ordering
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.tables import rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows (about 50% one key, 25% null key) with tied and null values."""
    pick = random.Random(3).choice
    rows = [
        (
            row_id,
            pick([0, 0, None, pick(range(300))]),
            pick([None, 1, 2, 3]),
            pick([None, -4, 7]),
        )
        for row_id in range(3000)
    ]
    return checkpoint_df(
        spark.createDataFrame(rows, "id INT, key INT, time INT, amount INT")
    )


def _get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_sliced_window_matches_native_window(skewed):
    sliced = ordering.slice_skewed_groups(skewed, ["key"], ["time", "id"])
    actual = ordering.add_group_window_columns(
        sliced, ["key"], ["amount"], {"total": col("amount")}
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("time", "id")
    expected = skewed.withColumns(
        {
            "position": row_number().over(ordered_window),
            "group_size": count("*").over(group_window),
            "previous": lag(struct("amount")).over(ordered_window),
            "following": lead(struct("amount")).over(ordered_window),
            "total": F.sum(coalesce("amount", lit(0))).over(ordered_window),
        }
    )
    assert_same_rows(rows_of(actual.select(*expected.columns)), rows_of(expected))


def test_slicing_handles_cluster_scale_partition_count(spark):
    df = spark.range(60_000).selectExpr("id", "id % 2 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        actual = ordering.add_group_window_columns(
            ordering.slice_skewed_groups(df, ["key"], ["id"]), ["key"]
        )
        assert actual.filter("position = id DIV 2 + 1").count() == 60_000


def test_slices_are_smaller_than_average_partition(skewed):
    sizes = (
        ordering.slice_skewed_groups(skewed, ["key"], ["time", "id"])
        .groupBy("key", "_slice")
        .count()
    )
    assert max(row["count"] for row in sizes.collect()) < 3000 / 8


@pytest.mark.parametrize(
    "item", ["id * 7919 % 3001", "-id", "IF(id % 500 = 0, -id, NULL)"]
)
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_k_smallest_matches_sorting_every_prefix(skewed, keys, item):
    df = skewed.withColumn("item", expr(item))
    actual = ordering.add_running_k_smallest(
        ordering.slice_skewed_groups(df, keys, ["id"]), keys, "item", 3
    )
    results = rows_of(actual.orderBy("id"))
    smallest = {}
    assert len(results) == 3000
    for row in results:
        group = row["key"] if keys else None
        smallest[group] = sorted({*smallest.get(group, ()), row["item"]} - {None})[:3]
        assert row["least"] == smallest[group]


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    order = [desc_nulls_last("time"), "id"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ordering.add_global_row_number(skewed, order, "place", start=2**40)
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    row_numbers = [row.place for row in numbered.orderBy(*order).collect()]
    assert row_numbers == list(range(2**40, 2**40 + 3000))


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 10 < 9, 0, id) AS key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in _get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"]), capsys
        )


def _make_similar_products(spark, size, platform_expr):
    return spark.range(size).selectExpr(
        "id",
        "'Red Steel Ring With Gift Box #' || id AS title",
        f"{platform_expr} AS platform",
        "'' AS category",
    )


def test_billions_of_matches_are_counted_without_materializing_pairs(spark):
    products = _make_similar_products(spark, 90_000, "string(id % 3)")
    uncapped = compute_competition_levels(
        products, replace(DEFAULT_RULES, competitor_cap=None)
    )
    levels = uncapped.groupBy(
        "match_count", "competitor_count", "competition_level"
    ).count()
    assert [tuple(row) for row in levels.collect()] == [
        (60_000, 60_000, "Very High", 90_000)
    ]


def test_same_platform_matches_do_not_count_toward_similar_product_limit(spark):
    products = _make_similar_products(spark, 30_000, "IF(id < 29997, 'eBay', 'Etsy')")
    counts = (
        find_similar_products(products, products, size=2)
        .groupBy("similar_id", "place")
        .count()
    )
    expected = {(0, 1, 3), (1, 2, 3), (29_997, 1, 29_997), (29_998, 2, 29_997)}
    assert set(map(tuple, counts.collect())) == expected


def test_near_duplicate_titles_on_same_platform_are_not_paired(spark):
    products = _make_similar_products(spark, 40_000, "IF(id = 20000, 'Etsy', 'eBay')")
    assert find_similar_title_pairs(products).count() == 39_999


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = _get_final_plan(reports.top_opportunities(spark, sample.folder), capsys)
    assert "GreaterThanOrEqual(opportunity_score,7.00)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "description" not in plan


def test_store_feed_is_parsed_once(spark, sample):
    listings = extract_shopify_products(spark, sample.folder)
    plan = listings._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("from_json("), plan.count("md5(")) == (1, 1)


def test_very_long_number_is_parsed_in_linear_time(spark):
    texts = spark.range(2).selectExpr(
        "repeat('7', 200000) || IF(id = 0, '', ' 12 sold') AS text"
    )
    start_time = time.monotonic()
    assert texts.select(normalize_sales_count(col("text"))).collect() == [(0,), (12,)]
    assert time.monotonic() - start_time < 10
