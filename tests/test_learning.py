"""ML models: quality on held-out products, data leakage and edge-case inputs."""

import math

import numpy as np
import pytest
from shelfscout.learning.predictors import PREDICTORS
from shelfscout.plans.learning import apply_predictor, find_niches, train_predictor
from shelfscout.sources.warehouse import Replace
from tests.support.compare import assert_same_rows
from tests.support.tables import frame, rows_of
from tests.support.work import measured


def _expected_split(product_id, label):
    return "unlabelled" if label is None else "train" if product_id % 5 else "test"


def _index_by_product(rows):
    indexed = {row["product_id"]: row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def _get_test_split(sample, query):
    return [row for row in sample.result(query) if row["split"] == "test"]


@pytest.fixture
def two_products(spark, warehouse):
    """Return a warehouse with one training product and one held-out product."""
    mug = {
        "title": "Mug",
        "platform": "Etsy",
        "category": "Home",
        "price": 5,
        "currency": "USD",
    }
    analyses = (
        {"id": key, "product_id": key, "opportunity_score": 3} for key in (1, 5)
    )
    warehouse.commit(
        Replace(
            "products",
            frame(spark, "products", {**mug, "id": 1}, {**mug, "id": 5, "title": ""}),
        ),
        Replace("product_metrics", frame(spark, "product_metrics", *analyses)),
    )
    return warehouse


@pytest.mark.parametrize("predictor", PREDICTORS.values(), ids=PREDICTORS)
def test_saved_model_is_applied_without_training(two_products, predictor):
    predictions = rows_of(train_predictor(two_products, predictor))
    assert all(0 <= list(row.values())[-1] < 6 for row in predictions)
    assert_same_rows(rows_of(apply_predictor(two_products, predictor)), predictions)
    (quality,) = rows_of(two_products.table("model_quality"))
    assert (quality["test_products"], quality["measure"]) == (1, predictor.measure)


def test_niches_include_size_and_top_terms(two_products):
    find_niches(two_products)
    (niche,) = rows_of(two_products.table("niches"))
    assert (niche["niche_size"], niche["top_terms"]) == (
        1,
        [{"term": "mug", "products": 1}],
    )


def test_classifier_handles_many_imbalanced_categories(spark):
    label_expr = "CASE WHEN id < 5000 THEN id DIV 10 WHEN id < 5003 THEN -1 ELSE -2 END"
    products = (
        spark.range(10_000)
        .selectExpr("id", f"replace(string({label_expr}), '-', 'x') AS category")
        .selectExpr(
            "*", "concat('red a', category, ' b', category, ' brand', id) AS title"
        )
    )
    predictor = PREDICTORS["category"]
    examples = predictor.examples(products)
    held_out = predictor.predict(predictor.train(examples), examples).filter(
        "split = 'test'"
    )
    assert all(
        row.predicted_category == row.known_category for row in held_out.collect()
    )


def test_token_seen_once_affects_predicted_price(spark):
    products = {1: ("plain mug", 5), 2: ("plain cup", 5), 3: ("gilded mug", 500)}
    products |= {5: ("gilded cup", None), 10: ("cup", None)}
    rows = (
        {"id": i, "title": t, "price": p, "currency": "USD"}
        for i, (t, p) in products.items()
    )
    predictor = PREDICTORS["price"]
    examples = predictor.examples(frame(spark, "products", *rows))
    prices = _index_by_product(
        rows_of(predictor.predict(predictor.train(examples), examples))
    )
    assert prices[5]["expected_price"] > 3 * prices[10]["expected_price"]


def test_token_shared_by_all_categories_does_not_cause_join_explosion(spark, tmp_path):
    predictor = PREDICTORS["category"]
    products = spark.range(6003).selectExpr(
        "id", "'shared w' || id % 2001 AS title", "string(id % 2001) AS category"
    )
    examples = predictor.examples(products)
    with measured(spark, tmp_path) as metrics:
        accuracy = predictor.quality(
            predictor.predict(predictor.train(examples), examples)
        )
    assert accuracy == 1 and metrics["rows_shuffled"] < 30 * 6003
