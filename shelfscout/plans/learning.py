"""Jobs that train, persist and apply machine learning models on the catalogue."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfscout.learning import niches
from shelfscout.learning.predictors import Model, Predictor
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import ensure_min_partitions
from shelfscout.sources.tables import create_single_row_df
from shelfscout.sources.warehouse import Append, Replace, Warehouse

logger = logging.getLogger(__name__)


def _build_examples(warehouse: Warehouse, predictor: Predictor) -> DataFrame:
    metrics = (
        warehouse.table("product_metrics") if warehouse.has("product_metrics") else None
    )
    return predictor.examples(
        ensure_min_partitions(warehouse.table("products")), metrics
    )


def _store_predictions(
    warehouse: Warehouse,
    predictor: Predictor[Model],
    model: Model | None,
    examples: DataFrame,
) -> DataFrame:
    table = f"{predictor.name}_predictions"
    warehouse.commit(Replace(table, predictor.predict(model, examples)))
    return warehouse.table(table)


def train_predictor(warehouse: Warehouse, predictor: Predictor) -> DataFrame:
    """Train and save a model, then store and return its predictions for all products.

    The evaluation metric on the held-out test set is appended to ``model_quality``.
    """
    examples = checkpoint_df(_build_examples(warehouse, predictor))
    model = predictor.train(examples)
    if model is None:
        return _store_predictions(warehouse, predictor, None, examples)

    # Predict with the reloaded model so the results exactly match those of later runs.
    model_path = f"{warehouse.root}/models/{predictor.name}/{uuid.uuid4().hex}"
    predictor.save(model, model_path)
    reloaded_model = predictor.load(warehouse.spark, model_path)
    predictions = _store_predictions(warehouse, predictor, reloaded_model, examples)
    test_predictions = predictions.filter("split = 'test'")
    test_count = test_predictions.count()
    metric_value = predictor.quality(test_predictions) if test_count else None
    evaluation = create_single_row_df(
        warehouse.spark,
        predictor=lit(predictor.name),
        model_path=lit(model_path),
        test_products=lit(test_count).cast("bigint"),
        measure=lit(predictor.measure),
        value=lit(metric_value).cast("double"),
    )
    warehouse.commit(
        Append("model_quality", evaluation),
        progress={f"{predictor.name}.model": model_path},
    )
    logger.info("%s model: %s %s", predictor.name, predictor.measure, metric_value)
    return predictions


def apply_predictor(warehouse: Warehouse, predictor: Predictor) -> DataFrame:
    """Store and return predictions from the latest saved model, without retraining."""
    model_path = warehouse.progress(f"{predictor.name}.model")
    if model_path is None:
        raise LookupError(
            f"No {predictor.name} model has been trained in {warehouse.root}."
        )
    model = predictor.load(warehouse.spark, model_path)
    return _store_predictions(
        warehouse, predictor, model, _build_examples(warehouse, predictor)
    )


def find_niches(warehouse: Warehouse) -> None:
    """Cluster products, writing assignments to ``product_niches`` and profiles to ``niches``."""
    clustered = niches.cluster_products(
        ensure_min_partitions(warehouse.table("products"))
    )
    warehouse.commit(
        Replace("product_niches", clustered.drop("terms")),
        Replace("niches", niches.describe_niches(clustered)),
    )
