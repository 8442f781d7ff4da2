"""Predict a product's category, market price and win probability from its listing.

All three are linear models over a bag of tokens, and use every token and every label. A fifth of
the labelled products, chosen by id, is held out for evaluation and never influences a
prediction.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Generic, TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    when,
)

from shelfscout.functions.text import distinct_words, fold
from shelfscout.learning.naive_bayes import DECIMALS, predict_categories
from shelfscout.operators.history import get_latest_analyses
from shelfscout.operators.reports import is_winner
from shelfscout.operators.scoring import with_profit_potential
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup

Model = TypeVar("Model", DataFrame, PipelineModel)

# Tokens are hashed into this many features, which bounds the weights broadcast to the executors.
NUM_HASHED_FEATURES = 1 << 16

# Additive smoothing for naive Bayes: the pseudocount for every token in every category.
SMOOTHING = 0.1

# Products whose id is divisible by this are held out.
HOLDOUT_MODULUS = 5


def _categorical_tokens(**columns: Column) -> Column:
    """Build tokens like 'platform=etsy' that cannot collide with words; null gives 'platform='."""
    tokens = (
        concat_ws("", lit(f"{name}="), columns[name].cast("string")) for name in columns
    )
    return array(*tokens)


def _log2_bucket(column: str) -> Column:
    """Bucket a numeric column on a log2 scale."""
    return floor(log2(col(column).cast("double") + 1))


def _build_examples(
    df: DataFrame, label_col: str, tokens: Column, *extra_cols: str
) -> DataFrame:
    split = (
        when(col(label_col).isNull(), "unlabelled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return df.select(
        col("id").alias("product_id"),
        split.alias("split"),
        label_col,
        tokens.alias("tokens"),
        *extra_cols,
    )


class Predictor(ABC, Generic[Model]):
    """Base class that defines feature extraction, training and evaluation for one target."""

    name: str
    measure: str

    @abstractmethod
    def examples(
        self, products: DataFrame, metrics: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per product with ``product_id``, ``split``, ``tokens`` and the label."""

    @abstractmethod
    def predict(self, model: Model | None, examples: DataFrame) -> DataFrame:
        """Return every example with its prediction, which is null if ``model`` is None."""

    @abstractmethod
    def quality(self, test_predictions: DataFrame) -> float | None:
        """Compute the metric named by ``measure`` on a non-empty set of held-out predictions."""

    @abstractmethod
    def save(self, model: Model, path: str) -> None:
        """Save a model to a new directory."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> Model:
        """Load a saved model."""

    @abstractmethod
    def _fit(self, train_examples: DataFrame) -> Model:
        """Fit a model to a non-empty training set."""

    def train(self, examples: DataFrame) -> Model | None:
        """Fit a model to the training examples, or return None if there are none."""
        train_examples = examples.filter("split = 'train'")
        return None if train_examples.isEmpty() else self._fit(train_examples)


class HashedPredictor(Predictor[PipelineModel]):
    """An MLlib regression on hashed tokens. Increase ``num_features`` for large catalogues."""

    def __init__(self, num_features: int = NUM_HASHED_FEATURES) -> None:
        self.features = num_features

    def save(self, model: PipelineModel, path: str) -> None:
        model.save(path)

    def load(self, spark: SparkSession, path: str) -> PipelineModel:
        return PipelineModel.load(path)

    def _fit_hashed(
        self, estimator: Estimator, train_examples: DataFrame
    ) -> PipelineModel:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=self.features
        )
        return Pipeline(stages=[hashing_tf, estimator]).fit(train_examples)


class CategoryPredictor(Predictor[DataFrame]):
    """Predicts the category from the title using naive Bayes, which is robust to label noise.

    The model is a table with one row per observed (token, category) pair, so neither cardinality is
    capped. A title is scored against the categories that share a word with it, plus the largest.
    """

    name = "category"
    measure = "accuracy"

    def examples(
        self, products: DataFrame, metrics: DataFrame | None = None
    ) -> DataFrame:
        labelled = products.withColumn("known_category", fold("category"))
        # Append an empty token to every title, so that its count gives the category size.
        return _build_examples(
            labelled, "known_category", array_append(distinct_words("title"), "")
        )

    def _fit(self, train_examples: DataFrame) -> DataFrame:
        tokens = train_examples.selectExpr(
            "explode(tokens) AS token", "known_category AS category"
        )
        token_counts = checkpoint_df(tokens.groupBy("token", "category").count())
        vocab_size = token_counts.select("token").distinct().count()
        category_stats = token_counts.groupBy("category").agg(
            log(F.max("count")).alias("prior"),
            log(SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size)).alias(
                "per_word"
            ),
        )
        token_weights = token_counts.filter("token != ''").select(
            "token", "category", log1p(col("count") / SMOOTHING).alias("evidence")
        )
        largest_category = category_stats.orderBy(desc("prior"), "category").limit(1)
        fallback = largest_category.selectExpr("'' AS token", "0D AS evidence", "*")
        return lookup(token_weights, category_stats, ["category"]).unionByName(fallback)

    def save(self, model: DataFrame, path: str) -> None:
        model.write.parquet(path)

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)

    def predict(self, model: DataFrame | None, examples: DataFrame) -> DataFrame:
        labels = examples.select("product_id", "split", "known_category")
        if model is None:
            return labels.selectExpr(
                "*", "string(NULL) AS predicted_category", "double(NULL) AS confidence"
            )
        predictions = predict_categories(model, examples)
        return labels.join(
            predictions.withColumnRenamed("category", "predicted_category"),
            "product_id",
        )

    def quality(self, test_predictions: DataFrame) -> float | None:
        return test_predictions.selectExpr(
            "avg(int(predicted_category = known_category))"
        ).first()[0]


class PricePredictor(HashedPredictor):
    """Predicts the market price of USD-priced products using ridge regression on log price."""

    name = "price"
    measure = "mean_absolute_log_error"

    def examples(
        self, products: DataFrame, metrics: DataFrame | None = None
    ) -> DataFrame:
        context_tokens = _categorical_tokens(
            platform=lower("platform"), category=fold("category")
        )
        usd_products = products.filter("upper(currency) = 'USD'").withColumn(
            "label", log("price")
        )
        return _build_examples(
            usd_products,
            "label",
            concat(distinct_words("title"), context_tokens),
            "price",
        )

    def _fit(self, train_examples: DataFrame) -> PipelineModel:
        ridge = LinearRegression(
            solver="l-bfgs",
            regParam=0.0005,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return self._fit_hashed(ridge, train_examples)

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        expected_price = lit(None).cast("double")
        if model is not None:
            examples = model.transform(examples)
            # Clamp the price, as the token weights of a very long title can sum to an extreme.
            expected_price = expr(
                "round(least(greatest(exp(prediction), 1E-2), 1E8), 2)"
            )
        return examples.select(
            "product_id", "split", "price", expected_price.alias("expected_price")
        )

    def quality(self, test_predictions: DataFrame) -> float | None:
        return test_predictions.selectExpr(
            "avg(abs(ln(expected_price) - ln(price)))"
        ).first()[0]


class WinnerPredictor(HashedPredictor):
    """Predicts a product's win probability using logistic regression on listing data alone."""

    name = "winner"
    measure = "area_under_roc"

    def examples(
        self, products: DataFrame, metrics: DataFrame | None = None
    ) -> DataFrame:
        labels = get_latest_analyses(metrics).select(
            col("product_id").alias("id"), is_winner().alias("is_winner")
        )
        tokens = _categorical_tokens(
            platform=lower("platform"),
            category=fold("category"),
            profit=col("profit_potential"),
            price=_log2_bucket("price"),
            sales=_log2_bucket("sales_count"),
            reviews=_log2_bucket("review_count"),
            rating=F.round(col("rating") * 2),
        )
        labelled = with_profit_potential(products).join(labels, "id", "left")
        return _build_examples(labelled, "is_winner", tokens)

    def _fit(self, train_examples: DataFrame) -> PipelineModel:
        logistic = LogisticRegression(
            family="binomial",
            regParam=0.003,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return self._fit_hashed(
            logistic, train_examples.selectExpr("*", "double(is_winner) AS label")
        )

    def predict(self, model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        probability = lit(None).cast("double")
        if model is not None:
            examples = model.transform(examples)
            probability = F.round(vector_to_array("probability")[1], DECIMALS)
        return examples.select(
            "product_id", "split", "is_winner", probability.alias("win_probability")
        )

    def quality(self, test_predictions: DataFrame) -> float | None:
        scores_and_labels = test_predictions.selectExpr(
            "win_probability AS rawPrediction", "double(is_winner) AS label"
        )
        return BinaryClassificationEvaluator().evaluate(scores_and_labels)


PREDICTORS = {
    predictor.name: predictor
    for predictor in (CategoryPredictor(), PricePredictor(), WinnerPredictor())
}
