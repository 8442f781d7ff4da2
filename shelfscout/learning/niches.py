"""Cluster products into niches by title similarity, ignoring the unreliable category labels."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, broadcast, col, count, desc, explode

from shelfscout.functions.text import extract_key_terms
from shelfscout.operators.reports import collect_ranked_list
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import top_n_per_group

DEFAULT_NUM_NICHES = 20
NUM_TOP_TERMS = 10

# Terms are hashed into this many dimensions, which bounds the size of the cluster centroids.
NUM_FEATURES = 1 << 13


def cluster_products(
    products: DataFrame, num_niches: int = DEFAULT_NUM_NICHES, seed: int = 0
) -> DataFrame:
    """Cluster products into niches using spherical k-means over their distinct key ``terms``.

    Products without key terms are dropped; those with the same terms share a niche.
    """
    product_terms = checkpoint_df(
        products.select(
            col("id").alias("product_id"),
            array_distinct(extract_key_terms("title")).alias("terms"),
        )
    ).filter("size(terms) > 0")
    if product_terms.isEmpty():
        return product_terms.selectExpr(
            "*", "0 AS term_count", "0 AS niche_id", "0L AS niche_size"
        )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    vectors = hashing_tf.transform(product_terms)
    kmeans = KMeans(
        k=num_niches, distanceMeasure="cosine", predictionCol="niche_id", seed=seed
    )
    assignments = checkpoint_df(kmeans.fit(vectors).transform(vectors).drop("features"))
    niche_sizes = assignments.groupBy("niche_id").agg(count("*").alias("niche_size"))
    return assignments.join(broadcast(niche_sizes), "niche_id").selectExpr(
        "product_id", "terms", "size(terms) AS term_count", "niche_id", "niche_size"
    )


def describe_niches(
    assignments: DataFrame, num_terms: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return each niche's size and most frequent terms."""
    group_cols = ["niche_id", "niche_size"]
    term_counts = (
        assignments.select(*group_cols, explode("terms").alias("term"))
        .groupBy(*group_cols, "term")
        .agg(count("*").alias("products"))
    )
    top_terms = top_n_per_group(
        term_counts, group_cols, [desc("products"), "term"], num_terms
    )
    return top_terms.groupBy(*group_cols).agg(
        collect_ranked_list("term", "products").alias("top_terms")
    )
