"""Label propagation and personalised PageRank on the graph of tracked keywords and products."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, lit

from shelfscout.operators.keywords import join_keyword_products
from shelfscout.operators.reports import is_winner
from shelfscout.scaling.scratch import materialize_to_scratch
from shelfscout.scaling.skew import first_per_group, lookup, without_copies
from shelfscout.session import get_shuffle_partitions

# Fraction of a node's affinity propagated in each iteration; the rest teleports to the seed nodes.
DAMPING_FACTOR = 0.85
AFFINITY_ITERATIONS = 20

# Number of affinity iterations between checkpoints, which truncate the lineage.
_CHECKPOINT_INTERVAL = 4


def propagate_categories(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Label uncategorised products with the most common category among those sharing a keyword.

    Iterates until no new labels are assigned. A product is labelled in the first iteration in
    which any neighbour has a category, so only products labelled in the previous iteration can
    vote, and earlier ones are dropped from the edges. Votes are pre-aggregated per keyword to
    avoid a product self-join.
    """
    initial_labels = products.selectExpr("id", "nullif(category, '') AS category")
    edges = materialize_to_scratch(
        join_keyword_products(keywords, initial_labels, "category")
    )
    labels_by_round = [
        initial_labels.filter("category IS NOT NULL").withColumn("round_number", lit(0))
    ]
    for round_number in count(1):
        keyword_votes = (
            edges.filter("category IS NOT NULL")
            .groupBy("keyword_id", "category")
            .agg(F.count("*").alias("voters"))
        )
        unlabelled = edges.filter("category IS NULL").drop("category")
        product_votes = (
            lookup(unlabelled, keyword_votes, ["keyword_id"], "inner")
            .groupBy("product_id", "category")
            .agg(F.sum("voters").alias("votes"))
        )
        top_labels = first_per_group(
            product_votes, ["product_id"], [desc("votes"), "category"]
        )
        edges = materialize_to_scratch(
            lookup(unlabelled, top_labels.drop("votes"), ["product_id"])
        )
        newly_labelled = edges.filter("category IS NOT NULL")
        if newly_labelled.isEmpty():
            break
        labels_by_round.append(
            newly_labelled.select("product_id", "category", lit(round_number))
        )
    return (
        products.select("id")
        .join(
            without_copies(reduce(DataFrame.union, labels_by_round), ["id"]),
            "id",
            "left",
        )
        .withColumnRenamed("id", "product_id")
    )


def compute_winner_affinity(
    keywords: DataFrame,
    products: DataFrame,
    metrics: DataFrame,
    rounds: int = AFFINITY_ITERATIONS,
) -> DataFrame:
    """Run personalised PageRank over keywords and products, seeded at past and current winners.

    The graph is bipartite, so product values from even iterations never mix with those from odd
    ones. Both series are propagated together as the columns ``even`` and ``odd``, so each edge is
    traversed once per iteration instead of once in each direction. ``rounds`` must be even.
    """
    if rounds < 2 or rounds % 2:
        raise ValueError(f"rounds must be a positive even number, not {rounds}")
    edges = _build_weighted_edges(keywords, products, metrics)
    max_degree_expr = F.max(greatest("product_links", "keyword_links"))
    edge_count, max_degree = edges.agg(F.count("*"), max_degree_expr).first()
    has_hot_node = (max_degree or 0) * get_shuffle_partitions(
        edges.sparkSession
    ) > edge_count

    def propagate_ranks(ranks: DataFrame, source: str, target: str) -> DataFrame:
        # A plain join reuses the previous aggregation's partitioning, but cannot be split for skew.
        join_key = [f"{source}_id"]
        joined = (
            lookup(edges, ranks, join_key, "inner")
            if has_hot_node
            else edges.join(ranks, join_key)
        )
        restart = (1 - DAMPING_FACTOR) * F.max("seed") if target == "product" else 0
        return joined.groupBy(f"{target}_id").agg(
            *(
                (
                    restart + DAMPING_FACTOR * expr(f"sum({series} / {source}_links)")
                ).alias(series)
                for series in ("even", "odd")
            ),
            F.count("*").alias("link_count"),
        )

    product_ranks = edges.groupBy("product_id").agg(
        F.max("seed").alias("even"), ((1 - DAMPING_FACTOR) * F.max("seed")).alias("odd")
    )
    for round_number in range(2, rounds + 1, 2):
        keyword_ranks = propagate_ranks(product_ranks, "product", "keyword")
        if round_number % _CHECKPOINT_INTERVAL == 0 or round_number == rounds:
            keyword_ranks = materialize_to_scratch(keyword_ranks)
        product_ranks = propagate_ranks(keyword_ranks, "keyword", "product")
    return keyword_ranks.selectExpr(
        "'keyword' AS node_type",
        "keyword_id AS node_id",
        "link_count",
        "odd AS affinity",
    ).union(product_ranks.selectExpr("'product'", "product_id", "link_count", "even"))


def _build_weighted_edges(
    keywords: DataFrame, products: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Build keyword-product edges with the degrees of both nodes and the product's ``seed``."""
    winners = (
        metrics.filter(is_winner())
        .selectExpr("product_id AS id", "1D AS won")
        .distinct()
    )
    edges = materialize_to_scratch(
        join_keyword_products(
            keywords, products.join(winners, "id", "left"), "nvl(won, 0) AS seed"
        )
    )
    weighted_edges = edges
    for node_type in ("product", "keyword"):
        degrees = edges.groupBy(f"{node_type}_id").agg(
            F.count("*").alias(f"{node_type}_links")
        )
        weighted_edges = lookup(weighted_edges, degrees, [f"{node_type}_id"])
    return materialize_to_scratch(weighted_edges)
