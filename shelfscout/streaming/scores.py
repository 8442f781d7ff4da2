"""Streaming jobs that update scores as model replies and completed analyses arrive.

Late or duplicate delivery does not affect the results. Map-side aggregation prevents a frequently
updated product from becoming a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfscout.operators import history, scoring
from shelfscout.operators.opinions import get_latest_opinions
from shelfscout.plans.indexing import build_index_changes
from shelfscout.plans.setup import next_id
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import broadcast_if_small, lookup, without_copies
from shelfscout.scaling.skipping import MAX_LISTED_KEYS, KeySet
from shelfscout.session import run_concurrently
from shelfscout.sources.layouts import partition_expr, collect_partition_names
from shelfscout.sources.schemas import ANALYSIS_KEY
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse
from shelfscout.streaming.memory import exclude_deleted_products
from shelfscout.streaming.sink import start_idempotent_sink

# Approximate number of products per partition of ``current_scores``.
PRODUCTS_PER_RANGE = 1_000_000

# First id assigned to rows inserted by an upsert when analyses arrive with their own ids.
FIRST_RESERVED_ID = 1 << 62

_ID_RANGE_WIDTH_KEY = "reply_scoring.id_range_width"
_FIRST_STREAMED_ID_KEY = "upsert_metrics.first_id"


def refresh_market_positions(
    warehouse: Warehouse, rules: ScoringRules = DEFAULT_RULES
) -> None:
    """Write each product's model-independent score components to ``market_positions``."""
    products = warehouse.table("products")
    positions = scoring.with_market_position(products, products, rules).select(
        "id", "sales_count", "review_count", "competition_level", "profit_potential"
    )
    warehouse.commit(Replace("market_positions", positions))


def _get_id_range_width(warehouse: Warehouse) -> int:
    """Return the id range width of a ``current_scores`` partition, set once from id sparsity."""
    if warehouse.progress(_ID_RANGE_WIDTH_KEY) is None:
        mean_gap_expr = (
            "nvl(ceil((double(max(id)) - min(id)) / nullif(count(*), 0)), 1)"
        )
        (mean_gap,) = warehouse.table("products").selectExpr(mean_gap_expr).first()
        width = min(max(mean_gap, 1) * PRODUCTS_PER_RANGE, FIRST_RESERVED_ID)
        warehouse.commit(progress={_ID_RANGE_WIDTH_KEY: width})
    return warehouse.progress(_ID_RANGE_WIDTH_KEY)


def current_scores(warehouse: Warehouse) -> DataFrame:
    """Return each product's latest score from ``stream_reply_scoring``."""
    return warehouse.table("current_scores").drop("id_range")


def stream_reply_scoring(
    replies: DataFrame,
    warehouse: Warehouse,
    rules: ScoringRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a product once its trend and demand opinions arrive, and rescore it on newer ones.

    ``current_scores`` has one row per product, and each batch rewrites only the affected id range
    partitions. Competition and profit are computed on the first run; call
    ``refresh_market_positions`` after the catalogue changes. Products deleted by the clean-up job
    are never rescored.
    """
    if not warehouse.has("market_positions"):
        refresh_market_positions(warehouse, rules)
    width = _get_id_range_width(warehouse)
    complete_opinions = get_latest_opinions(replies).dropna(
        subset=["trend_reply_id", "demand_reply_id"]
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        opinions = exclude_deleted_products(warehouse, checkpoint_df(batch), "id")
        opinions = opinions.withColumn("id_range", expr(f"id DIV {width}"))
        positions = KeySet(opinions, "id").rows_of(
            warehouse.table("market_positions"), "id"
        )
        scores = scoring.combine_components(
            positions.join(opinions, "id"), rules
        ).selectExpr(
            "id AS product_id",
            "trend_reply_id",
            "demand_reply_id",
            "trend_score",
            "market_demand",
            "opportunity_score",
            "tier",
            "id_range",
        )
        if not warehouse.has("current_scores"):
            return [Replace("current_scores", scores)]
        partitions = collect_partition_names(opinions, "current_scores")
        existing = warehouse.table("current_scores", partitions)
        unchanged = existing.join(
            opinions.selectExpr("id AS product_id"), "product_id", "left_anti"
        )
        return [Replace("current_scores", unchanged.union(scores), partitions)]

    return start_idempotent_sink(
        complete_opinions, warehouse, "reply_scoring", build_changes, "update", interval
    )


def _build_upsert_changes(
    warehouse: Warehouse,
    updates: DataFrame,
    min_generated_id: int,
    analyses: DataFrame | None = None,
) -> list[Change]:
    """Build the changes that append ``analyses`` to the history and then upsert ``updates``.

    ``merged_updates`` tracks the latest update per product and day. It is partitioned like the
    history, so a batch reads only the date partitions it references, however old. Only analyses
    that match an update key are joined; the other rows in those partitions are copied unchanged.
    """
    dates = updates.select("date_analyzed")
    if analyses is not None:
        dates = dates.union(analyses.select("date_analyzed"))
    partitions, next_free_id = run_concurrently(
        warehouse.spark,
        lambda: collect_partition_names(dates, "product_metrics"),
        lambda: next_id(warehouse, "product_metrics"),
    )
    existing = warehouse.table("product_metrics", partitions)
    analyses = existing.limit(0) if analyses is None else analyses
    previous_updates = (
        warehouse.table("merged_updates", partitions)
        if warehouse.has("merged_updates")
        else None
    )
    latest_updates = checkpoint_df(
        history.get_latest_updates_incremental(updates, previous_updates)
    )
    first_id = max(next_free_id, min_generated_id)
    key_hash = xxhash64(*ANALYSIS_KEY)
    update_keys = broadcast_if_small(
        MAX_LISTED_KEYS, latest_updates.select(key_hash.alias("named"))
    )
    matched, unmatched = (
        existing.union(analyses).join(update_keys, key_hash == col("named"), how)
        for how in ("semi", "anti")
    )
    merged = history.upsert_metrics(
        checkpoint_df(matched), latest_updates, first_id, min_generated_id
    )
    feed_rows = history.join_updates_to_analyses(updates, merged).unionByName(
        analyses, allowMissingColumns=True
    )
    return [
        Replace(
            "product_metrics", merged.unionByName(unmatched), partitions, feed_rows
        ),
        Replace("merged_updates", latest_updates.drop("result"), partitions),
    ]


def stream_upsert_metrics(
    updates: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of completed analyses into ``product_metrics``, keyed by product and day.

    After each micro-batch, the history equals a batch upsert of all updates so far. The query is
    stateless, so a day incurs no cost once it stops receiving updates.
    """
    if warehouse.progress(_FIRST_STREAMED_ID_KEY) is None:
        warehouse.commit(
            progress={_FIRST_STREAMED_ID_KEY: next_id(warehouse, "product_metrics")}
        )

    def build_changes(batch: DataFrame) -> list[Change]:
        return _build_upsert_changes(
            warehouse, batch, warehouse.progress(_FIRST_STREAMED_ID_KEY)
        )

    return start_idempotent_sink(
        updates, warehouse, "upsert_metrics", build_changes, interval=interval
    )


def _select_new_rows(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Return the rows whose id is not yet in ``table``, deduplicated by id.

    Assumes a duplicate has the same date partition as its original. Duplicates are detected from
    the ids alone, which avoids sorting or shuffling the remaining rows in full.
    """
    ids = checkpoint_df(rows.select("id", partition_expr(table).alias("day")))
    existing = warehouse.table(
        table, [day for (day,) in ids.select("day").distinct().collect()]
    )
    existing_ids = KeySet(ids, "id").rows_of(existing, "id").select("id")
    id_counts = ids.select("id").union(existing_ids).groupBy("id").count()
    duplicate_ids = broadcast_if_small(
        MAX_LISTED_KEYS, id_counts.filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return rows
    unique, duplicates = (
        lookup(rows, duplicate_ids, ["id"], how) for how in ("anti", "semi")
    )
    return unique.unionByName(
        checkpoint_df(
            without_copies(duplicates, ["id"]).join(existing_ids, "id", "anti")
        )
    )


def stream_store_scorings(
    products: DataFrame,
    metrics: DataFrame,
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest products and analyses with their source ids, and upsert updates into the history.

    Rows may be late or duplicated, and a product may arrive after its scores. An update applies to
    analyses received in the same or an earlier batch. Every score is published to the change feed.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        def select_source(source: str) -> DataFrame:
            return batch.dropna(subset=source).select(f"{source}.*")

        new_products, new_analyses, batch_updates = run_concurrently(
            warehouse.spark,
            lambda: _select_new_rows(warehouse, "products", select_source("products")),
            lambda: _select_new_rows(
                warehouse, "product_metrics", select_source("metrics")
            ),
            lambda: checkpoint_df(select_source("updates")),
        )
        changes = [
            Append("products", new_products),
            *build_index_changes(warehouse, new_products),
        ]
        if batch_updates.isEmpty():
            return [*changes, Append("product_metrics", new_analyses)]
        return changes + _build_upsert_changes(
            warehouse, batch_updates, FIRST_RESERVED_ID, new_analyses
        )

    combined = products.select(struct("*").alias("products"))
    for name, rows in {"metrics": metrics, "updates": updates}.items():
        combined = combined.unionByName(rows.select(struct("*").alias(name)), True)
    return start_idempotent_sink(
        combined, warehouse, "store_scorings", build_changes, interval=interval
    )
