"""Streaming jobs that monitor listings as they are collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfscout.functions.numbers import percentage
from shelfscout.functions.times import hour_start
from shelfscout.operators.listings import reject_reason
from shelfscout.operators.offers import (
    PRICE_SERIES_KEY,
    OBSERVATION_ORDER,
    get_latest_per_series,
    price_drops,
    get_price_observations,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.layouts import collect_partition_names
from shelfscout.sources.warehouse import Append, Change, Replace, Warehouse
from shelfscout.streaming.sink import start_idempotent_sink


def stream_collection_counts(
    listings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of collected and rejected listings in ``collection_counts``.

    Each listing is counted once, in its event-time hour, however late it arrives. A watermark
    cannot guarantee this, so counted ids are stored in ``counted_listings`` instead of the state
    store. Ids increase with arrival, so a batch reads only the few files that overlap its id range.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        incoming = checkpoint_df(
            batch.filter("collected_at IS NOT NULL")
            .select(
                "listing_id",
                hour_start(col("collected_at")).alias("hour_start"),
                "platform",
                reject_reason().isNotNull().cast("bigint").alias("errors"),
            )
            .distinct()
        )
        counts = new_rows = incoming.withColumn("listing_count", lit(1))
        partitions = None
        if warehouse.has("counted_listings"):
            ids = KeySet(incoming, "listing_id")
            partitions = collect_partition_names(incoming, "collection_counts")
            counted = ids.rows_of(warehouse.table("counted_listings"), "listing_id")
            new_rows = new_rows.join(counted, "listing_id", "left_anti")
            existing = warehouse.table("collection_counts", partitions)
            counts = new_rows.unionByName(existing, allowMissingColumns=True)
        return [
            Append("counted_listings", new_rows.select("listing_id")),
            Replace("collection_counts", _aggregate_hourly_counts(counts), partitions),
        ]

    return start_idempotent_sink(
        listings, warehouse, "collection_counts", build_changes, interval=interval
    )


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    listing_count = F.sum("listing_count")
    errors = F.sum("errors")
    return counts.groupBy("hour_start", "platform").agg(
        listing_count.alias("listing_count"),
        errors.alias("errors"),
        percentage(listing_count - errors, listing_count).alias("success_rate"),
    )


def stream_price_drops(
    listings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append an event to ``price_drop_outbox`` whenever an offer's price drops by at least 10%.

    Listings must arrive in event-time order. One older than its offer's latest observation can no
    longer be compared and is routed to ``stale_sightings``. Per-key streaming state would send all
    observations of a promoted offer to one task, so each micro-batch is sliced like a static table.
    Each batch appends its latest observation per offer to ``last_sightings``, where later batches
    look up only the offers they contain.
    """
    series_hash = xxhash64(*PRICE_SERIES_KEY)

    def build_changes(batch: DataFrame) -> list[Change]:
        incoming = checkpoint_df(
            get_price_observations(batch.filter("price > 0 AND currency IS NOT NULL"))
        )
        new_rows = incoming
        late_rows = incoming.limit(0)
        observations = incoming
        if warehouse.has("last_sightings"):
            existing = KeySet(incoming, series_hash).rows_of(
                warehouse.table("last_sightings"), "key"
            )
            latest = checkpoint_df(get_latest_per_series(existing.drop("key")))
            new_rows, late_rows = _split_new_and_late(incoming, latest)
            late_ids = KeySet(late_rows, "listing_id")
            reported = late_ids.rows_of(
                warehouse.table("stale_sightings"), "listing_id"
            )
            late_rows = late_rows.join(reported, "listing_id", "left_anti")
            observations = checkpoint_df(new_rows.unionByName(latest))
        return [
            Append("price_drop_outbox", price_drops(observations)),
            Append("stale_sightings", late_rows),
            Append(
                "last_sightings",
                get_latest_per_series(new_rows).withColumn("key", series_hash),
            ),
        ]

    return start_idempotent_sink(
        listings, warehouse, "price_drops", build_changes, interval=interval
    )


def _split_new_and_late(
    observations: DataFrame, latest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split observations into those newer and those older than the ``latest`` of their series."""
    high_water_marks = latest.select(
        *PRICE_SERIES_KEY, struct(*OBSERVATION_ORDER).alias("seen_until")
    )
    joined = lookup(observations, high_water_marks, PRICE_SERIES_KEY)
    sort_key = struct(*OBSERVATION_ORDER)
    seen_until = col("seen_until")
    is_new = seen_until.isNull() | (sort_key > seen_until)
    is_late = sort_key < seen_until
    return joined.filter(is_new).drop("seen_until"), joined.filter(is_late).drop(
        "seen_until"
    )
