"""A streaming sink that commits micro-batches to a warehouse exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfscout.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_settings,
    get_shuffle_partitions,
)
from shelfscout.sources.warehouse import Change, Warehouse

# Some jobs retain keys indefinitely, so state is stored on disk unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def start_idempotent_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    output_mode: str = "append",
    interval: str | None = None,
    no_data_batches: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``build_changes(batch)`` together with the batch id.

    A batch that Spark replays after a failure is detected by its id and skipped. The checkpoint is
    stored in the warehouse to keep the two in sync. Without a trigger ``interval``, such as
    '1 minute', the query stops after processing all available data. Enable ``no_data_batches`` for
    queries that emit rows when the watermark advances, even without new input.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        last_committed_id = warehouse.progress(job_name)
        if last_committed_id is None or batch_id > last_committed_id:
            warehouse.commit(*build_changes(batch), progress={job_name: batch_id})
        elif batch_id == last_committed_id:
            # Spark commits state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            warehouse.release_news()
        else:
            raise RuntimeError(
                f"The checkpoint of {job_name} is older than the warehouse."
            )

    spark = warehouse.spark
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_DEFAULTS.items()
    }
    settings[SHUFFLE_PARTITIONS_KEY] = str(get_shuffle_partitions(spark))
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        no_data_batches
    ).lower()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, session_settings(spark, settings):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )
