"""Collect Spark input and shuffle metrics for a block of code from the event log."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from shelfscout.session import session_settings


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    ``bytes_read``, ``rows_read``, ``bytes_shuffled`` and ``rows_shuffled`` are summed over tasks.
    ``task_memory`` is the highest peak execution memory of any task, in bytes.
    """
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = Counter()
    (log_dir := scratch / uuid.uuid4().hex).mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        # Disable Parquet vectored I/O because Spark does not count the bytes it reads.
        with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
            yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as events:
        for line in events:
            if (
                line.startswith('{"Event":"SparkListenerTaskEnd"')
                and '"Task Metrics"' in line
            ):
                task = json.loads(line)["Task Metrics"]
                metrics["bytes_read"] += task["Input Metrics"]["Bytes Read"]
                metrics["rows_read"] += task["Input Metrics"]["Records Read"]
                metrics["rows_shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes_shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["task_memory"] = max(
                    metrics["task_memory"], task["Peak Execution Memory"]
                )
