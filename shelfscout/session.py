"""Spark session settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    # A research run has about a hundred stages; cache their generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, so generated code can skip session-level class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Without this, a stream would accumulate checkpoint files from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Defaults that the cluster configuration or the caller can override.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet skips pages by value for IN lists up to this length, and by range for longer ones.
    IN_FILTER_THRESHOLD_KEY: "128",
}


def build_session(
    app_name: str = "shelfscout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, default in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for steps AQE cannot size, e.g. model calls and stateful ops."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results once all have finished."""
    with ThreadPoolExecutor() as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
