"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscout.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfscout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that all downstream steps read the same result."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table gives the planner accurate size statistics. Iterative jobs need
    this because size estimates multiply at every join and would grow without bound.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
