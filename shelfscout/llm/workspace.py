"""Temporary storage for corpus-sized intermediate tables that must be cleaned up after use."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfscout.scaling.scratch import new_scratch_path
from shelfscout.session import session_settings

# Upstream shuffle files are no longer needed once a table is written to shared storage.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table (in shared scratch space by default) and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "result")
    with session_settings(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory on shared storage that is deleted when the ``with`` block exits.

    Results needed afterwards must first be written outside it with ``materialize``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_scratch_path(spark, "work")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._numbers = count()

    def __enter__(self) -> Workspace:
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that lasts until the ``with`` block exits."""
        return materialize(df, f"{self._folder}/{next(self._numbers)}")
