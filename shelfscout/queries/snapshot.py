"""Read-only access to a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscout.inference.batch import ResponseSource, LoggedResponseSource
from shelfscout.scaling.scratch import new_scratch_path
from shelfscout.sources.files import AtomicFolder
from shelfscout.sources.tables import scan_table
from shelfscout.sources.warehouse import Warehouse

# Default as-of timestamp for queries. It is a fixed value rather than the wall-clock time,
# so that a snapshot always gives the same results.
AS_OF = datetime(2024, 1, 31, 12)


@dataclass(frozen=True)
class Snapshot:
    """The Parquet tables in ``folder``, read by name, as in ``snapshot["products"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return scan_table(self.spark, self.path(table), table)

    def __contains__(self, table: str) -> bool:
        return AtomicFolder(self.spark, self.folder).exists(f"{table}.parquet")

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet files."""
        return f"{self.folder}/{table}.parquet"

    def replies(self) -> ResponseSource:
        """Return a response source that replays the snapshot's log instead of calling a model."""
        return LoggedResponseSource(self["model_replies"])

    def warehouse(self, *tables: str) -> Warehouse:
        """Create a scratch warehouse with the given tables attached."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        if tables:
            warehouse.attach({table: self.path(table) for table in tables})
        return warehouse
