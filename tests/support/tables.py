"""Helpers for building small test tables and inspecting a folder of tables without Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscout.queries.index import all_queries
from shelfscout.queries.statements import render_sql
from shelfscout.sources.schemas import SCHEMAS, get_schema_ddl

Row = dict[str, object]


def make_arrow_table(table: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
    )


def frame(spark: SparkSession, table: str, *rows: Row) -> DataFrame:
    """Create a DataFrame with the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), get_schema_ddl(table))


def write_tables(folder: Path, **tables: Iterable[Row]) -> str:
    """Write a Parquet snapshot of all declared tables. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def rows_of(df: DataFrame) -> list[Row]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


class Dataset:
    """A folder of Parquet tables to query with Spark or DuckDB. Spark results are cached."""

    def __init__(
        self, spark: SparkSession, folder: str, pool: ThreadPoolExecutor
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._pool = pool
        self._results: dict[str, Future[pa.Table]] = {}

    def rows(self, table: str) -> list[Row]:
        """Read the rows of an input table."""
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def start(self, *queries: str) -> None:
        """Start queries in the background; concurrency improves CPU utilization on small data."""
        for name in queries:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, all_queries()[name])

    def _run(self, query: Callable[..., DataFrame]) -> pa.Table:
        return query(self.spark, self.folder).toArrow()

    def result(self, query: str) -> list[Row]:
        """Return the result rows of a Spark query, running it if needed."""
        self.start(query)
        return self._results[query].result().to_pylist()

    def stated(self, name: str, **table_overrides: Iterable[Row]) -> list[Row]:
        """Run a named SQL statement in DuckDB, optionally overriding the rows of some tables."""
        with duckdb.connect() as connection:
            for file in Path(self.folder).glob("*.parquet"):
                if file.stem in table_overrides:
                    connection.register(
                        file.stem,
                        make_arrow_table(file.stem, table_overrides[file.stem]),
                    )
                elif file.stem in SCHEMAS:
                    connection.read_parquet(str(file)).create_view(file.stem)
            result = connection.sql(render_sql(name))
            return [
                dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
            ]
