"""Read Parquet tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscout.sources.schemas import SCHEMAS, get_schema_ddl


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored files or has a different type."""


def scan_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the files at ``path`` using the declared schema of ``table``."""
    return spark.read.schema(get_schema_ddl(table)).parquet(path)


def scan_validated_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Like ``scan_table``, but fail fast instead of reading a missing column as nulls."""
    actual_types = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{path} is no valid {table} table: {'; '.join(mismatches)}"
        )
    return scan_table(spark, path, table)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match ``table``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in SCHEMAS[table].items()
        )
    )


def build_range_predicates(df: DataFrame, *columns: str) -> list[str]:
    """Build a SQL predicate for the min/max range of each numeric, date or timestamp column.

    With predicate pushdown, a scan can use Parquet statistics to skip files outside the range.
    """
    bounds_exprs = (
        f"array(CAST(min({name}) AS STRING), CAST(max({name}) AS STRING))"
        for name in columns
    )
    return [
        "false" if low is None else f"{name} BETWEEN '{low}' AND '{high}'"
        for name, (low, high) in zip(
            columns, df.selectExpr(*bounds_exprs).first(), strict=True
        )
    ]


def create_single_row_df(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame, such as a run record."""
    return spark.sql("SELECT 1").select(
        *(value.alias(name) for name, value in values.items())
    )
