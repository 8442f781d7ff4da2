"""Shared column expressions for corpus operators, and keys for joining results to input rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

KEY_TYPE = "STRUCT<doc_id: BIGINT, variant: INT>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text()).alias("text")


def document_key() -> Column:
    """Return a key that identifies a document and sorts by id, even with null or duplicate ids."""
    return struct(doc_id(), F.hash(text()).alias("variant")).alias("key")


def tie_breaker() -> Column:
    """Return the input partition id, which lets range partitioning split identical rows."""
    return spark_partition_id().alias("tie_breaker")


def to_keyed_texts(docs: DataFrame, readable: bool = False) -> DataFrame:
    """Select each row's ``key`` and ``text``, using ``sanitized_text`` if ``readable`` is set."""
    return docs.select(document_key(), sanitized_text() if readable else text())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and nest its columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that comparisons use exact integers."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(10_000)
