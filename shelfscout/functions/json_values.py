"""Typed accessors for JSON stored as VARIANT, which distinguishes missing keys from JSON nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    md5,
    rint,
    schema_of_variant,
    size,
    to_json,
    when,
)

from shelfscout.functions.numbers import PLAIN_NUMBER_PATTERN

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed_json(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is exactly one JSON object.

    Spark ignores trailing content after the first JSON value, so the input is wrapped in a
    two-element array. The second element is a sentinel containing the input's hash, which input
    that closes the array early cannot forge. Duplicate keys in a VARIANT resolve to the last value;
    Spark supports this only through a session config, which is read at execution time.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = concat(lit("["), json_col, lit(',{"_seal":"'), "_seal", lit('"}]'))
    parsed = from_json(
        wrapped_json, f"ARRAY<STRUCT<{fields_ddl}, _seal STRING>>", _STRICT_JSON
    )
    has_valid_sentinel = (size(output_col) == 2) & (
        get(output_col, 1)["_seal"] == col("_seal")
    )
    # Use explode to stop the optimizer from inlining the expression into every filter on it.
    return (
        df.withColumn("_seal", explode(array(md5(json_col))))
        .withColumn(output_col, explode(array(parsed)))
        .withColumn(output_col, when(has_valid_sentinel, get(output_col, 0)))
        .drop("_seal")
    )


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.try_cast("STRUCT<>").isNotNull()


def default_if_absent(value: Column, default: Column, otherwise: Column) -> Column:
    """Return ``default`` for a missing key, else ``otherwise``. A JSON null counts as present."""
    return when(value.isNull(), default).otherwise(otherwise)


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    return when(is_string(value), value.cast("string"))


def as_string_array(value: Column) -> Column:
    """Cast a JSON array of strings and nulls to ``array<string>``; return null otherwise."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))


def as_number_text(value: Column) -> Column:
    """Return a JSON number or plain numeric string as a string, or null for anything else.

    Keeping it as a string ensures it is rounded only once, on the final cast, whatever its size.
    """
    text = value.cast("string")
    is_plain_number = text.rlike(rf"\A{PLAIN_NUMBER_PATTERN}\z")
    return when(
        is_plain_number | schema_of_variant(value).rlike("^(DOUBLE|DECIMAL)"), text
    )


def as_whole_number(value: Column) -> Column:
    """Return a whole number as a double to avoid integer overflow, or null for anything else."""
    text = as_number_text(value)
    number = text.try_cast("double")
    return when((rint(number) == number) & ~text.rlike(r"\.0*[1-9][0-9]*\z"), number)


def to_json_message(struct_col: Column) -> Column:
    """Serialize a struct to JSON for external systems, with explicit nulls and ISO 8601 times."""
    return to_json(
        struct_col,
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )
