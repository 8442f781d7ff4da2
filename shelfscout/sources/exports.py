"""Parse listings from JSON Lines files that users export from marketplaces such as Amazon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from shelfscout.functions import json_values, numbers
from shelfscout.scaling.skew import keep_where, ensure_min_partitions
from shelfscout.sources.schemas import LISTING_DEFAULTS, LISTING_FIELDS

_NUMBER_NORMALIZERS = {
    "price": numbers.normalize_price,
    "sales_count": numbers.normalize_sales_count,
    "rating": numbers.normalize_rating,
}


def _with_parsed_record(exports: DataFrame, field_names: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} VARIANT" for name in field_names)
    return json_values.with_parsed_json(
        ensure_min_partitions(exports), "record_text", schema, "record"
    )


def _extract_record_field(name: str, data_type: str) -> Column:
    """Extract a listing field, using a type wide enough for values that overflow ``data_type``."""
    value = col(f"record.{name}")
    if data_type == "string":
        parsed_value = json_values.as_string(value)
        wide_type = "string"
    elif data_type == "array<string>":
        parsed_value = json_values.as_string_array(value)
        wide_type = "array<string>"
    elif data_type == "int":
        parsed_value = json_values.as_whole_number(value)
        wide_type = "double"
    else:
        parsed_value = json_values.as_number_text(value)
        wide_type = "string"
    if name not in LISTING_DEFAULTS:
        return parsed_value
    return json_values.default_if_absent(
        value, lit(LISTING_DEFAULTS[name]).cast(wide_type), parsed_value
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each line into listing fields, setting ``is_malformed`` if it is not a JSON object.

    Missing keys get their defaults, explicit nulls stay null, and values of the wrong type become
    null. Numbers are not narrowed, so that validation can reject overflows.
    """
    fields = {
        name: _extract_record_field(name, data_type)
        for name, data_type in LISTING_FIELDS.items()
    }
    records = _with_parsed_record(exports, list(LISTING_FIELDS))
    return records.withColumns({**fields, "is_malformed": isnull("record")}).drop(
        "record"
    )


def parse_formatted_numbers(exports: DataFrame) -> DataFrame:
    """Parse price, sales count and rating from records where at least one of them is a string."""
    string_values_df = _with_parsed_record(exports, list(_NUMBER_NORMALIZERS)).select(
        "export_id",
        *(
            json_values.as_string(col(f"record.{name}")).alias(name)
            for name in _NUMBER_NORMALIZERS
        ),
    )
    return keep_where(
        string_values_df, f"coalesce({', '.join(_NUMBER_NORMALIZERS)}) IS NOT NULL"
    ).withColumns(
        {name: normalize(col(name)) for name, normalize in _NUMBER_NORMALIZERS.items()}
    )
