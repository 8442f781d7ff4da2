"""Parse numbers from display text and compute means with enough precision for ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, replace, try_divide, when

from shelfscout.functions.text import first_match

# Wide enough for validation to detect and reject amounts that would overflow the catalogue schema.
WIDE_DECIMAL = "decimal(38,6)"

# Number formats used by marketplaces.
PLAIN_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
PRICE_PATTERN = r"([0-9]+\.?[0-9]*)"
SALES_PATTERN = r"(?<![0-9])([0-9]++)\s*+sold"
RATING_PATTERN = rf"\A\s*({PLAIN_NUMBER_PATTERN})(?!\S)"


def normalize_price(text: Column) -> Column:
    """Parse the first number after removing commas; return 0 if none is found, null on overflow."""
    digits = first_match(replace(text, lit(","), lit("")), PRICE_PATTERN)
    return when(text.isNotNull(), coalesce(digits, lit("0")).try_cast(WIDE_DECIMAL))


def normalize_sales_count(text: Column) -> Column:
    """Parse the digits just before 'sold'; return 0 if none are found, null on overflow."""
    digits = first_match(lower(text), SALES_PATTERN)
    return when(text.isNotNull(), coalesce(digits, lit("0")).try_cast("bigint"))


def normalize_rating(text: Column) -> Column:
    """The first token if it is a plain number, as in '4.8 out of 5 stars'; otherwise null."""
    return first_match(text, RATING_PATTERN).try_cast(WIDE_DECIMAL)


def mean(total: Column, count: Column) -> Column:
    """Compute the mean of two-decimal values from their sum and count; null if the count is 0.

    Spark's ``avg`` rounds decimals to six places. Scaling to integers before dividing rounds only
    once, so equal means produce equal doubles and rankings use their tie-breakers as intended.
    """
    return try_divide((total * 100).cast("double"), count * 100)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0 or either is null."""
    return coalesce(try_divide(part * 100, total), lit(0.0))
