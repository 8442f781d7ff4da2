"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, hour, lit, timestamp_add, weekday

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_seconds(timestamp: datetime) -> int:
    """Return whole seconds since the Unix epoch, treating the naive datetime as UTC."""
    return int((timestamp - _EPOCH).total_seconds())


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, unaffected by DST transitions."""
    return (end - start).cast("decimal(18,6)")
