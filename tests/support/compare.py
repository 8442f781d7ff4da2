"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        return tuple(
            sorted((name, _normalize_value(field)) for name, field in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        # Scale slightly so that round values, such as 0.125, do not fall on a rounding boundary.
        return float(f"{value * 1.0000000000137:.9g}")
    return value


def drop_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    """Return the rows without the given columns."""
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {extra[:2]};\n"
            f"{len(missing)} missing rows, such as {missing[:2]}"
        )
