"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfscout.queries import (
    catalogue,
    collection,
    inference,
    learning,
    links,
    market,
    reports,
    research,
    scoring,
    streams,
)

_QUERY_MODULES = (
    research,
    collection,
    catalogue,
    scoring,
    inference,
    reports,
    market,
    links,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
