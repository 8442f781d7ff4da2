"""Reference DuckDB SQL that defines each query's expected result; the tests compare the two.

``sql/<query>.sql`` defines a full result. ``sql/parts`` holds shared subqueries, and the
deterministic part of results that also have unspecified columns such as generated ids.
``{{name}}`` is a placeholder for another statement. The SQL is written for clarity, not for speed,
and shares no code with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries whose full result is defined in SQL."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def render_sql(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders into subqueries."""
    (path,) = _FOLDER.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
