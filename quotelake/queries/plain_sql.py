"""Independent DuckDB SQL reference implementations of the built-in queries.

A statement includes another statement or a shared fragment by writing ``$name`` for ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$([a-z][a-z0-9_]*)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_version(name: str) -> bool:
    """Return whether the named query has a SQL version."""
    return name in _files()


def statement(name: str) -> str:
    """Return the named SQL with includes expanded; it reads views named after the tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)
