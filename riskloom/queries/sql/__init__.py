"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

There is one directory per query module, plus one for shared SQL. Each ``<name>.sql`` reads the
input tables through views of the same name. An ``{{other}}`` placeholder expands to the statement
in ``other.sql`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
