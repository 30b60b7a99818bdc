"""Reference SQL statements for validating query results with DuckDB.

Each package stores them in its `sql` folder, one file per result. A `{{name}}` placeholder expands
to the statement of that name as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for `name`."""
    return name in _files()


def get_statement(name: str) -> str:
    """Return the SQL statement for `name` with all placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", template
    )
