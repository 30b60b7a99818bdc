"""Helpers that format Python values as SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def sql_text(value: str) -> str:
    """Escape and quote `value` for SQL that cannot use parameters, such as a view definition."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array_literal(values: Iterable[float], element_type: str) -> str:
    """Encode a non-empty array as a single literal, so query planning stays fast at any length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
