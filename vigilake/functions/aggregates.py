"""Aggregate expressions for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(counts: Column | str, where: Column | None = None) -> Column:
    """Sum `counts`, optionally filtered by `where`. Return 0 instead of null if no rows match."""
    count_expr = F.col(counts) if isinstance(counts, str) else counts
    if where is not None:
        count_expr = F.when(where, count_expr)
    return F.coalesce(F.sum(count_expr), F.lit(0))
