"""Column expressions for cleaning and parsing free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase placeholders that reporters enter when they have no information to give.
PLACEHOLDER_VALUES = ("", "none", "unknown", "n/a")


def is_informative(text_col: str) -> Column:
    """Check that a text value is neither null nor a placeholder."""
    return F.col(text_col).isNotNull() & ~F.lower(F.trim(text_col)).isin(
        *PLACEHOLDER_VALUES
    )


def parse_list_items(text_col: str) -> Column:
    """Split a free-text list into distinct lowercase items, dropping placeholders."""
    items = F.transform(
        F.split(text_col, r"[,;\r\n]"), lambda item: F.lower(F.trim(item))
    )
    return F.array_except(items, F.lit(list(PLACEHOLDER_VALUES)))


def normalize_name(name_col: str) -> Column:
    """Uppercase ASCII letters and strip leading and trailing spaces and dots."""
    uppercased = F.translate(
        name_col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    return F.btrim(uppercased, F.lit(" ."))
