"""Column expressions for date filters and labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(date_col: str, year: int) -> Column:
    """Check whether a date is in `year`, using a range predicate to allow Parquet data skipping."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def is_full_date(date_col: str) -> Column:
    """Check whether a numeric date is a full yyyymmdd rather than a partial yyyymm or yyyy."""
    return F.col(date_col) >= 10_000_000


def month_number(date_col: str) -> Column:
    """Return the month of a date, from 1 to 12."""
    return F.month(date_col).cast("long")


def quarter_label(date_col: str) -> Column:
    """Return a label such as 2018Q4, or unknown for a null date."""
    return F.expr(
        f"coalesce(concat(year({date_col}), 'Q', quarter({date_col})), 'unknown')"
    )
