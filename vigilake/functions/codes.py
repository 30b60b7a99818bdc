"""Parsers for yes/no and sex codes. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEXES = ("F", "M")


def parse_yes_no_unknown(code_col: str) -> Column:
    """Return true for Y, false for N, and null for U, a blank or anything else."""
    return F.expr(f"CASE {code_col} WHEN 'Y' THEN true WHEN 'N' THEN false END")


def parse_yes_or_blank(code_col: str) -> Column:
    """Return true for Y, false for a blank (null), and null for anything else."""
    return F.expr(
        f"CASE WHEN {code_col} IS NULL THEN false WHEN {code_col} = 'Y' THEN true END"
    )


def normalize_sex(code_col: str) -> Column:
    """Keep F and M, and map any other value to null (unknown)."""
    return F.when(F.col(code_col).isin(*SEXES), F.col(code_col))
