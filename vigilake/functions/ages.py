"""Column expressions that convert patient ages to whole years and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each age unit code in drug reports to a SQL template that converts the age to years.
YEARS_FROM_UNIT = {
    "DEC": "{age} * 10",
    "YR": "{age}",
    "MON": "{age} / 12",
    "WK": "{age} / 52.14D",
    "DY": "{age} / 365",
    "HR": "{age} / 24 / 365",
}

# Maps each age band to its exclusive upper bound in years.
AGE_BANDS = {"infant": 2, "child": 18, "adult": 65}
OLDEST_BAND = "elderly"
UNKNOWN_BAND = "unknown"


def round_age(age_col: str) -> Column:
    """Round a fractional age to the nearest integer, with ties away from zero."""
    return F.round(age_col).try_cast("long")


def completed_years(age_col: str, unit_col: str) -> Column:
    """Convert an age and its unit code to completed years, or null if the unit is unknown."""
    age_sql = f"CAST({age_col} AS DOUBLE)"
    branches = " ".join(
        f"WHEN '{code}' THEN {formula.format(age=age_sql)}"
        for code, formula in YEARS_FROM_UNIT.items()
    )
    return F.expr(f"floor(CASE {unit_col} {branches} END)")


def age_band(age_col: str) -> Column:
    """Bucket an age in years as infant, child, adult or elderly, or unknown if it is null."""
    branches = " ".join(
        f"WHEN {age_col} < {upper_bound} THEN '{band}'"
        for band, upper_bound in AGE_BANDS.items()
    )
    return F.expr(
        f"CASE WHEN {age_col} IS NULL THEN '{UNKNOWN_BAND}' {branches} ELSE '{OLDEST_BAND}' END"
    )
