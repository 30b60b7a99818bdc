"""Repair rules for known data quality issues in the 2018 FAERS drug reports.

The rules correct specific errors found in the data and are not general heuristics. No rule
produces a value that another one matches, so they are order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigilake.operators.repairs import RepairRule, apply_repairs

# Default values for a missing sender (the FDA's own triage unit) and a missing ingredient.
DEFAULT_SENDER = "FDA-CTU"
UNKNOWN_INGREDIENT = "UNKNOWN"

# Event dates whose year is a typo for 2018.
MISTYPED_EVENT_DATES = (
    "1018-01-21",
    "1018-03-02",
    "1118-07-02",
    "2019-07-29",
    "2019-08-28",
    "2108-09-26",
)

NULL_SENDER = RepairRule(
    "null_sender", "mfr_sndr IS NULL", "mfr_sndr", f"'{DEFAULT_SENDER}'"
)
NEGATIVE_AGE = RepairRule("negative_age", "age < 0", "age", "10")
ADULT_IN_HOURS = RepairRule(
    "adult_in_hours", "age_grp = 'A' AND age_cod = 'HR'", "age_cod", "'YR'"
)
ADULT_IN_WEEKS = RepairRule(
    "adult_in_weeks", "age_grp = 'A' AND age_cod = 'WK'", "age_cod", "'YR'"
)
ADULT_IN_DAYS = RepairRule(
    "adult_in_days", "age_grp = 'A' AND age_cod = 'DY'", "age_grp", "'N'"
)
LISTED_EVENT_DATE = RepairRule(
    "listed_event_date",
    "event_dt_num IN ({})".format(
        ", ".join(f"DATE '{day}'" for day in MISTYPED_EVENT_DATES)
    ),
    "event_dt_num",
    "add_months(event_dt_num, 12 * (2018 - year(event_dt_num)))",
)
NULL_INGREDIENT = RepairRule(
    "null_ingredient", "prod_ai IS NULL", "prod_ai", f"'{UNKNOWN_INGREDIENT}'"
)

DEMOGRAPHIC_REPAIRS = (
    NULL_SENDER,
    NEGATIVE_AGE,
    ADULT_IN_HOURS,
    ADULT_IN_WEEKS,
    ADULT_IN_DAYS,
    LISTED_EVENT_DATE,
)
DRUG_REPAIRS = (NULL_INGREDIENT,)

# Issues that are counted but not repaired, because the correct value is unknown.
UNREPAIRED_ISSUES = {
    "impossible_event_year": "event_dt_num NOT BETWEEN DATE '1900-01-01' AND DATE '2018-12-31'",
}


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Repair the senders, ages, age units, age groups and event dates of drug reports."""
    return apply_repairs(demographics, DEMOGRAPHIC_REPAIRS)


def clean_drugs(drugs: DataFrame) -> DataFrame:
    """Fill null active ingredients with a placeholder so every drug row gets an ingredient key."""
    return apply_repairs(drugs, DRUG_REPAIRS)
