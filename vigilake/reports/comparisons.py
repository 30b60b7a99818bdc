"""Comparisons of drug and vaccine reports by age, month, sex and day.

The sources share no join key, so each is aggregated separately and only the small aggregates are
joined. The inputs are the staging tables, with one row per report; repairs are applied here.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import completed_years, round_age
from vigilake.functions.codes import SEXES
from vigilake.functions.dates import in_year, month_number, is_full_date
from vigilake.models.faers import with_outcome_counts
from vigilake.models.faers_repairs import LISTED_EVENT_DATE, clean_demographics
from vigilake.operators.joins import count_by_key
from vigilake.reports.scope import DEFAULT_SCOPE, Scope


class Outcome(NamedTuple):
    """An outcome recorded by both sources, with its measure name and its column in each."""

    measure: str
    drug_column: str
    vaccine_column: str


OUTCOMES = (
    Outcome("death", "died", "died"),
    Outcome("hospitalization", "hospitalized", "hospital"),
    Outcome("life_threat", "life_threat", "l_threat"),
    Outcome("disability", "disabled", "disable"),
)
MAIN_OUTCOMES = OUTCOMES[:2]


def compare_by_age(
    demographics: DataFrame, events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count cases for each age that has drug reports; `vaccine_cases` is null instead of zero.

    Drug ages are in completed years, while vaccine ages are rounded to the nearest year, so a
    six-month-old is 0 in the drug data and 1 in the vaccine data.
    """
    drug_age = completed_years("age", "age_cod")
    vaccine_age = round_age("age_yrs")
    inputs = {
        "drug_cases": _drug_reports(demographics, scope).select(drug_age.alias("age")),
        "vaccine_cases": _vaccine_reports(events, scope).select(
            vaccine_age.alias("age")
        ),
    }
    return (
        count_by_key(inputs, ["age"])
        .filter("age IS NOT NULL AND drug_cases > 0")
        .selectExpr("age", "drug_cases", "nullif(vaccine_cases, 0) AS vaccine_cases")
        .orderBy("age")
    )


def compare_by_month(
    demographics: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count cases, deaths and hospitalizations for each month present in both sources."""
    drug_df = with_outcome_counts(_drug_reports(demographics, scope), outcomes)
    vaccine_df = _vaccine_reports(events, scope)
    return _compare_sources(
        drug_df, vaccine_df, "month", month_number("date"), MAIN_OUTCOMES
    )


def compare_by_date(
    demographics: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count cases, deaths and hospitalizations for each day present in both sources."""
    drug_df = with_outcome_counts(_drug_reports(demographics, scope), outcomes)
    vaccine_df = _vaccine_reports(events, scope)
    return _compare_sources(drug_df, vaccine_df, "date", F.col("date"), MAIN_OUTCOMES)


def compare_by_sex(
    demographics: DataFrame,
    outcomes: DataFrame,
    events: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count cases and all four outcomes for female and male patients.

    Like the `patient_final` table, this excludes drug reports with an age in an unknown unit.
    """
    is_valid_age = F.isnull("age") | completed_years("age", "age_cod").isNotNull()
    sex = F.col("sex")
    drug_df = _drug_reports(demographics, scope).filter(is_valid_age & sex.isin(*SEXES))
    vaccine_df = _vaccine_reports(events, scope).filter(sex.isin(*SEXES))
    return _compare_sources(
        with_outcome_counts(drug_df, outcomes), vaccine_df, "sex", sex, OUTCOMES
    )


def daily_trend(
    demographics: DataFrame, events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count cases for every day of the year, with trailing seven-day moving averages.

    Drug reports with only month or year precision are excluded because their day is imputed.
    """
    year_start = F.lit(date(scope.year, 1, 1))
    year_end = F.lit(date(scope.year, 12, 31))
    date_spine = F.explode(F.sequence(year_start, year_end)).alias("date")
    full_date_reports = demographics.filter(is_full_date("event_dt"))
    inputs = {
        "drug": _drug_reports(full_date_reports, scope),
        "vaccine": _vaccine_reports(events, scope),
        "calendar": events.sparkSession.range(1, numPartitions=1).select(date_spine),
    }
    window_end_dates = F.sequence("day", F.least(F.date_add("day", 6), year_end))
    return (
        count_by_key(inputs, ["date"])
        .withColumnRenamed("date", "day")
        .withColumn("date", F.explode(window_end_dates))
        .groupBy("date")
        .agg(
            F.max_by("drug", "day").alias("drug_cases"),
            F.max_by("vaccine", "day").alias("vaccine_cases"),
            F.avg("drug").alias("drug_mean_7d"),
            F.avg("vaccine").alias("vaccine_mean_7d"),
        )
        .orderBy("date")
    )


def _drug_reports(demographics: DataFrame, scope: Scope) -> DataFrame:
    # Only a predicate on the unrepaired date can be pushed down to the scan.
    prefilter = in_year("event_dt_num", scope.year) | F.expr(
        LISTED_EVENT_DATE.condition
    )
    candidates = demographics.filter(prefilter)
    repaired = clean_demographics(candidates).withColumnRenamed("event_dt_num", "date")
    return repaired.filter(F.col("occr_country") == scope.country).filter(
        in_year("date", scope.year)
    )


def _vaccine_reports(events: DataFrame, scope: Scope) -> DataFrame:
    return events.withColumnRenamed("onset_date", "date").filter(
        in_year("date", scope.year)
    )


def _compare_sources(
    drug_df: DataFrame,
    vaccine_df: DataFrame,
    grain_name: str,
    grain: Column,
    outcomes: Sequence[Outcome],
) -> DataFrame:
    """Aggregate both sources by `grain` and join them. Drug outcomes are not deduplicated."""
    drug_totals = drug_df.groupBy(grain.alias(grain_name)).agg(
        F.count("*").alias("drug_cases"),
        *(F.sum(o.drug_column).alias(f"drug_{o.measure}") for o in outcomes),
    )
    vaccine_totals = vaccine_df.groupBy(grain.alias(grain_name)).agg(
        F.count("*").alias("vaccine_cases"),
        *(F.count_if(o.vaccine_column).alias(f"vaccine_{o.measure}") for o in outcomes),
    )
    return drug_totals.join(vaccine_totals, grain_name).orderBy(grain_name)
