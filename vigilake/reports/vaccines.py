"""Counts of vaccine reports by date, state, age, sex, product and manufacturer.

These are report counts, not risk estimates: the number of doses administered is unknown. Counts
by product are at vaccination grain, so a report is counted once for each of its vaccinations.

Input rows come from `StagedFacts` or `ModeledFacts`, which produce the same results.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import round_age
from vigilake.functions.dates import in_year
from vigilake.models.vaers import (
    UNKNOWN_MANUFACTURER,
    deduplicate_doses,
    recode_recovery,
)
from vigilake.reports.scope import DEFAULT_SCOPE


class Facts(Protocol):
    """A source of vaccine reports and their vaccinations."""

    reports: DataFrame
    """One row per report, with `age_yrs` in whole years and `recovd` as a boolean."""

    def vaccinations(self, reports: DataFrame) -> DataFrame:
        """Expand `reports` to one row per vaccination, adding `vax_name` and `vax_manu`."""


def standardize_staged_reports(events: DataFrame) -> DataFrame:
    """Return staged reports with whole-year ages and `recovd` as a boolean."""
    return recode_recovery(events).withColumn("age_yrs", round_age("age_yrs"))


class StagedFacts:
    """Facts backed by the staging tables, for use when the model has not been built."""

    def __init__(self, events: DataFrame, doses: DataFrame) -> None:
        self.reports = standardize_staged_reports(events)
        self._doses = doses

    def vaccinations(self, reports: DataFrame) -> DataFrame:
        """Return each dose in `reports` once per `vax_type` of its `vax_name`, as in the model."""
        vaccines = self._doses.select("vax_name", "vax_type").distinct()
        # Deduplicate first to shrink skewed keys before the join. If `reports` can be broadcast,
        # Spark pushes the semi join below the deduplication, avoiding most of that work.
        report_doses = deduplicate_doses(self._doses).join(
            reports, "vaers_id", "left_semi"
        )
        if reports.columns != ["vaers_id"]:
            report_doses = report_doses.join(reports, "vaers_id")
        return report_doses.join(vaccines, "vax_name", "left")


class ModeledFacts:
    """Facts backed by the modeled tables, keyed by table name."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.reports = tables["patient"].join(tables["adverse_event_std"], "vaers_id")
        self._tables = tables

    def vaccinations(self, reports: DataFrame) -> DataFrame:
        """Join each report to its vaccines and their manufacturers on the stored foreign keys."""
        return (
            self._tables["vaccination_std"]
            .join(reports, "vaers_id")
            .join(self._tables["vaccine"], "vax_id", "left")
            .join(self._tables["manufacturer"], "manu_id", "left")
        )


def cases_by_date(reports: DataFrame) -> DataFrame:
    """Count cases, deaths and recoveries per non-null onset date, across all years."""
    return (
        reports.filter("onset_date IS NOT NULL")
        .groupBy(F.col("onset_date").alias("date"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if("died").alias("deaths"),
            F.count_if("recovd").alias("recovered"),
        )
    )


def cases_by_state(reports: DataFrame, year: int = DEFAULT_SCOPE.year) -> DataFrame:
    """Count cases with onset in `year` per state, highest count first."""
    return _count_by_group(
        reports.filter(in_year("onset_date", year)), "state", "cases"
    )


def deaths_by_age(reports: DataFrame, year: int = DEFAULT_SCOPE.year) -> DataFrame:
    """Count fatal cases with onset in `year` per known age, highest count first."""
    deaths = reports.filter("died").filter(in_year("onset_date", year))
    return _count_by_group(deaths.selectExpr("age_yrs AS age"), "age", "deaths")


def hospitalizations_by_sex(reports: DataFrame) -> DataFrame:
    """Count reports with a hospitalisation per known sex, highest count first."""
    return _count_by_group(
        reports.filter("hospital AND sex != 'U'"), "sex", "hospitalizations"
    )


def death_age_by_state(reports: DataFrame) -> DataFrame:
    """Return the mean age at death per state, highest death count first."""
    return (
        reports.filter("died AND state IS NOT NULL")
        .groupBy("state")
        .agg(F.avg("age_yrs").alias("average_age"), F.count("*").alias("deaths"))
        .orderBy(F.desc("deaths"), "state")
    )


def states_above_average(reports: DataFrame) -> DataFrame:
    """Return states with more deaths than the mean across states with reports, highest first."""
    state_deaths = (
        reports.filter("state IS NOT NULL")
        .groupBy("state")
        .agg(F.count_if("died").alias("deaths"))
    )
    above_average = state_deaths.filter(
        F.col("deaths") > state_deaths.select(F.avg("deaths")).scalar()
    )
    return above_average.orderBy(F.desc("deaths"), "state")


def deaths_by_vaccine(facts: Facts, more_than: int = 5) -> DataFrame:
    """Return death count and age range per vaccine with over `more_than` deaths, highest first."""
    deaths = facts.reports.filter("died").select("vaers_id", "age_yrs")
    return (
        facts.vaccinations(deaths)
        .filter("vax_name IS NOT NULL")
        .groupBy(F.col("vax_name").alias("vaccine_name"))
        .agg(
            F.count("*").alias("deaths"),
            F.max("age_yrs").alias("max_patient_age"),
            F.min("age_yrs").alias("min_patient_age"),
        )
        .filter((F.col("deaths") > more_than) & F.isnotnull("max_patient_age"))
        .orderBy(F.desc("deaths"), "vaccine_name")
    )


def deaths_by_manufacturer(facts: Facts) -> DataFrame:
    """Count vaccinations in fatal reports per known manufacturer, highest count first."""
    vaccinations = facts.vaccinations(facts.reports.filter("died").select("vaers_id"))
    manufacturers = _filter_known_manufacturers(vaccinations).selectExpr(
        "vax_manu AS vaccine_manufacturer"
    )
    return _count_by_group(manufacturers, "vaccine_manufacturer", "deaths")


def hospitalizations_by_vaccine(facts: Facts) -> DataFrame:
    """Count vaccinations in reports with a hospitalisation per vaccine, highest count first."""
    vaccinations = facts.vaccinations(
        facts.reports.filter("hospital").select("vaers_id")
    )
    return _count_by_group(vaccinations, "vax_name", "hospitalizations")


def multi_maker_vaccines(facts: Facts) -> DataFrame:
    """Return the vaccines reported under more than one known manufacturer, ordered by name."""
    return (
        _filter_known_manufacturers(
            facts.vaccinations(facts.reports.select("vaers_id"))
        )
        .filter("vax_name IS NOT NULL")
        .groupBy(F.col("vax_name").alias("vaccine_name"))
        .agg(F.count_distinct("vax_manu").alias("num_manufacturers"))
        .filter("num_manufacturers > 1")
        .orderBy("vaccine_name")
    )


def _filter_known_manufacturers(vaccinations: DataFrame) -> DataFrame:
    return vaccinations.filter(F.col("vax_manu") != UNKNOWN_MANUFACTURER)


def _count_by_group(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Count rows per non-null key, highest first, with ties broken for a deterministic limit."""
    counts = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias(count_column))
    )
    return counts.orderBy(F.desc(count_column), key)
