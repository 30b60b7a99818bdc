"""Standard reports over the staging tables in `data_dir`, with preset filters and limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.reports import comparisons, drugs, lookups, unified, vaccines
from vigilake.sources.inputs import read_table, read_tables

TOP_N = 10

_CASE_TABLES = ("faers_demographics", "faers_outcomes", "vaers_events")


def youngest_hospital_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten youngest patients who were hospitalised and died after a vaccination."""
    return lookups.youngest_hospital_deaths(read_table(spark, data_dir, "vaers_events"))


def child_er_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty children under ten with an emergency visit, ordered by sex."""
    return lookups.child_er_visits(read_table(spark, data_dir, "vaers_events"))


def symptom_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symptom rows that list nausea first and vomiting second."""
    return lookups.symptom_pair(
        read_table(spark, data_dir, "vaers_symptoms"), "Nausea", "Vomiting"
    )


def known_maker_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doses of unbranded influenza vaccine (FLUX) with a known manufacturer."""
    return lookups.known_manufacturer_doses(
        read_table(spark, data_dir, "vaers_vaccines"), "FLUX"
    )


def fatal_case_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve doses in fatal reports with the most recent dates of death."""
    events, doses = read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    return lookups.fatal_case_vaccines(events, doses)


def fatal_case_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the administration routes of the twelve most recent doses in fatal reports."""
    events, doses = read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    return lookups.fatal_case_routes(events, doses)


def vaccines_for_symptom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twelve vaccines reported with blindness, ordered by name."""
    doses, symptoms = read_tables(spark, data_dir, "vaers_vaccines", "vaers_symptoms")
    return lookups.vaccines_for_symptom(doses, symptoms, "Blindness")


def symptoms_for_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading symptoms in the latest reports on unbranded HPV vaccine (HPVX)."""
    symptoms, doses = read_tables(spark, data_dir, "vaers_symptoms", "vaers_vaccines")
    return lookups.symptoms_for_vaccine(symptoms, doses, "HPVX")


def severe_case_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading symptoms of life-threatening emergencies, latest vaccination first."""
    symptoms, events = read_tables(spark, data_dir, "vaers_symptoms", "vaers_events")
    return lookups.severe_case_symptoms(symptoms, events)


def recovered_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccines and leading symptoms of the patients in Texas who recovered."""
    tables = read_tables(
        spark, data_dir, "vaers_events", "vaers_vaccines", "vaers_symptoms"
    )
    return lookups.recovered_in_state(*tables, "TX")


def vaccine_symptom_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of doses and symptom rows on `vaers_id`."""
    doses, symptoms = read_tables(spark, data_dir, "vaers_vaccines", "vaers_symptoms")
    return lookups.doses_with_symptoms(doses, symptoms)


def cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccine cases, deaths and recoveries for the ten latest onset dates."""
    return (
        vaccines.cases_by_date(_read_reports(spark, data_dir))
        .orderBy(F.desc("date"))
        .limit(TOP_N)
    )


def cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most vaccine reports in 2018."""
    return vaccines.cases_by_state(_read_reports(spark, data_dir)).limit(TOP_N)


def deaths_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ages with the most fatal vaccine reports in 2018."""
    return vaccines.deaths_by_age(_read_reports(spark, data_dir)).limit(TOP_N)


def death_age_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age at death in the ten states with the most fatal vaccine reports."""
    return vaccines.death_age_by_state(_read_reports(spark, data_dir)).limit(TOP_N)


def states_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten states with an above-average number of fatal vaccine reports."""
    return vaccines.states_above_average(_read_reports(spark, data_dir)).limit(TOP_N)


def hospitalizations_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccine reports with a hospitalisation, by sex."""
    return vaccines.hospitalizations_by_sex(_read_reports(spark, data_dir))


def deaths_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the death count and age range for each vaccine with more than five deaths."""
    return vaccines.deaths_by_vaccine(_read_facts(spark, data_dir))


def deaths_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vaccinations in fatal reports for each known manufacturer."""
    return vaccines.deaths_by_manufacturer(_read_facts(spark, data_dir))


def multi_maker_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccines reported under more than one known manufacturer."""
    return vaccines.multi_maker_vaccines(_read_facts(spark, data_dir))


def hospitalizations_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vaccines with the most vaccinations in reports with a hospitalisation."""
    return vaccines.hospitalizations_by_vaccine(_read_facts(spark, data_dir)).limit(
        TOP_N
    )


def outcomes_by_ingredient_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drug reports, deaths and hospitalisations by ingredient and indication."""
    table_names = (
        "faers_demographics",
        "faers_drugs",
        "faers_indications",
        "faers_outcomes",
    )
    return drugs.outcomes_by_ingredient_diagnosis(
        *read_tables(spark, data_dir, *table_names)
    )


def approx_cases_by_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drug case counts per ingredient, by quarter of receipt and overall."""
    tables = read_tables(spark, data_dir, "faers_demographics", "faers_drugs")
    return drugs.approx_cases_by_ingredient(*tables)


def cross_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US drug and vaccine report counts in 2018, by age in whole years."""
    return comparisons.compare_by_age(
        *read_tables(spark, data_dir, "faers_demographics", "vaers_events")
    )


def cross_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US drug and vaccine cases, deaths and hospitalisations in 2018, by month."""
    return comparisons.compare_by_month(*read_tables(spark, data_dir, *_CASE_TABLES))


def cross_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US drug and vaccine cases and their four serious outcomes in 2018, by sex."""
    return comparisons.compare_by_sex(*read_tables(spark, data_dir, *_CASE_TABLES))


def cross_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US drug and vaccine cases, deaths and hospitalisations in 2018, by date."""
    return comparisons.compare_by_date(*read_tables(spark, data_dir, *_CASE_TABLES))


def cross_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily drug and vaccine report counts in 2018, with 7-day rolling means."""
    tables = read_tables(spark, data_dir, "faers_demographics", "vaers_events")
    return comparisons.daily_trend(*tables)


def cross_severity_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each age band's death share with that of adults, for drugs and for vaccines."""
    return unified.severity_by_age_band(_read_cases(spark, data_dir))


def cross_adjusted_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2018 drug and vaccine outcome shares, raked to common age, sex and month margins."""
    return unified.adjusted_shares(_read_cases(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return vaccines.standardize_staged_reports(
        read_table(spark, data_dir, "vaers_events")
    )


def _read_facts(spark: SparkSession, data_dir: str) -> vaccines.Facts:
    return vaccines.StagedFacts(
        *read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    )


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified.unify_cases(*read_tables(spark, data_dir, *_CASE_TABLES))
