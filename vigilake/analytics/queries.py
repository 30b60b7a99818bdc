"""Safety analytics queries over the staging tables in `data_dir`, using default thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics import (
    drug_names,
    drug_signals,
    duplicates,
    lookalikes,
    retellings,
    risk_factors,
    vaccine_signals,
)
from vigilake.sources.inputs import read_table, read_tables

_DRUG_TABLES = ("faers_demographics", "faers_drugs", "faers_reactions")


def death_attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of death with state, sex, age, vaccine type, manufacturer, route."""
    events, doses = read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    return risk_factors.compute_death_associations(events, doses)


def outcomes_by_illness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths and hospitalisations by illness at the time of vaccination."""
    return risk_factors.outcomes_by_illness(read_table(spark, data_dir, "vaers_events"))


def approx_onset_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail percentiles of days from vaccination to onset per vaccine type."""
    events, doses = read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    return risk_factors.compute_onset_quantiles(events, doses)


def top_symptoms_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reported symptoms for each vaccine type."""
    doses, symptoms = read_tables(spark, data_dir, "vaers_vaccines", "vaers_symptoms")
    return vaccine_signals.top_symptoms(doses, symptoms)


def vaccine_symptom_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symptoms disproportionately reported with a vaccine type, adjusted for age and sex."""
    tables = read_tables(
        spark, data_dir, "vaers_events", "vaers_vaccines", "vaers_symptoms"
    )
    return vaccine_signals.compute_symptom_signals(*tables)


def frequent_symptom_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four symptoms that frequently co-occur in a vaccine report."""
    return vaccine_signals.frequent_symptom_sets(
        read_table(spark, data_dir, "vaers_symptoms")
    )


def drug_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disproportionately reported reactions by suspect ingredient, counting each case once."""
    return drug_signals.compute_reaction_signals(
        *read_tables(spark, data_dir, *_DRUG_TABLES)
    )


def heavy_drug_reaction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (drug name, reaction) pairs that make up at least 0.02% of all pair occurrences."""
    return drug_signals.find_frequent_pairs(
        *read_tables(spark, data_dir, "faers_drugs", "faers_reactions")
    )


def drug_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported drug name to a preferred spelling."""
    return drug_names.find_preferred_spellings(
        read_table(spark, data_dir, "faers_drugs")
    )


def duplicate_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drug reports into incidents, linked transitively by case ids and case numbers."""
    return duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "faers_demographics")
    )


def probable_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug cases that share no identifier but are similar enough to be probable duplicates."""
    return lookalikes.find_probable_duplicates(
        *read_tables(spark, data_dir, *_DRUG_TABLES)
    )


def retold_direct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directly filed drug cases that duplicate a staged case or an earlier direct case."""
    staged_cases = lookalikes.prepare_staged_cases(
        *read_tables(spark, data_dir, *_DRUG_TABLES)
    )
    direct_cases = retellings.prepare_direct_cases(
        read_table(spark, data_dir, "faers_direct_cases")
    )
    return retellings.find_direct_duplicates(staged_cases, direct_cases)
