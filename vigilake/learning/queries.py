"""Queries that fit models to the staging tables in `data_dir`, using default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.analytics.vaccine_signals import count_type_symptom_pairs
from vigilake.learning import predictions
from vigilake.learning.death_odds import fit_death_odds
from vigilake.learning.shrinkage import shrink_ratios
from vigilake.learning.syndromes import cluster_reports
from vigilake.sources.inputs import read_table, read_tables


def death_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate odds ratios of a fatal report for age, sex, current illness and vaccine type."""
    return fit_death_odds(
        *read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    )


def signal_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting ratios per vaccine type and symptom, with empirical Bayes shrinkage."""
    pair_counts = count_type_symptom_pairs(
        *read_tables(spark, data_dir, "vaers_vaccines", "vaers_symptoms")
    )
    return shrink_ratios(pair_counts, "vax_type", "symptom")


def predict_drug_case_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each drug report's probability of a fatal outcome, for triage."""
    table_names = (
        "faers_demographics",
        "faers_drugs",
        "faers_reactions",
        "faers_outcomes",
    )
    return predictions.score_death_risk(*read_tables(spark, data_dir, *table_names))


def predict_hospital_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of each hospital stay, including stays with no reported length."""
    tables = read_tables(
        spark, data_dir, "vaers_events", "vaers_vaccines", "vaers_symptoms"
    )
    return predictions.estimate_hospital_days(*tables)


def symptom_syndromes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vaccine reports into eight syndromes by their symptoms."""
    return cluster_reports(read_table(spark, data_dir, "vaers_symptoms"))
