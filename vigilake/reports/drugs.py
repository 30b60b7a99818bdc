"""Counts of drug reports by ingredient, diagnosis and quarter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.dates import quarter_label
from vigilake.models.faers import with_outcome_flags
from vigilake.models.faers_repairs import clean_drugs
from vigilake.operators.joins import count_by_key, large, salted_join
from vigilake.session import materialize_concurrently


def outcomes_by_ingredient_diagnosis(
    demographics: DataFrame,
    drugs: DataFrame,
    indications: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Count reports, deaths and hospitalizations per ingredient and diagnosis (indication)."""
    ingredients = clean_drugs(drugs).selectExpr(
        "primaryid", "drug_seq", "prod_ai AS ingredient"
    )
    diagnoses = indications.selectExpr(
        "primaryid", "indi_drug_seq AS drug_seq", "indi_pt AS diagnosis"
    ).dropna()
    join_inputs = materialize_concurrently(
        taken=ingredients.distinct(), reasons=diagnoses.distinct()
    )
    treatments = salted_join(*join_inputs, ["primaryid", "drug_seq"])
    reports = with_outcome_flags(demographics.select("primaryid"), outcomes)
    return (
        treatments.drop("drug_seq")
        .distinct()
        .join(large(reports), "primaryid")
        .groupBy("ingredient", "diagnosis")
        .agg(
            F.count("*").alias("cases"),
            F.count_if("died").alias("deaths"),
            F.count_if("hospitalized").alias("hospitalizations"),
        )
    )


def approx_cases_by_ingredient(
    demographics: DataFrame, drugs: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct cases per ingredient, for each receipt quarter and overall (`all`).

    The standard error is about 1 / sqrt(2 ** `precision`). The overall count merges the quarterly
    HyperLogLog sketches, so a case with versions in several quarters is counted once.
    """
    reports = demographics.select(
        "primaryid", "caseid", quarter_label("fda_dt_num").alias("quarter")
    )
    sketches = (
        clean_drugs(drugs)
        .selectExpr("primaryid", "prod_ai AS ingredient")
        .join(large(reports), "primaryid")
        .groupBy("ingredient", "quarter")
        .agg(F.hll_sketch_agg("caseid", precision).alias("sketch"))
        .selectExpr("*", "explode(array(quarter, 'all')) AS receipt_quarter")
        .groupBy("ingredient", "receipt_quarter")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    # Union the sketch with itself: only a merged sketch's estimate is independent of row order.
    approx_cases = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return sketches.select("ingredient", "receipt_quarter", approx_cases.alias("cases"))


def rows_per_case(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count related rows in the modeled tables, via foreign keys, for each report with drugs."""
    administrations = tables["administration"].select("admin_id", "case_id", "drug_id")
    with_drug_names = administrations.join(tables["drug"], "drug_id")
    related_tables = {
        "administrations": administrations,
        "drug_names": with_drug_names.select("case_id", "drug_name").distinct(),
        "diagnoses": tables["diagnosis"].join(large(administrations), "admin_id"),
        "reactions": tables["reaction"],
        "adverse_events": tables["adverse_event"],
    }
    return count_by_key(related_tables, ["case_id"]).filter(
        "case_id IS NOT NULL AND administrations > 0"
    )
