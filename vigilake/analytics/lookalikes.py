"""Detect probable duplicates among staged drug cases that no reference number links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.analytics.duplicates import find_linked_cases
from vigilake.analytics.matching import match_cases
from vigilake.functions.ages import completed_years
from vigilake.functions.codes import normalize_sex
from vigilake.functions.dates import is_full_date
from vigilake.models.faers import PRIMARY_SUSPECT, latest_versions
from vigilake.models.faers_repairs import clean_demographics
from vigilake.operators.joins import large


def substance_name(ingredient: Column | str, product_name: Column | str) -> Column:
    """Return the normalized ingredient used for matching, falling back to the product name."""
    return F.upper(F.trim(F.coalesce(ingredient, product_name)))


def prepare_staged_cases(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return the latest version of each staged case in the input schema of `match_cases`."""
    match_fields = {
        "sex": normalize_sex("sex"),
        "age": completed_years("age", "age_cod"),
        "country": F.upper(F.trim("occr_country")),
        "event_day": F.when(is_full_date("event_dt"), F.unix_date("event_dt_num")),
        "received": F.unix_date("init_fda_dt_num"),
    }
    drug = substance_name("prod_ai", "drugname")
    suspect = F.when(F.col("role_cod") == PRIMARY_SUSPECT, drug)
    drug_sets = drugs.groupBy("primaryid").agg(
        _collect_sorted_set(suspect, "suspects"), _collect_sorted_set(drug, "drugs")
    )
    reaction_sets = reactions.groupBy("primaryid").agg(
        _collect_sorted_set(F.lower(F.trim("pt")), "reactions")
    )
    return (
        latest_versions(
            clean_demographics(demographics).withColumns(match_fields), *match_fields
        )
        .join(large(drug_sets), "primaryid")
        .join(large(reaction_sets), "primaryid")
        .select("caseid", *match_fields, "suspects", "drugs", "reactions")
    )


def find_similar_cases(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame, min_odds: float = 5
) -> DataFrame:
    """Return the staged case pairs found by `match_cases`, ignoring reference numbers."""
    return match_cases(
        prepare_staged_cases(demographics, drugs, reactions), min_odds=min_odds
    )


def find_probable_duplicates(
    demographics: DataFrame, drugs: DataFrame, reactions: DataFrame, min_odds: float = 5
) -> DataFrame:
    """Return pairs from `find_similar_cases` not already transitively linked by reference numbers."""
    components = find_linked_cases(demographics)
    similar_pairs = find_similar_cases(demographics, drugs, reactions, min_odds)
    return (
        similar_pairs.join(components.toDF("caseid", "own"), "caseid", "left")
        .join(components.toDF("duplicate_of", "other"), "duplicate_of", "left")
        .filter("coalesce(own != other, true)")
        .select(*similar_pairs.columns)
    )


def _collect_sorted_set(column: Column, alias: str) -> Column:
    return F.sort_array(F.collect_set(column)).alias(alias)
