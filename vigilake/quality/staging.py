"""Staging table checks: keys, referential integrity, and the effects of repairs and recoding."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import completed_years
from vigilake.models import faers_repairs, vaers
from vigilake.operators.joins import large
from vigilake.operators.profiles import find_orphan_keys, profile_key
from vigilake.operators.repairs import count_violations
from vigilake.operators.rows import top_per_group, union_all

CANDIDATE_KEYS = {
    "vaers_events": ["vaers_id"],
    "vaers_symptoms": ["vaers_id"],
    "vaers_vaccines": ["vaers_id"],
    "faers_demographics": ["primaryid"],
    "faers_drugs": ["primaryid", "drug_seq"],
    "faers_reactions": ["primaryid", "pt"],
    "faers_outcomes": ["primaryid", "outc_cod"],
    "faers_indications": ["primaryid", "indi_drug_seq"],
}

# Parent table -> (key columns, child tables). The first key column is always the report ID.
RELATIONSHIPS = {
    "vaers_events": (["vaers_id"], ["vaers_symptoms", "vaers_vaccines"]),
    "faers_demographics": (
        ["primaryid"],
        ["faers_drugs", "faers_reactions", "faers_outcomes", "faers_indications"],
    ),
    "faers_drugs": (["primaryid", "drug_seq"], ["faers_indications"]),
}


def check_candidate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each staging table for candidate key uniqueness and duplicate rows."""
    return union_all(
        profile_key(df, CANDIDATE_KEYS[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    )


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned child rows per relationship and report."""
    orphan_dfs = []
    for parent, (key_columns, child_names) in RELATIONSHIPS.items():
        children = {
            n: tables[n].withColumnRenamed("indi_drug_seq", "drug_seq")
            for n in child_names
        }
        orphan_dfs.append(
            find_orphan_keys(tables[parent], children, key_columns).selectExpr(
                "child_table",
                f"'{parent}' AS parent_table",
                f"{key_columns[0]} AS report_id",
                "orphan_rows",
            )
        )
    return (
        union_all(orphan_dfs)
        .groupBy("child_table", "parent_table", "report_id")
        .agg(F.sum("orphan_rows").alias("orphan_rows"))
    )


def check_repairs(demographics: DataFrame, drugs: DataFrame) -> DataFrame:
    """Count each known data quality issue in the drug reports before and after repairs."""
    demographic_violations = count_violations(
        demographics, faers_repairs.DEMOGRAPHIC_REPAIRS, faers_repairs.UNREPAIRED_ISSUES
    )
    return demographic_violations.unionByName(
        count_violations(drugs, faers_repairs.DRUG_REPAIRS)
    )


def check_age_conversion(demographics: DataFrame) -> DataFrame:
    """Count patients per age unit before and after conversion to years, with min and max ages."""
    return (
        _converted_ages(demographics)
        .groupBy("age_unit")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(F.expr("age IS NULL OR age_yrs IS NOT NULL")).alias(
                "rows_after"
            ),
            (F.count("age") == F.count("age_yrs")).alias("passed"),
            F.min("age_yrs").alias("min_years"),
            F.max("age_yrs").alias("max_years"),
        )
    )


def oldest_per_age_unit(demographics: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest converted ages per unit, where an incorrect unit is easiest to spot."""
    ages = _converted_ages(demographics).filter("age_yrs IS NOT NULL")
    return top_per_group(
        ages, "age_unit", [F.desc("age"), "primaryid"], limit, "age_rank"
    )


def count_recodings(events: DataFrame, doses: DataFrame) -> DataFrame:
    """Count staged rows by coded column, raw value and standardized value."""

    def count_mappings(
        df: DataFrame, columns: Sequence[str], recode: Callable
    ) -> DataFrame:
        map_args = ", ".join(f"'{column}', string({column})" for column in columns)
        return (
            recode(df.selectExpr("*", f"map({map_args}) AS given"))
            .selectExpr(
                "given", f"explode(map({map_args})) AS (column_name, new_value)"
            )
            .groupBy(
                "column_name", F.expr("given[column_name] AS old_value"), "new_value"
            )
            .agg(F.count("*").alias("row_count"))
        )

    coded_columns = [*vaers.LETTER_CODES, *vaers.CHECKBOX_COLUMNS]
    matched_doses = doses.join(large(events), "vaers_id")
    dose_counts = count_mappings(
        matched_doses, list(vaers.UNKNOWN_CODES), vaers.fill_unknown_codes
    )
    return count_mappings(events, coded_columns, vaers.recode_events).unionByName(
        dose_counts
    )


def _converted_ages(demographics: DataFrame) -> DataFrame:
    return faers_repairs.clean_demographics(demographics).select(
        F.col("age_cod").alias("age_unit"),
        "primaryid",
        "age",
        completed_years("age", "age_cod").alias("age_yrs"),
    )
