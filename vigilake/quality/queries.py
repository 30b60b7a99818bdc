"""Profiling and quality checks for the staging tables and archived deliveries in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.models import faers, vaers
from vigilake.models.faers_repairs import DEMOGRAPHIC_REPAIRS, DRUG_REPAIRS
from vigilake.operators import profiles
from vigilake.operators.repairs import get_changed_values
from vigilake.operators.rows import union_all
from vigilake.quality import staging
from vigilake.sources.archive import find_rejected_records
from vigilake.sources.inference import infer_archived_types
from vigilake.sources.inputs import read_staging, read_table, read_tables


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview any five rows per staging table as JSON; symptom rows must list 2+ symptoms."""
    tables = read_staging(spark, data_dir)
    tables["vaers_symptoms"] = tables["vaers_symptoms"].filter("symptom2 IS NOT NULL")
    return profiles.preview(tables, limit=5)


def profile_vaers_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile keys, orphans, join sizes and cardinalities across the three vaccine tables."""
    return profiles.profile_relations(
        read_staging(spark, data_dir, "vaers_"), "vaers_id"
    )


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted values and their counts for the drug report columns that need repair."""
    demographics, drugs = read_tables(
        spark, data_dir, "faers_demographics", "faers_drugs"
    )
    return profiles.value_domains(
        demographics.select(
            *dict.fromkeys(repair.column for repair in DEMOGRAPHIC_REPAIRS)
        ),
        drugs.select(*dict.fromkeys(repair.column for repair in DRUG_REPAIRS)),
    )


def check_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staging table for candidate key uniqueness and duplicate rows."""
    return staging.check_candidate_keys(read_staging(spark, data_dir))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports with orphaned child rows for each staging table relationship."""
    return staging.find_orphans(read_staging(spark, data_dir))


def check_repair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each known data quality issue before and after repairs."""
    return staging.check_repairs(
        *read_tables(spark, data_dir, "faers_demographics", "faers_drugs")
    )


def list_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value the repairs would change, with its report, rule and new value."""
    demographics, drugs = read_tables(
        spark, data_dir, "faers_demographics", "faers_drugs"
    )
    demographic_changes = get_changed_values(
        demographics, DEMOGRAPHIC_REPAIRS, "primaryid"
    )
    return demographic_changes.unionByName(
        get_changed_values(drugs, DRUG_REPAIRS, "primaryid")
    )


def count_recodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each raw-to-standardized code mapping in the vaccine reports."""
    return staging.count_recodings(
        *read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    )


def check_age_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per age unit before and after conversion to years, with min and max ages."""
    return staging.check_age_conversion(
        read_table(spark, data_dir, "faers_demographics")
    )


def oldest_per_age_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest ages per unit with their values in years, as a spot check."""
    return staging.oldest_per_age_unit(
        read_table(spark, data_dir, "faers_demographics")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in both CSV deliveries from a full scan of its values."""
    return union_all(
        infer_archived_types(
            read_table(spark, data_dir, f"{model.SOURCE.name}_csv"),
            [feed.name for feed in model.SOURCE.feeds],
            model.DIALECT,
            always_text=vaers.LETTER_CODES,
        )
        for model in (vaers, faers)
    )


def list_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected records in both CSV deliveries, with location and rejection reason."""
    return union_all(
        find_rejected_records(
            read_table(spark, data_dir, f"{source.name}_csv"), source.feeds
        )
        for source in (vaers.SOURCE, faers.SOURCE)
    )
