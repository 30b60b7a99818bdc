"""Queries that build individual entities from the staging tables in `data_dir`.

Each query writes its tables to a scratch zone and returns the stored data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vigilake.models import faers, vaers
from vigilake.models.entities import Source, write_entities
from vigilake.operators.audits import check_row_loss
from vigilake.operators.joins import large
from vigilake.operators.rows import union_all
from vigilake.session import run_concurrently
from vigilake.sources.zones import Zone


def vaers_patient_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one patient per vaccine report, with a dense surrogate key and age in whole years."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "patient")["patient"]


def vaers_adverse_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and history columns of each vaccine report, before standardization."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "adverse_event")[
        "adverse_event"
    ]


def vaers_symptom_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged symptom row with a dense surrogate key."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "symptom")["symptom"]


def vaers_vaccine_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vaccine name and type pairs, with keys assigned in name order."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "vaccine")["vaccine"]


def vaers_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vaccine manufacturers, with keys assigned in name order."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "manufacturer")["manufacturer"]


def vaers_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table linking reports, vaccines and manufacturers, before filling nulls."""
    return _build_entity(spark, data_dir, vaers.SOURCE, "vaccination")["vaccination"]


def faers_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct senders of drug reports, with keys assigned in name order."""
    return _build_entity(spark, data_dir, faers.SOURCE, "manufacturer")["manufacturer"]


def faers_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active ingredients, with keys assigned in name order."""
    return _build_entity(spark, data_dir, faers.SOURCE, "active_ingredient")[
        "active_ingredient"
    ]


def ordered_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the vaccine manufacturer, drug manufacturer and active ingredient dimensions.

    Keys are assigned in name order within each dimension.
    """
    dimensions = run_concurrently(
        spark,
        {
            "vaccine_manufacturer": partial(vaers_manufacturer, spark, data_dir),
            "drug_manufacturer": partial(faers_manufacturer, spark, data_dir),
            "active_ingredient": partial(faers_ingredient, spark, data_dir),
        },
    )
    return union_all(
        df.toDF("member_id", "member").selectExpr(f"'{name}' AS dimension_name", "*")
        for name, df in dimensions.items()
    )


def faers_drug_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reported drug names with a dense surrogate key."""
    return _build_entity(spark, data_dir, faers.SOURCE, "drug")["drug"]


def faers_case_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each drug report, with its sender replaced by a manufacturer key."""
    return _build_entity(spark, data_dir, faers.SOURCE, "case")["case"]


def faers_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one patient per drug report, with a dense surrogate key and unconverted age."""
    return _build_entity(spark, data_dir, faers.SOURCE, "patient")["patient"]


def faers_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug report patients with ages in whole years, and record a row loss audit."""
    zone = Zone.scratch(spark, "faers_modeled")
    tables = _build_entity(spark, data_dir, faers.SOURCE, "patient_final", zone=zone)
    zone.record_audit(
        check_row_loss("patient_final", tables["patient_final"], tables["patient"])
    )
    return tables["patient_final"]


def faers_adverse_event_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug reports left-joined to their outcomes, with a surrogate key."""
    return _build_entity(spark, data_dir, faers.SOURCE, "adverse_event")[
        "adverse_event"
    ]


def faers_administration_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug administration facts, enriched with names from the drug dimension."""
    tables = _build_entity(spark, data_dir, faers.SOURCE, "administration")
    facts = tables["administration"]
    return facts.join(tables["drug"], "drug_id", "left").selectExpr(
        *facts.columns, "drug_name"
    )


def faers_reaction_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reaction with a surrogate key and its `case_id`, which is null for orphans."""
    return _build_entity(spark, data_dir, faers.SOURCE, "reaction")["reaction"]


def faers_diagnosis_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses with a surrogate key and their administration's `case_id` and `drug_seq`."""
    tables = _build_entity(spark, data_dir, faers.SOURCE, "diagnosis")
    diagnoses = tables["diagnosis"]
    joined_df = diagnoses.join(large(tables["administration"]), "admin_id", "left")
    return joined_df.select(*diagnoses.columns, "case_id", "drug_seq")


def _build_entity(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    name: str,
    zone: Zone | None = None,
) -> dict[str, DataFrame]:
    """Write the named entity and its upstream entities, and return all the stored tables."""
    zone = zone or Zone.scratch(spark, f"{source.name}_modeled")
    pruned_source = source.only(name)
    return write_entities(
        pruned_source.entities, pruned_source.read_repaired(spark, data_dir), zone
    )
