"""Entity model for FAERS drug reports. The builders expect repaired staging tables.

    case           1-1 patient, 1-N adverse_event, 1-N reaction, 1-N administration
    case           N-1 manufacturer
    administration N-1 drug, N-1 active_ingredient, 1-N diagnosis

`case` has one row per report, so every version of a case has its own `case_id`.
`patient_final` is `patient` with all ages converted to whole years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.ages import completed_years
from vigilake.functions.csv_fields import Dialect
from vigilake.models.entities import Entity, Source
from vigilake.models.faers_repairs import DEMOGRAPHIC_REPAIRS, DRUG_REPAIRS
from vigilake.operators.joins import salted_join
from vigilake.operators.keys import extract_dimension, with_dense_key, with_fact_key
from vigilake.operators.rows import latest_per_key
from vigilake.sources.feeds import Feed

DIALECT = Dialect(null_words=("None", "NaN"))

DEMOGRAPHICS = Feed(
    "demographics",
    schemas.FAERS_DEMOGRAPHICS,
    DIALECT,
    repairs=DEMOGRAPHIC_REPAIRS,
    fixed_layout=True,
)
DRUGS = Feed("drugs", schemas.FAERS_DRUGS, DIALECT, repairs=DRUG_REPAIRS)
REACTIONS = Feed("reactions", schemas.FAERS_REACTIONS, DIALECT)
OUTCOMES = Feed("outcomes", schemas.FAERS_OUTCOMES, DIALECT)
INDICATIONS = Feed("indications", schemas.FAERS_INDICATIONS, DIALECT)

# Codes for the outcomes that are also recorded in VAERS.
OUTCOME_CODES = {
    "died": "DE",
    "hospitalized": "HO",
    "life_threat": "LT",
    "disabled": "DS",
}

# Role codes for a report's primary and secondary suspect drugs.
PRIMARY_SUSPECT = "PS"
SUSPECT_ROLES = (PRIMARY_SUSPECT, "SS")

# Sort columns that order the versions of a case from oldest to newest.
VERSION_ORDER = ("caseversion", "primaryid")


def patient(demographics: DataFrame) -> DataFrame:
    """Build one patient row per report, with the age in its reported unit."""
    df = demographics.selectExpr(
        "primaryid AS case_id",
        "sex",
        "age",
        "age_cod AS age_unit",
        "age_grp AS age_group",
        "wt AS weight",
        "wt_cod AS weight_unit",
    )
    return with_fact_key(df, "patient_id", ["case_id"])


def patient_final(patients: DataFrame) -> DataFrame:
    """Convert ages to whole years, dropping patients whose age is in an unknown unit."""
    return (
        patients.withColumn("age_yrs", completed_years("age", "age_unit"))
        .filter("age IS NULL OR age_yrs IS NOT NULL")
        .select(
            "patient_id",
            "case_id",
            "sex",
            "age_yrs",
            "age_group",
            "weight",
            "weight_unit",
        )
    )


def manufacturer(demographics: DataFrame) -> DataFrame:
    """Build the manufacturer dimension from the distinct report senders."""
    return extract_dimension(
        demographics.selectExpr("mfr_sndr AS drug_manu"), "manu_id"
    )


def case(demographics: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Build one header row per report, with a manufacturer foreign key for its sender."""
    senders = manufacturers.withColumnRenamed("drug_manu", "mfr_sndr")
    return demographics.join(senders, "mfr_sndr").selectExpr(
        "primaryid AS case_id",
        "i_f_code AS status",
        "rept_cod AS type",
        "rept_dt_num AS case_date",
        "fda_dt_num AS fda_date",
        "mfr_dt_num AS manu_date",
        "manu_id",
        "to_mfr AS manu_notifd",
        "occp_cod AS reporter_occp",
        "reporter_country",
    )


def adverse_event(demographics: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build one row per report outcome. A report with none gets one row with a null outcome."""
    reports = demographics.selectExpr(
        "primaryid AS case_id", "event_dt_num AS event_date", "occr_country AS country"
    )
    case_outcomes = outcomes.selectExpr("primaryid AS case_id", "outc_cod AS outcome")
    joined_df = salted_join(reports, case_outcomes, ["case_id"], "left")
    return with_dense_key(joined_df, "event_id", ["case_id"], spread=True)


def drug(drugs: DataFrame) -> DataFrame:
    """Build the drug dimension from the distinct drug names, exactly as reported."""
    return extract_dimension(drugs.selectExpr("drugname AS drug_name"), "drug_id")


def active_ingredient(drugs: DataFrame) -> DataFrame:
    """Build the active ingredient dimension. A combination of ingredients is a single row."""
    return extract_dimension(
        drugs.selectExpr("prod_ai AS active_ingredient"), "ingredient_id"
    )


def administration(
    drugs: DataFrame, names: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Replace the names in each staged drug row with dimension keys. Null names get null keys."""
    joined_df = (
        drugs.join(names.withColumnRenamed("drug_name", "drugname"), "drugname", "left")
        .join(
            ingredients.withColumnRenamed("active_ingredient", "prod_ai"),
            "prod_ai",
            "left",
        )
        .selectExpr(
            "primaryid AS case_id",
            "drug_id",
            "ingredient_id",
            "drug_seq",
            "role_cod AS drug_role",
            "lot_num AS drug_lot",
            "route AS drug_route",
            "dose_form",
            "dose_freq",
            "dose_amt",
            "dose_unit",
            "cum_dose_chr AS cum_dose",
            "cum_dose_unit",
            "dechal",
            "rechal",
        )
    )
    return with_fact_key(joined_df, "admin_id", ["case_id", "drug_seq"])


def reaction(reactions: DataFrame, demographics: DataFrame) -> DataFrame:
    """Build the reaction table. A reaction with no matching report gets a null `case_id`."""
    reports = demographics.selectExpr("primaryid", "primaryid AS case_id")
    reaction_terms = reactions.select("primaryid", "pt", "drug_rec_act")
    joined_df = salted_join(reaction_terms, reports, ["primaryid"], "left").selectExpr(
        "case_id", "pt AS reaction", "drug_rec_act AS recur_reaction"
    )
    return with_dense_key(joined_df, "reaction_id", ["case_id"], spread=True)


def diagnosis(indications: DataFrame, administrations: DataFrame) -> DataFrame:
    """Build one row per indication and matching administration; `admin_id` is null if unmatched."""
    diagnoses = indications.selectExpr(
        "primaryid AS case_id", "indi_drug_seq AS drug_seq", "indi_pt AS diagnosis"
    )
    admin_keys = administrations.select("case_id", "drug_seq", "admin_id")
    joined_df = salted_join(diagnoses, admin_keys, ["case_id", "drug_seq"], "left")
    admin_diagnoses = joined_df.select("admin_id", "diagnosis")
    return with_dense_key(admin_diagnoses, "diagnosis_id", ["admin_id"], spread=True)


def latest_versions(demographics: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report for each `caseid`, with its IDs and the given columns."""
    versions = demographics.selectExpr("caseid", *VERSION_ORDER, *columns)
    return latest_per_key(versions, "caseid", VERSION_ORDER)


def with_outcome_counts(reports: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add a column per outcome in `OUTCOME_CODES` counting the report's matching outcome rows."""
    counts = (
        outcomes.filter(F.col("outc_cod").isin(*OUTCOME_CODES.values()))
        .groupBy("primaryid")
        .agg(
            *(
                F.expr(f"count_if(outc_cod = '{c}') AS {n}")
                for n, c in OUTCOME_CODES.items()
            )
        )
    )
    return reports.join(counts, "primaryid", "left").fillna(0, list(OUTCOME_CODES))


def with_outcome_flags(reports: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add a boolean column per outcome in `OUTCOME_CODES`, true if the report has that outcome."""
    flags = {name: F.expr(f"{name} > 0") for name in OUTCOME_CODES}
    return with_outcome_counts(reports, outcomes).withColumns(flags)


SOURCE = Source(
    name="faers",
    feeds=(DEMOGRAPHICS, DRUGS, REACTIONS, OUTCOMES, INDICATIONS),
    entities=(
        Entity(
            "manufacturer",
            manufacturer,
            ("demographics",),
            key="manu_id",
            is_dimension=True,
        ),
        Entity(
            "case",
            case,
            ("demographics", "manufacturer"),
            key="case_id",
            key_is_generated=False,
            parents=("manufacturer",),
        ),
        Entity(
            "patient", patient, ("demographics",), key="patient_id", parents=("case",)
        ),
        Entity(
            "patient_final",
            patient_final,
            ("patient",),
            key="patient_id",
            parents=("case",),
            keeps_rows_of="patient",
        ),
        Entity(
            "adverse_event",
            adverse_event,
            ("demographics", "outcomes"),
            key="event_id",
            parents=("case",),
            dated_by="event_date",
        ),
        Entity(
            "reaction",
            reaction,
            ("reactions", "demographics"),
            key="reaction_id",
            parents=("case",),
        ),
        Entity("drug", drug, ("drugs",), key="drug_id", is_dimension=True),
        Entity(
            "active_ingredient",
            active_ingredient,
            ("drugs",),
            key="ingredient_id",
            is_dimension=True,
        ),
        Entity(
            "administration",
            administration,
            ("drugs", "drug", "active_ingredient"),
            key="admin_id",
            parents=("case", "drug", "active_ingredient"),
        ),
        Entity(
            "diagnosis",
            diagnosis,
            ("indications", "administration"),
            key="diagnosis_id",
            parents=("administration",),
        ),
    ),
)
