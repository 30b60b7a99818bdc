"""Entity model for VAERS vaccine reports.

    adverse_event 1-1 patient, 1-N symptom, 1-N vaccination
    vaccination   N-1 vaccine, N-1 manufacturer

`adverse_event_std` and `vaccination_std` are the two fact tables with standardized codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.ages import round_age
from vigilake.functions.codes import parse_yes_no_unknown, parse_yes_or_blank
from vigilake.functions.csv_fields import ISO_DATE, SHORT_DATE, SLASHED_DATE, Dialect
from vigilake.models.entities import Entity, Source
from vigilake.operators.joins import large
from vigilake.operators.keys import extract_dimension, with_dense_key, with_fact_key
from vigilake.schemas import BIGINT, BOOLEAN, DATE, STRING, SYMPTOM_COLUMNS, schema_of
from vigilake.sources.feeds import Feed

DIALECT = Dialect(date_styles=(SLASHED_DATE, SHORT_DATE, ISO_DATE))

EVENTS = Feed("events", schemas.VAERS_EVENTS, DIALECT)
SYMPTOMS = Feed("symptoms", schemas.VAERS_SYMPTOMS, DIALECT, drops_surplus_fields=True)
VACCINES = Feed("vaccines", schemas.VAERS_VACCINES, DIALECT)

UNKNOWN_MANUFACTURER = "UNKNOWN MANUFACTURER"

# Allowed values for each letter-coded column. These columns are staged as strings even if
# a delivery happens to contain only Y and N.
LETTER_CODES = {"recovd": ("Y", "N", "U"), "birth_defect": ("Y",)}

# Checkboxes on the report form, where a blank means no.
CHECKBOX_COLUMNS = (
    "died",
    "l_threat",
    "ofc_visit",
    "er_visit",
    "er_ed_visit",
    "hospital",
    "x_stay",
    "disable",
)

# The code for "unknown" in each vaccination column.
UNKNOWN_CODES = {"v_fundby": "UNK", "vax_route": "UN", "vax_site": "UN"}

STANDARDIZED_EVENT_SCHEMA = schema_of(
    vaers_id=BIGINT,
    onset_date=DATE,
    recovd=BOOLEAN,
    died=BOOLEAN,
    datedied=DATE,
    l_threat=BOOLEAN,
    ofc_visit=BOOLEAN,
    er_visit=BOOLEAN,
    er_ed_visit=BOOLEAN,
    hospital=BOOLEAN,
    hospdays=BIGINT,
    x_stay=BOOLEAN,
    disable=BOOLEAN,
    birth_defect=BOOLEAN,
    other_meds=STRING,
    cur_ill=STRING,
    history=STRING,
    prior_vax=STRING,
)

VACCINATION_SCHEMA = schema_of(
    vaccination_id=BIGINT,
    vaers_id=BIGINT,
    vax_date=DATE,
    vax_id=BIGINT,
    manu_id=BIGINT,
    v_adminby=STRING,
    v_fundby=STRING,
    vax_route=STRING,
    vax_site=STRING,
)


def patient(events: DataFrame) -> DataFrame:
    """Build one patient row per report, with the age rounded to the nearest year."""
    age = round_age("age_yrs").alias("age_yrs")
    df = events.select("vaers_id", "state", age, "sex", "allergies")
    return with_fact_key(df, "patient_id", ["vaers_id"])


def adverse_event(events: DataFrame) -> DataFrame:
    """Select each report's adverse event columns, keeping the raw letter codes and blanks."""
    return events.selectExpr(*STANDARDIZED_EVENT_SCHEMA.names)


def symptom(symptoms: DataFrame) -> DataFrame:
    """Add a surrogate key to each staged symptom row and drop the dictionary version columns."""
    return with_fact_key(
        symptoms.select("vaers_id", *SYMPTOM_COLUMNS), "symptom_id", ["vaers_id"]
    )


def vaccine(doses: DataFrame) -> DataFrame:
    """Build the vaccine dimension from the distinct name and type pairs."""
    return extract_dimension(doses.select("vax_name", "vax_type"), "vax_id")


def manufacturer(doses: DataFrame) -> DataFrame:
    """Build the vaccine manufacturer dimension."""
    return extract_dimension(doses.select("vax_manu"), "manu_id")


def deduplicate_doses(doses: DataFrame) -> DataFrame:
    """Deduplicate the doses within each report, ignoring lot and dose number."""
    return doses.select(
        "vaers_id", "vax_name", "vax_manu", "vax_route", "vax_site"
    ).distinct()


def vaccination(
    events: DataFrame, doses: DataFrame, vaccines: DataFrame, manufacturers: DataFrame
) -> DataFrame:
    """Build the fact table linking reports, vaccines and manufacturers.

    Doses are joined to vaccines on name only, so a name listed under two types produces two rows.
    """
    # Deduplicate both sides before joining to avoid fan-out and keep the joined rows distinct.
    visits = events.select("vaers_id", "vax_date", "v_adminby", "v_fundby").distinct()
    joined_df = (
        deduplicate_doses(doses)
        .join(large(visits), "vaers_id")
        .join(vaccines, "vax_name", "left")
        .join(manufacturers, "vax_manu", "left")
        .selectExpr(*VACCINATION_SCHEMA.names[1:])
    )
    return with_dense_key(joined_df, "vaccination_id", ["vaers_id"])


def recode_recovery(events: DataFrame) -> DataFrame:
    """Convert `recovd` to a boolean that is null when the outcome is unknown."""
    return events.withColumn("recovd", parse_yes_no_unknown("recovd"))


def recode_birth_defect(events: DataFrame) -> DataFrame:
    """Convert `birth_defect` to a boolean, treating blanks as false."""
    return events.withColumn("birth_defect", parse_yes_or_blank("birth_defect"))


def fill_checkbox_nulls(events: DataFrame) -> DataFrame:
    """Fill nulls in the checkbox columns with false."""
    return events.fillna(False, list(CHECKBOX_COLUMNS))


def recode_events(events: DataFrame) -> DataFrame:
    """Convert all letter codes and blank checkboxes to booleans."""
    return fill_checkbox_nulls(recode_birth_defect(recode_recovery(events)))


def adverse_event_std(events: DataFrame) -> DataFrame:
    """Build the adverse event table with standardized codes."""
    return recode_events(adverse_event(events))


def fill_unknown_codes(vaccinations: DataFrame) -> DataFrame:
    """Fill null funding, route and site values with each column's "unknown" code."""
    return vaccinations.fillna(UNKNOWN_CODES)


def report_symptoms(symptoms: DataFrame) -> DataFrame:
    """Return distinct (`vaers_id`, `symptom`) pairs across all five columns and overflow rows."""
    exploded_df = symptoms.select(
        "vaers_id", F.explode(F.array(*SYMPTOM_COLUMNS)).alias("symptom")
    )
    return exploded_df.dropna().distinct()


def report_types(doses: DataFrame) -> DataFrame:
    """Return distinct (`vaers_id`, `vax_type`) pairs."""
    return doses.select("vaers_id", "vax_type").dropna().distinct()


SOURCE = Source(
    name="vaers",
    feeds=(EVENTS, SYMPTOMS, VACCINES),
    entities=(
        Entity(
            "adverse_event",
            adverse_event,
            ("events",),
            key="vaers_id",
            key_is_generated=False,
            distinct_rows=True,
        ),
        Entity(
            "patient",
            patient,
            ("events",),
            key="patient_id",
            parents=("adverse_event",),
            distinct_rows=True,
        ),
        Entity(
            "symptom",
            symptom,
            ("symptoms",),
            key="symptom_id",
            parents=("adverse_event",),
            distinct_rows=True,
        ),
        Entity(
            "vaccine",
            vaccine,
            ("vaccines",),
            key="vax_id",
            distinct_rows=True,
            is_dimension=True,
        ),
        Entity(
            "manufacturer",
            manufacturer,
            ("vaccines",),
            key="manu_id",
            distinct_rows=True,
            is_dimension=True,
        ),
        Entity(
            "vaccination",
            vaccination,
            ("events", "vaccines", "vaccine", "manufacturer"),
            key="vaccination_id",
            parents=("adverse_event", "vaccine", "manufacturer"),
            distinct_rows=True,
        ),
        Entity(
            "adverse_event_std",
            adverse_event_std,
            ("events",),
            key="vaers_id",
            key_is_generated=False,
            schema=STANDARDIZED_EVENT_SCHEMA,
            dated_by="onset_date",
        ),
        Entity(
            "vaccination_std",
            fill_unknown_codes,
            ("vaccination",),
            key="vaccination_id",
            parents=("adverse_event", "vaccine", "manufacturer"),
            schema=VACCINATION_SCHEMA,
        ),
    ),
)
