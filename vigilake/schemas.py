"""Explicit schemas for the staging tables, in the column order of the published files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


VAERS_EVENTS = schema_of(
    vaers_id=BIGINT,
    recvdate=DATE,
    state=STRING,
    age_yrs=DOUBLE,
    cage_yr=DOUBLE,
    cage_mo=DOUBLE,
    sex=STRING,
    died=BOOLEAN,
    datedied=DATE,
    l_threat=BOOLEAN,
    er_visit=BOOLEAN,
    hospital=BOOLEAN,
    hospdays=BIGINT,
    x_stay=BOOLEAN,
    disable=BOOLEAN,
    recovd=STRING,
    vax_date=DATE,
    onset_date=DATE,
    numdays=BIGINT,
    lab_data=STRING,
    v_adminby=STRING,
    v_fundby=STRING,
    other_meds=STRING,
    cur_ill=STRING,
    history=STRING,
    prior_vax=STRING,
    splttype=STRING,
    form_vers=BIGINT,
    todays_date=DATE,
    birth_defect=STRING,
    ofc_visit=BOOLEAN,
    er_ed_visit=BOOLEAN,
    allergies=STRING,
)

VAERS_SYMPTOMS = schema_of(
    vaers_id=BIGINT,
    symptom1=STRING,
    symptomversion1=DOUBLE,
    symptom2=STRING,
    symptomversion2=DOUBLE,
    symptom3=STRING,
    symptomversion3=DOUBLE,
    symptom4=STRING,
    symptomversion4=DOUBLE,
    symptom5=STRING,
    symptomversion5=DOUBLE,
)

SYMPTOM_COLUMNS = ("symptom1", "symptom2", "symptom3", "symptom4", "symptom5")

VAERS_VACCINES = schema_of(
    vaers_id=BIGINT,
    vax_type=STRING,
    vax_manu=STRING,
    vax_lot=STRING,
    vax_dose_series=STRING,
    vax_route=STRING,
    vax_site=STRING,
    vax_name=STRING,
)

# Each revision is a full snapshot of the updated report.
VAERS_REVISIONS = StructType(
    [
        *schema_of(revision_id=BIGINT, revised_at=TIMESTAMP, withdrawn=BOOLEAN),
        *VAERS_EVENTS,
    ]
)

FAERS_DEMOGRAPHICS = schema_of(
    primaryid=BIGINT,
    caseid=BIGINT,
    caseversion=BIGINT,
    i_f_code=STRING,
    i_f_code_num=BIGINT,
    event_dt=BIGINT,
    event_dt_num=DATE,
    mfr_dt=BIGINT,
    mfr_dt_num=DATE,
    init_fda_dt=BIGINT,
    init_fda_dt_num=DATE,
    fda_dt=BIGINT,
    fda_dt_num=DATE,
    rept_cod=STRING,
    rept_cod_num=BIGINT,
    auth_num=STRING,
    mfr_num=STRING,
    mfr_sndr=STRING,
    lit_ref=STRING,
    age=BIGINT,
    age_cod=STRING,
    age_grp=STRING,
    age_grp_num=STRING,
    sex=STRING,
    e_sub=STRING,
    wt=DOUBLE,
    wt_cod=STRING,
    rept_dt=BIGINT,
    rept_dt_num=DATE,
    to_mfr=STRING,
    occp_cod=STRING,
    reporter_country=STRING,
    occr_country=STRING,
    occp_cod_num=BIGINT,
)

FAERS_DRUGS = schema_of(
    primaryid=BIGINT,
    caseid=BIGINT,
    drug_seq=BIGINT,
    role_cod=STRING,
    drugname=STRING,
    prod_ai=STRING,
    val_vbm=BIGINT,
    route=STRING,
    dose_vbm=STRING,
    cum_dose_chr=DOUBLE,
    cum_dose_unit=STRING,
    dechal=STRING,
    rechal=STRING,
    lot_num=STRING,
    exp_dt=STRING,
    exp_dtstr=STRING,
    exp_dt_mult=BIGINT,
    nda_num=STRING,
    dose_amt=DOUBLE,
    dose_unit=STRING,
    dose_form=STRING,
    dose_freq=STRING,
)

FAERS_REACTIONS = schema_of(
    primaryid=BIGINT, caseid=BIGINT, pt=STRING, drug_rec_act=STRING
)

FAERS_OUTCOMES = schema_of(primaryid=BIGINT, caseid=BIGINT, outc_cod=STRING)

FAERS_INDICATIONS = schema_of(
    primaryid=BIGINT, caseid=BIGINT, indi_drug_seq=BIGINT, indi_pt=STRING
)

# An archived delivery: one row per CSV record, where record_no 0 is a file's header.
ARCHIVED_RECORDS = schema_of(
    record_id=BIGINT, feed=STRING, file_name=STRING, record_no=BIGINT, csv_text=STRING
)

# A delivery archived as raw text blocks, split at arbitrary offsets and ordered by block_id.
ARCHIVED_BLOCKS = schema_of(
    block_id=BIGINT, feed=STRING, file_name=STRING, csv_text=STRING
)

# Drug cases that a patient or carer filed, without versions or reference numbers.
FAERS_DIRECT_CASES = schema_of(
    caseid=BIGINT,
    fda_dt_num=DATE,
    event_dt_num=DATE,
    age_yrs=BIGINT,
    sex=STRING,
    occr_country=STRING,
    drugs=ArrayType(schema_of(role_cod=STRING, drugname=STRING, prod_ai=STRING)),
    reactions=ArrayType(STRING),
)

STAGING_TABLES = {
    "vaers_events": VAERS_EVENTS,
    "vaers_symptoms": VAERS_SYMPTOMS,
    "vaers_vaccines": VAERS_VACCINES,
    "faers_demographics": FAERS_DEMOGRAPHICS,
    "faers_drugs": FAERS_DRUGS,
    "faers_reactions": FAERS_REACTIONS,
    "faers_outcomes": FAERS_OUTCOMES,
    "faers_indications": FAERS_INDICATIONS,
}

INPUT_TABLES = {
    **STAGING_TABLES,
    "vaers_revisions": VAERS_REVISIONS,
    "vaers_csv": ARCHIVED_RECORDS,
    "faers_csv": ARCHIVED_RECORDS,
    "csv_files": ARCHIVED_BLOCKS,
    "faers_direct_cases": FAERS_DIRECT_CASES,
}
