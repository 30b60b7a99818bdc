"""Lookups of individual vaccine reports in the staging tables.

A report has many doses and many symptom rows, so the join between them is many-to-many. The
top-k lookups avoid it by pre-aggregating row counts, and the full listings use a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.models.vaers import UNKNOWN_MANUFACTURER
from vigilake.operators.joins import salted_join
from vigilake.operators.rows import top_with_multiplicity
from vigilake.schemas import SYMPTOM_COLUMNS
from vigilake.session import materialize

LEADING_SYMPTOMS = SYMPTOM_COLUMNS[:3]
PRODUCT_COLUMNS = ("vax_name", "vax_type", "vax_manu")


def youngest_hospital_deaths(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the youngest patients who were hospitalised and died."""
    deaths = events.filter("died AND hospital AND age_yrs IS NOT NULL")
    return deaths.orderBy("age_yrs", "vaers_id").limit(limit)


def child_er_visits(
    events: DataFrame, below_age: float = 10, limit: int = 20
) -> DataFrame:
    """Return the first `limit` reports of children with an emergency visit, ordered by sex."""
    visits = events.filter("er_visit").filter(F.col("age_yrs") < below_age)
    return visits.orderBy("sex", "vaers_id").limit(limit)


def symptom_pair(symptoms: DataFrame, first: str, second: str) -> DataFrame:
    """Return the rows where `symptom1` equals `first` and `symptom2` equals `second`."""
    return symptoms.filter((F.col("symptom1") == first) & (F.col("symptom2") == second))


def known_manufacturer_doses(doses: DataFrame, vax_type: str) -> DataFrame:
    """Return the doses of `vax_type` with a known manufacturer."""
    matching_doses = doses.filter(F.col("vax_type") == vax_type)
    return matching_doses.filter(F.col("vax_manu") != UNKNOWN_MANUFACTURER)


def fatal_case_vaccines(
    events: DataFrame, doses: DataFrame, limit: int = 12
) -> DataFrame:
    """Return the doses in fatal reports, most recent death first."""
    fatal_doses = (
        events.filter("died")
        .join(doses, "vaers_id")
        .select("datedied", "vax_date", *PRODUCT_COLUMNS)
    )
    return fatal_doses.orderBy(F.desc("datedied"), "vax_date", *PRODUCT_COLUMNS).limit(
        limit
    )


def fatal_case_routes(
    events: DataFrame, doses: DataFrame, limit: int = 12
) -> DataFrame:
    """Return the administration routes of doses in fatal reports, most recent vaccination first."""
    fatal_doses = events.filter("died").join(doses, "vaers_id")
    routes = fatal_doses.select("vax_date", "onset_date", "vax_route")
    return routes.orderBy(F.desc("vax_date"), "onset_date", "vax_route").limit(limit)


def vaccines_for_symptom(
    doses: DataFrame, symptoms: DataFrame, term: str, limit: int = 12
) -> DataFrame:
    """Return the first vaccines by name, once per symptom row with `term` in `LEADING_SYMPTOMS`."""
    match_counts = (
        symptoms.filter(F.array_contains(F.array(*LEADING_SYMPTOMS), term))
        .groupBy("vaers_id")
        .agg(F.count("*").alias("copies"))
    )
    return _top_joined_rows(
        match_counts, doses.select("vaers_id", *PRODUCT_COLUMNS), PRODUCT_COLUMNS, limit
    )


def symptoms_for_vaccine(
    symptoms: DataFrame, doses: DataFrame, vax_type: str, limit: int = 12
) -> DataFrame:
    """Return the leading symptoms of the latest reports, once per dose of `vax_type`."""
    # Each report yields at least one row, so only the first `limit` reports are needed.
    latest_reports = (
        doses.filter(F.col("vax_type") == vax_type)
        .groupBy("vaers_id")
        .agg(F.count("*").alias("copies"))
        .orderBy(F.desc("vaers_id"))
        .limit(limit)
    )
    matched_symptoms = symptoms.join(
        F.broadcast(latest_reports), "vaers_id", "left_semi"
    )
    order_by = [F.desc("vaers_id"), *LEADING_SYMPTOMS]
    return _top_joined_rows(
        latest_reports,
        matched_symptoms.select("vaers_id", *LEADING_SYMPTOMS),
        order_by,
        limit,
    )


def severe_case_symptoms(symptoms: DataFrame, events: DataFrame) -> DataFrame:
    """Return the leading symptoms of life-threatening cases with an emergency visit."""
    severe_reports = events.filter("er_visit AND l_threat").select(
        "vaers_id", "vax_date"
    )
    symptom_rows = _materialize_child_rows(severe_reports, symptoms, LEADING_SYMPTOMS)
    joined = salted_join(severe_reports, symptom_rows, ["vaers_id"], "left")
    return joined.drop("vaers_id").orderBy(F.desc("vax_date"))


def recovered_in_state(
    events: DataFrame, doses: DataFrame, symptoms: DataFrame, state: str
) -> DataFrame:
    """Join doses to symptom rows for the patients in `state` who recovered."""
    recovered = events.filter("recovd = 'Y'").filter(F.col("state") == state)
    dose_rows = _materialize_child_rows(recovered, doses, ("vax_name", "vax_type"))
    symptom_rows = _materialize_child_rows(recovered, symptoms, LEADING_SYMPTOMS)
    return salted_join(dose_rows, symptom_rows, ["vaers_id"]).drop("vaers_id")


def doses_with_symptoms(doses: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Return the full outer join of doses and symptom rows on `vaers_id`."""
    dose_rows = doses.selectExpr("vaers_id", *PRODUCT_COLUMNS, "true AS has_dose")
    symptom_rows = symptoms.selectExpr(
        "vaers_id", *SYMPTOM_COLUMNS, "true AS has_symptoms"
    )
    found_in = (
        F.when(F.isnull("has_symptoms"), "vaccines")
        .when(F.isnull("has_dose"), "symptoms")
        .otherwise("both")
    )
    joined = salted_join(dose_rows, symptom_rows, ["vaers_id"], "full")
    return joined.select(
        "vaers_id", found_in.alias("found_in"), *PRODUCT_COLUMNS, *SYMPTOM_COLUMNS
    )


def _materialize_child_rows(
    reports: DataFrame, child_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Materialize the child rows that belong to `reports`.

    The large table is then filtered only once, in a join that Spark can split if skewed.
    """
    matched_rows = child_rows.join(reports, "vaers_id", "left_semi")
    return materialize(matched_rows.select("vaers_id", *columns), "report_rows")


def _top_joined_rows(
    reports: DataFrame,
    child_rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of a left join, with each report repeated `copies` times."""
    child_counts = (
        child_rows.groupBy(*child_rows.columns)
        .count()
        .join(reports, "vaers_id", "left_semi")
    )
    joined = reports.join(child_counts, "vaers_id", "left").withColumn(
        "copies", F.expr(f"least(copies, {limit}) * coalesce(count, 1)")
    )
    return top_with_multiplicity(joined, "copies", order_by, limit).drop(
        "vaers_id", "count"
    )
