"""The ten vaccine reports, computed from the modeled tables written by a build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.rows import union_all
from vigilake.reports import vaccines
from vigilake.reports.scope import DEFAULT_SCOPE
from vigilake.sources.zones import Zone

_TABLES = ("patient", "adverse_event_std", "vaccination_std", "vaccine", "manufacturer")
_COUNT_COLUMNS = (
    "cases",
    "deaths",
    "recovered",
    "hospitalizations",
    "num_manufacturers",
)
_AGE_COLUMNS = ("max_patient_age", "min_patient_age", "average_age")


def build_vaccine_reports(
    modeled: Zone, year: int = DEFAULT_SCOPE.year, top_n: int = 10
) -> dict[str, DataFrame]:
    """Return the reports keyed by name, with rankings limited to `top_n` rows."""
    facts = vaccines.ModeledFacts({name: modeled.read(name) for name in _TABLES})
    return {
        "cases_by_date": vaccines.cases_by_date(facts.reports)
        .orderBy(F.desc("date"))
        .limit(top_n),
        "cases_by_state": vaccines.cases_by_state(facts.reports, year).limit(top_n),
        "deaths_by_vaccine": vaccines.deaths_by_vaccine(facts),
        "death_age_by_state": vaccines.death_age_by_state(facts.reports).limit(top_n),
        "deaths_by_manufacturer": vaccines.deaths_by_manufacturer(facts),
        "multi_maker_vaccines": vaccines.multi_maker_vaccines(facts),
        "states_above_average": vaccines.states_above_average(facts.reports).limit(
            top_n
        ),
        "deaths_by_age": vaccines.deaths_by_age(facts.reports, year).limit(top_n),
        "hospitalizations_by_sex": vaccines.hospitalizations_by_sex(facts.reports),
        "hospitalizations_by_vaccine": vaccines.hospitalizations_by_vaccine(
            facts
        ).limit(top_n),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of `build_vaccine_reports`, casting each group key to a string `label`."""
    labelled = (
        df.selectExpr(
            f"'{name}' report", f"string({df.columns[0]}) label", *df.columns[1:]
        )
        for name, df in reports.items()
    )
    return union_all(labelled, pad=True).select(
        "report", "label", *_COUNT_COLUMNS, *_AGE_COLUMNS
    )
