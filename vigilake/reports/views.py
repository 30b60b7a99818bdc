"""The seven catalog views that dashboards read.

Catalog views are stored as SQL text, so these are defined in SQL over the modeled tables. They
return the same rows as the corresponding reports, without a limit. Modeled tables are built from
unvalidated deliveries, which may contain duplicate report ids. The comparisons therefore count
distinct ids, and patient attributes are deduplicated before they are joined to events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vigilake.functions.codes import SEXES
from vigilake.functions.literals import sql_text
from vigilake.models.faers import OUTCOME_CODES
from vigilake.reports.comparisons import MAIN_OUTCOMES, OUTCOMES, Outcome
from vigilake.reports.scope import DEFAULT_SCOPE, Scope
from vigilake.sources.tables import year_partition_column
from vigilake.sources.zones import Zone

# The (patient table, event table) pair that the views read for each source.
VIEW_SOURCE_TABLES = {
    "vaers": ("patient", "adverse_event_std"),
    "faers": ("patient_final", "adverse_event"),
}


def publish_vaccine_views(
    modeled: Zone, reporting: Zone, scope: Scope = DEFAULT_SCOPE
) -> dict[str, DataFrame]:
    """Create or replace the three vaccine views, and return them keyed by name."""
    patients, events = map(modeled.sql_name, VIEW_SOURCE_TABLES["vaers"])
    year_filter = _year_filter_sql(modeled, events, "onset_date", scope)
    definitions = {
        "v_cases_by_date": f"""
            SELECT onset_date AS date, count(vaers_id) AS cases,
                   count_if(died) AS deaths, count_if(recovd) AS recovered
            FROM {events}
            WHERE onset_date IS NOT NULL
            GROUP BY ALL
            ORDER BY date DESC""",
        "v_cases_by_state": f"""
            SELECT state, count(*) AS cases
            FROM {_patient_join_sql(events, patients, "vaers_id", "state")}
            WHERE {year_filter} AND state IS NOT NULL
            GROUP BY ALL
            ORDER BY cases DESC, state""",
        "v_deaths_by_age": f"""
            SELECT age_yrs AS age, count(*) AS deaths
            FROM {_patient_join_sql(events, patients, "vaers_id", "age_yrs")}
            WHERE {year_filter} AND died AND age_yrs IS NOT NULL
            GROUP BY ALL
            ORDER BY deaths DESC, age""",
    }
    return _publish_views(reporting, definitions)


def publish_comparison_views(
    drug_zone: Zone, vaccine_zone: Zone, reporting: Zone, scope: Scope = DEFAULT_SCOPE
) -> dict[str, DataFrame]:
    """Create or replace the four drug vs. vaccine views, and return them keyed by name."""
    drug_patients, drug_events = map(drug_zone.sql_name, VIEW_SOURCE_TABLES["faers"])
    vaccine_patients, vaccine_events = map(
        vaccine_zone.sql_name, VIEW_SOURCE_TABLES["vaers"]
    )
    drug_sql = f"""(
        SELECT *, event_date AS day FROM {drug_events}
        WHERE {_year_filter_sql(drug_zone, drug_events, "event_date", scope)}
          AND country = {sql_text(scope.country)})"""
    vaccine_sql = f"""(
        SELECT *, onset_date AS day FROM {vaccine_events}
        WHERE {_year_filter_sql(vaccine_zone, vaccine_events, "onset_date", scope)})"""
    subqueries = (drug_sql, vaccine_sql)

    def join_patients(column: str) -> tuple[str, str]:
        return (
            _patient_join_sql(drug_sql, drug_patients, "case_id", column),
            _patient_join_sql(vaccine_sql, vaccine_patients, "vaers_id", column),
        )

    sex_expr = f"if(sex IN ({', '.join(map(sql_text, SEXES))}), sex, NULL)"
    definitions = {
        "cases_by_age": _comparison_sql(
            *join_patients("age_yrs"), "age", "age_yrs", (), "LEFT JOIN"
        ),
        "cases_by_month": _comparison_sql(
            *subqueries, "month", "bigint(month(day))", MAIN_OUTCOMES
        ),
        "cases_by_gender": _comparison_sql(
            *join_patients("sex"), "sex", sex_expr, OUTCOMES
        ),
        "cases_by_date": _comparison_sql(*subqueries, "date", "day", MAIN_OUTCOMES),
    }
    return _publish_views(reporting, definitions)


def _comparison_sql(
    drug_sql: str,
    vaccine_sql: str,
    key: str,
    key_expr: str,
    outcomes: Sequence[Outcome],
    join_type: str = "JOIN",
) -> str:
    drug_aggs = ["count(DISTINCT case_id) AS drug_cases"]
    vaccine_aggs = ["count(DISTINCT vaers_id) AS vaccine_cases"]
    for measure, drug_column, vaccine_column in outcomes:
        drug_aggs.append(
            f"count_if(outcome = '{OUTCOME_CODES[drug_column]}') AS drug_{measure}"
        )
        vaccine_aggs.append(f"count_if({vaccine_column}) AS vaccine_{measure}")
    return f"""
        SELECT *
        FROM (SELECT {key_expr} AS {key}, {", ".join(drug_aggs)} FROM {drug_sql} GROUP BY ALL)
        {join_type} (SELECT {key_expr} AS {key}, {", ".join(vaccine_aggs)} FROM {vaccine_sql} GROUP BY ALL)
        USING ({key})
        WHERE {key} IS NOT NULL
        ORDER BY {key}"""


def _patient_join_sql(events: str, patients: str, key: str, column: str) -> str:
    return (
        f"{events} JOIN (SELECT DISTINCT {key}, {column} FROM {patients}) USING ({key})"
    )


def _year_filter_sql(zone: Zone, table: str, date_column: str, scope: Scope) -> str:
    """Return a predicate on the year partition column, or a date range if the table has none."""
    if year_partition_column(date_column) in zone.spark.table(table).columns:
        return f"{year_partition_column(date_column)} = {scope.year:d}"
    return f"{date_column} BETWEEN DATE '{scope.year:04d}-01-01' AND DATE '{scope.year:04d}-12-31'"


def _publish_views(zone: Zone, definitions: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: zone.create_view(name, query) for name, query in definitions.items()}
