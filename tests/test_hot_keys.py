"""Check that hot keys are distributed across tasks and cause no join fan-out in views."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.tables import collect_sorted_rows, make_staging_df
from vigilake.models import faers, vaers
from vigilake.models.entities import write_entities
from vigilake.reports import lookups, views
from vigilake.session import materialize, session_settings
from vigilake.sources.zones import Warehouse

HOT_KEY_ROWS = 5000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Use enough shuffle partitions that chance hash collisions don't affect the skew checks."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def copies(spark, table, **row):
    return materialize(
        make_staging_df(spark, table, *[row] * HOT_KEY_ROWS).coalesce(1), "copies"
    )


def assert_not_skewed(joined_df):
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == HOT_KEY_ROWS**2
    assert max(sizes) < 0.5 * sum(sizes)


def test_dose_symptom_join_is_not_skewed(spark):
    input_dfs = (
        copies(spark, table, vaers_id=1)
        for table in ("vaers_vaccines", "vaers_symptoms")
    )
    assert_not_skewed(lookups.doses_with_symptoms(*input_dfs))


@pytest.mark.parametrize("entity", [faers.reaction, faers.diagnosis])
def test_faers_entities_are_not_skewed_before_key_assignment(
    spark, monkeypatch, entity
):
    monkeypatch.setattr(faers, "with_dense_key", lambda df, *_, **__: df)
    reactions = copies(spark, "faers_reactions", primaryid=1)
    child_df = reactions.selectExpr("*", "1L AS indi_drug_seq", "pt AS indi_pt")
    parent_df = reactions.selectExpr(
        "primaryid", "primaryid case_id", "1L drug_seq", "1L admin_id"
    )
    # Materialize both sides so Spark cannot constant-fold the join keys.
    assert_not_skewed(
        entity(materialize(child_df, "children"), materialize(parent_df, "parents"))
    )


def test_key_assignment_for_duplicate_hot_key_rows_is_not_skewed(spark):
    reactions = materialize(
        copies(spark, "faers_reactions", primaryid=1).limit(2500), "reactions"
    )
    keyed_df = faers.reaction(reactions, reactions)
    file_stats = (
        keyed_df.groupBy(F.input_file_name())
        .agg(F.min("reaction_id"), F.count("*"))
        .collect()
    )
    min_ids, sizes = zip(*sorted(row[1:] for row in file_stats))
    assert [*min_ids, 2500**2 + 1] == list(accumulate(sizes, initial=1))
    assert max(sizes) < 0.5 * sum(sizes)


def test_views_count_duplicate_records_without_join_fan_out(spark):
    day = date(2018, 3, 2)
    report = {
        "vaers_id": 1,
        "state": "TX",
        "age_yrs": 7.0,
        "sex": "F",
        "onset_date": day,
    }
    case = {"primaryid": 1, "age": 7, "age_cod": "YR", "sex": "F", "occr_country": "US"}
    feeds = {
        "events": make_staging_df(
            spark, "vaers_events", *[report | {"died": True}] * 3
        ),
        "demographics": make_staging_df(
            spark, "faers_demographics", *[case | {"event_dt_num": day}] * 2
        ),
        "outcomes": make_staging_df(
            spark, "faers_outcomes", {"primaryid": 1, "outc_cod": "DE"}
        ),
    }
    warehouse = Warehouse.scratch(spark)
    for source in (faers.SOURCE, vaers.SOURCE):
        subset = source.only(*views.VIEW_SOURCE_TABLES[source.name])
        write_entities(subset.entities, feeds, warehouse.zone(source.name))
    zones = [warehouse.zone(name) for name in ("faers", "vaers", "reporting")]
    published = views.publish_vaccine_views(
        *zones[1:]
    ) | views.publish_comparison_views(*zones)
    assert {name: collect_sorted_rows(view) for name, view in published.items()} == {
        "v_cases_by_date": [(day, 3, 3, 0)],
        "v_cases_by_state": [("TX", 3)],
        "v_deaths_by_age": [(7, 3)],
        "cases_by_age": [(7, 1, 1)],
        "cases_by_month": [(3, 1, 2, 0, 1, 3, 0)],
        "cases_by_gender": [("F", 1, 2, 0, 0, 0, 1, 3, 0, 0, 0)],
        "cases_by_date": [(day, 1, 2, 0, 1, 3, 0)],
    }
