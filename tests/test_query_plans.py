"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.plans import assert_scalable, recorded_plans
from vigilake.models import faers, vaers
from vigilake.models.entities import write_entities
from vigilake.registry import get_all_queries, get_package_queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name):
        get_all_queries()[query_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", get_package_queries("reports"))
def test_reports_avoid_python_udfs_cross_joins_and_global_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("cases_by_state")
    assert "ReadSchema: struct<state:string,onset_date:date>" in plan
    assert "GreaterThanOrEqual(onset_date,2018-01-01)" in plan
    assert "TakeOrderedAndProject" in plan


def test_repairs_do_not_block_pruning(plan_of):
    plan = plan_of("cross_by_month")
    assert (
        "ReadSchema: struct<primaryid:bigint,event_dt_num:date,occr_country:string>"
        in plan
    )
    assert "EqualTo(occr_country,US)" in plan
    assert "GreaterThanOrEqual(event_dt_num,2018-01-01)" in plan


def test_views_prune_partitions_by_year(plan_of):
    plan = plan_of("publish_cross_views")
    for date_col in ("event_date", "onset_date"):
        assert re.search(
            rf"PartitionFilters: .*\(year_of_{date_col}#\d+ = 2018\)", plan
        )


@pytest.mark.parametrize(
    "name", ["build_faers", "drug_reaction_signals", "duplicate_case_groups"]
)
def test_every_materialized_step_has_scalable_plan(spark, awkward_dir, name):
    with recorded_plans() as plans:
        get_all_queries()[name](spark, awkward_dir)
    assert_scalable(plans)


def test_relation_profiling_and_orphan_detection_avoid_joins(plan_of):
    assert "Join" not in plan_of("profile_vaers_relations") + plan_of("find_orphans")


def test_top_symptoms_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_symptoms_by_vaccine"))


@pytest.mark.parametrize(
    "name", ["vaccine_symptom_full_join", "approx_cases_by_ingredient"]
)
def test_fact_tables_are_not_broadcast_despite_small_size_estimates(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    ("source", "name", "day"),
    [
        (vaers.SOURCE, "adverse_event_std", "onset_date"),
        (faers.SOURCE, "adverse_event", "event_date"),
    ],
)
def test_events_are_partitioned_by_year_and_sorted_by_date(
    spark, sample_dir, zone, source, name, day
):
    source_subset = source.only(name)
    events_df = write_entities(
        source_subset.entities, source_subset.read_repaired(spark, sample_dir), zone
    )[name]
    tables = (pq.read_table(file, partitioning=None) for file in events_df.inputFiles())
    dates_per_file = [table[day].drop_null().to_pylist() for table in tables]
    assert any(dates_per_file) and all(
        dates == sorted(dates) for dates in dates_per_file
    )
    assert all(dates[0].year == dates[-1].year for dates in dates_per_file if dates)
