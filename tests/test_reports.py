"""Tests for report consistency across staging, model and views, and for estimate and sampling guarantees."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import expected_table, table_to_tuples
from tests.tables import collect_sorted_rows
from vigilake.models import faers, vaers
from vigilake.models.entities import write_entities
from vigilake.plans import sampling
from vigilake.plans.queries import sample_cases
from vigilake.reports import comparisons, queries, vaccines, views
from vigilake.reports.drugs import approx_cases_by_ingredient
from vigilake.reports.scope import Scope
from vigilake.sources.inputs import read_staging, read_tables
from vigilake.sources.zones import Warehouse


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    scratch_warehouse = Warehouse.scratch(spark)
    for source in (vaers.SOURCE, faers.SOURCE.only(*views.VIEW_SOURCE_TABLES["faers"])):
        staging_tables = source.read_repaired(spark, awkward_dir)
        write_entities(
            source.entities, staging_tables, scratch_warehouse.zone(source.name)
        )
    return scratch_warehouse


@pytest.fixture(scope="module")
def staged_facts(spark, awkward_dir):
    return vaccines.StagedFacts(
        *read_tables(spark, awkward_dir, "vaers_events", "vaers_vaccines")
    )


def test_reports_match_between_model_and_staging(warehouse, staged_facts):
    zone = warehouse.zone("vaers")
    modeled_facts = vaccines.ModeledFacts(
        {e.name: zone.read(e.name) for e in vaers.SOURCE.entities}
    )
    for report in (
        vaccines.deaths_by_vaccine,
        vaccines.deaths_by_manufacturer,
        vaccines.hospitalizations_by_vaccine,
        vaccines.multi_maker_vaccines,
    ):
        assert report(modeled_facts).collect() == report(staged_facts).collect() != []
    for report in (vaccines.cases_by_date, vaccines.death_age_by_state):
        assert (
            collect_sorted_rows(report(modeled_facts.reports))
            == collect_sorted_rows(report(staged_facts.reports))
            != []
        )


def test_published_views_match_reports(spark, warehouse, staged_facts, awkward_dir):
    scope = Scope(year=2019)
    drug_zone, vaccine_zone, reporting_zone = map(
        warehouse.zone, ("faers", "vaers", "reporting")
    )
    views.publish_vaccine_views(vaccine_zone, reporting_zone)
    published_views = views.publish_vaccine_views(vaccine_zone, reporting_zone, scope)
    published_views |= views.publish_comparison_views(
        drug_zone, vaccine_zone, reporting_zone, scope
    )

    tables = read_tables(
        spark, awkward_dir, "faers_demographics", "faers_outcomes", "vaers_events"
    )
    reports = {
        "v_cases_by_date": vaccines.cases_by_date(staged_facts.reports),
        "v_cases_by_state": vaccines.cases_by_state(staged_facts.reports, scope.year),
        "v_deaths_by_age": vaccines.deaths_by_age(staged_facts.reports, scope.year),
        "cases_by_age": comparisons.compare_by_age(tables[0], tables[2], scope),
        "cases_by_month": comparisons.compare_by_month(*tables, scope),
        "cases_by_gender": comparisons.compare_by_sex(*tables, scope),
        "cases_by_date": comparisons.compare_by_date(*tables, scope),
    }
    assert published_views.keys() == reports.keys()
    for name, view_df in published_views.items():
        assert view_df.dtypes == reports[name].dtypes, name
        assert (
            collect_sorted_rows(view_df) == collect_sorted_rows(reports[name]) != []
        ), name


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_adjusted_shares_match_row_level_raking(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cases = [
        c
        | {
            "band": sum(c["age_yrs"] >= a for a in (2, 18, 65)),
            "month": c["event_date"].month,
        }
        for c in expected_table("unified_cases", data_dir).to_pylist()
        if c["event_date"] and c["event_date"].year == 2018
        if c["sex"] and c["age_yrs"] is not None
    ]
    expected = []
    for product_kind in sorted({case["product_kind"] for case in cases}):
        cohort = [
            case | {"weight": 1.0}
            for case in cases
            if case["product_kind"] == product_kind
        ]
        for margin in ["band", "sex", "month"] * 20:
            target_counts = Counter(case[margin] for case in cases)
            weighted_totals = Counter()
            for case in cohort:
                weighted_totals[case[margin]] += case["weight"]
            for case in cohort:
                case["weight"] *= (
                    target_counts[case[margin]]
                    / len(cases)
                    / weighted_totals[case[margin]]
                )
        total_weight = sum(case["weight"] for case in cohort)
        outcome_weights = [
            [c["weight"] for c in cohort if c[flag]]
            for flag in ("died", "hospitalized")
        ]
        shares = [len(w) / len(cohort) for w in outcome_weights] + [
            sum(w) / total_weight for w in outcome_weights
        ]
        expected.append(
            (
                product_kind,
                len(cohort),
                *shares,
                total_weight**2 / sum(c["weight"] ** 2 for c in cohort),
            )
        )
    actual = collect_sorted_rows(queries.cross_adjusted_shares(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_case_counts_are_within_tolerance_of_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_counts = expected_table("exact_cases_by_ingredient", data_dir)
    estimates_df = queries.approx_cases_by_ingredient(spark, data_dir)
    actual = {row[:2]: row[2] for row in collect_sorted_rows(estimates_df)}
    assert actual == pytest.approx(
        {row[:2]: row[2] for row in table_to_tuples(exact_counts)}, rel=0.03, abs=1
    )


def test_approx_case_counts_ignore_row_order_and_duplicates(spark):
    reports_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id AS primaryid",
        "id AS caseid",
        "DATE '2018-01-01' AS fda_dt_num",
        "'X' AS prod_ai",
    )
    rekeyed_df = reports_df.withColumn("primaryid", -reports_df.primaryid)
    baseline_df = approx_cases_by_ingredient(reports_df, reports_df)
    actual_df = approx_cases_by_ingredient(
        rekeyed_df, rekeyed_df.union(rekeyed_df).repartition(7)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(actual_df)
    assert baseline_df.first().cases == pytest.approx(60_000, rel=0.03)


def test_sample_contains_complete_cases_and_no_orphans(spark, zone, awkward_dir):
    staging_tables = read_staging(spark, awkward_dir, "faers_")
    sampled_tables = sampling.write_sample(staging_tables, zone, fraction=0.4)
    case_ids = {row.caseid for row in sampled_tables["demographics"].collect()}
    report_ids = {
        row.primaryid
        for row in staging_tables["demographics"].collect()
        if row.caseid in case_ids
    }
    for feed, df in staging_tables.items():
        assert zone.read(feed).schema == df.schema
        assert (
            collect_sorted_rows(sampled_tables[feed])
            == [row for row in collect_sorted_rows(df) if row[0] in report_ids]
            != []
        )


def test_sampling_deterministically_selects_ten_percent_of_cases(spark, sample_dir):
    first_run, second_run = (
        sample_cases(spark, sample_dir).collect() for _ in range(2)
    )
    assert sorted(first_run) == sorted(second_run)
    case_ids = {row.caseid for row in first_run}
    sampled_ids = {row.caseid for row in first_run if row.sampled}
    assert abs(len(sampled_ids) - len(case_ids) / 10) <= math.sqrt(len(case_ids))
    for feed in sampling.CHILD_FEEDS:
        source_counts = Counter(
            pq.read_table(f"{sample_dir}/faers_{feed}.parquet")["primaryid"].to_pylist()
        )
        assert all(
            row[feed] == source_counts[row.primaryid] * row.sampled for row in first_run
        )
