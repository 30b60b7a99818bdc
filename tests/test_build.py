"""End-to-end build tests covering failures, resumption and reruns."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.compare import assert_tables_equal, expected_table, table_to_tuples
from tests.tables import collect_sorted_rows
from vigilake import cli
from vigilake.models import faers, vaers
from vigilake.models.entities import write_entities
from vigilake.plans.append import append_delivery, summarize_append
from vigilake.plans.build import build_source
from vigilake.plans.ingest import BadRecordError
from vigilake.plans.queries import build_by_header
from vigilake.reports.drugs import rows_per_case
from vigilake.session import scratch_path
from vigilake.sources.archive import unpack_delivery
from vigilake.sources.inputs import read_table
from vigilake.sources.zones import Zone


@pytest.fixture(scope="module")
def deliveries(spark, awkward_dir):
    return {
        source.name: unpack_delivery(
            read_table(spark, awkward_dir, f"{source.name}_csv"),
            source.feeds,
            scratch_path(spark, "delivery"),
        )
        for source in (vaers.SOURCE, faers.SOURCE)
    }


def current_writes(source, staging, modeled):
    tables = {feed.name: staging.table(feed.name) for feed in source.feeds}
    tables |= {entity.name: modeled.table(entity.name) for entity in source.entities}
    return {
        name: writes
        for name, table in tables.items()
        if (writes := table.current_writes())
    }


def test_failed_build_resumes_without_rewriting_completed_tables(
    spark, deliveries, awkward_dir
):
    def build_with_failure(*inputs):
        df = faers.administration(*inputs)
        return df.filter("if(admin_id = 100, raise_error('executor lost'), true)")

    entities = [
        (
            replace(entity, build=build_with_failure)
            if entity.name == "administration"
            else entity
        )
        for entity in faers.SOURCE.entities
    ]
    zones = Zone.scratch(spark, "staging"), Zone.scratch(spark, "modeled")
    with pytest.raises(Exception, match="executor lost"):
        build_source(
            replace(faers.SOURCE, entities=entities), deliveries["faers"], *zones, "run"
        )
    finished = current_writes(faers.SOURCE, *zones)
    assert {entity.name for entity in entities} - finished.keys() == {
        "administration",
        "diagnosis",
    }

    build = build_source(faers.SOURCE, deliveries["faers"], *zones, "run")
    assert finished.items() < current_writes(faers.SOURCE, *zones).items()
    assert_tables_equal(
        build.summary().toArrow(), expected_table("build_faers", awkward_dir)
    )
    per_case_counts = rows_per_case(build.model.tables).toArrow()
    assert_tables_equal(
        per_case_counts, expected_table("resume_faers_build", awkward_dir)
    )


def test_new_run_overwrites_all_tables_unless_validation_fails(
    spark, deliveries, awkward_dir
):
    zones = Zone.scratch(spark, "staging"), Zone.scratch(spark, "modeled")
    for run_id in ("monday", "tuesday"):
        build = build_source(vaers.SOURCE, deliveries["vaers"], *zones, run_id)
    writes = current_writes(vaers.SOURCE, *zones).values()
    assert [write.label for (write,) in writes] == ["tuesday"] * 11
    assert_tables_equal(
        build.summary().toArrow(), expected_table("build_vaers", awkward_dir)
    )

    with pytest.raises(BadRecordError) as exc_info:
        build_source(
            vaers.SOURCE, deliveries["vaers"], *zones, "wednesday", strict=True
        )
    assert list(current_writes(vaers.SOURCE, *zones).values()) == list(writes)
    assert exc_info.value.counts == {
        f: load.rejected.count() for f, load in build.loads.items()
    }


def test_header_mapped_build_matches_record_based_build(spark, awkward_dir):
    actual = collect_sorted_rows(build_by_header(spark, awkward_dir))
    for source in ("faers", "vaers"):
        source_rows = [row[1:] for row in actual if row[0] == source]
        expected_rows = table_to_tuples(expected_table(f"build_{source}", awkward_dir))
        assert [row[:-1] for row in source_rows] == sorted(expected_rows)
        null_counts = {
            t: n_rows * len(non_nulls) - sum(non_nulls)
            for _, t, n_rows, _, non_nulls in source_rows
            if non_nulls
        }
        expected_nulls = expected_table(f"ingest_{source}", awkward_dir).select(
            ["feed", "null_values"]
        )
        assert null_counts == dict(table_to_tuples(expected_nulls))


def test_append_preserves_existing_rows_and_continues_key_sequence(
    spark, deliveries, awkward_dir
):
    source = faers.SOURCE
    zones = (Zone.scratch(spark, "staging"), Zone.scratch(spark, "modeled"))
    before = write_entities(
        source.entities, source.read_repaired(spark, awkward_dir), zones[1]
    )
    append_delivery(source, deliveries["faers"], *zones, "next")
    writes = current_writes(source, *zones)
    after = append_delivery(source, deliveries["faers"], *zones, "next").tables
    assert current_writes(source, *zones) == writes

    delivery_counts = {
        row[1]: row[2]
        for row in table_to_tuples(expected_table("build_faers", awkward_dir))
    }
    checks = {
        row[:2]: row for row in summarize_append(source, zones[1], "next").collect()
    }
    for entity in source.entities:
        old, new, check = (
            before[entity.name],
            after[entity.name],
            checks[entity.name, "pk"],
        )
        old, new = collect_sorted_rows(old), collect_sorted_rows(new)
        assert set(old) <= set(new)
        assert check.added_rows == len(new) - len(old)
        assert check.distinct_keys == len({row[0] for row in new} - {None})
        if entity.is_dimension:
            assert len({row[1:] for row in new}) == len(new)
        else:
            assert check.added_rows == delivery_counts[entity.name]
        if entity.key_is_generated and not entity.keeps_rows_of:
            assert [row[0] for row in new] == list(range(1, len(new) + 1))
    appended = {name: zones[1].table(name).batch("next") for name in after} | {
        "drug": after["drug"]
    }
    per_case_counts = rows_per_case(appended).toArrow()
    assert_tables_equal(
        per_case_counts, expected_table("resume_faers_build", awkward_dir)
    )


def test_partial_build_includes_only_its_dependencies():
    subset = faers.SOURCE.only("administration")
    assert [feed.name for feed in subset.feeds] == ["drugs"]
    assert [e.name for e in subset.entities] == [
        "drug",
        "active_ingredient",
        "administration",
    ]
    with pytest.raises(ValueError, match="vaccine"):
        faers.SOURCE.only("vaccine")


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "cases_by_state" in capsys.readouterr().out
    output = str(tmp_path / "result")
    assert (
        cli.main(["query", "cases_by_state", "--data", awkward_dir, "--output", output])
        == 0
    )
    actual = spark.read.parquet(output).toArrow()
    assert_tables_equal(actual, expected_table("cases_by_state", awkward_dir))
