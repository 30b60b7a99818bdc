"""Check that revisions and streams match batch results under any ordering, batching or failure."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal, expected_table
from tests.tables import collect_sorted_rows, make_staging_df
from vigilake import cli
from vigilake.models import faers
from vigilake.plans.revisions import (
    ReportStore,
    apply_revisions,
    get_revised_summary,
    split_revision_log,
    initialize_revisions,
)
from vigilake.sources.inputs import read_table, read_tables
from vigilake.sources.tables import Table
from vigilake.streaming import jobs
from vigilake.streaming.backfill import BackfillSource, backfill


@pytest.fixture
def stop_after(monkeypatch):
    """Simulate a job crash by making the next call to a `Table` method raise after it completes."""

    def patch_method(method):
        original = getattr(Table, method)

        def call_then_fail(*args):
            monkeypatch.setattr(Table, method, original)
            original(*args)
            raise InterruptedError("stopped")

        monkeypatch.setattr(Table, method, call_then_fail)

    return patch_method


def test_revisions_handle_reverse_order_failure_and_replay(
    spark, zone, awkward_dir, stop_after
):
    events, log = read_tables(spark, awkward_dir, "vaers_events", "vaers_revisions")
    store = ReportStore(zone)
    summary = get_revised_summary(zone)
    initialize_revisions(zone, events)
    batches = list(split_revision_log(log, 3).items())[::-1]
    assert sum(batch_df.count() for _, batch_df in batches) == log.count()

    stop_after("append")
    with pytest.raises(InterruptedError):
        apply_revisions(zone, batches[0][1], batches[0][0])
    assert_tables_equal(
        summary.read().toArrow(), expected_table("daily_vaccine_cases", awkward_dir)
    )

    for batch_id, batch_df in [*batches[1:], batches[1], ("whole_log_again", log)]:
        apply_revisions(zone, batch_df, batch_id)
    initialize_revisions(zone, events)
    reports = store.reports().toArrow()
    counts = summary.read().toArrow()
    assert_tables_equal(reports, expected_table("merge_event_revisions", awkward_dir))
    assert_tables_equal(counts, expected_table("refresh_cases_by_date", awkward_dir))


def inject_batch_failure(start_query, stop_after, method):
    """Wrap `start_query` so each call crashes between two writes of a batch, then restarts."""

    def fail_and_restart():
        stop_after(method)
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query().awaitTermination()
        return start_query()

    return fail_and_restart


def test_feed_ingest_loads_each_record_exactly_once(zone, tmp_path, stop_after):
    start_query = partial(jobs.start_feed_ingest, faers.OUTCOMES, str(tmp_path), zone)
    # Synthetic outcome records; the one with ID "x" is intentionally malformed.
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text(
            "primaryid,caseid,outc_cod\n1,1,DE\n1,1,DE\nx,1,HO\n"
        )
        inject_batch_failure(start_query, stop_after, "append")().awaitTermination()
    start_query().awaitTermination()
    staging, quarantine = (
        table.read() for table in jobs.get_feed_tables(zone, faers.OUTCOMES)
    )
    assert collect_sorted_rows(staging.drop("source_file")) == [(1, 1, "DE")] * 4
    assert collect_sorted_rows(quarantine, "csv_text") == [("x,1,HO",)] * 2


def test_daily_cases_count_each_report_once(
    spark, zone, tmp_path, awkward_dir, stop_after
):
    events = BackfillSource(
        read_table(spark, awkward_dir, "vaers_events"), str(tmp_path), ("vaers_id",)
    )
    start_query = partial(jobs.start_daily_cases, events.inbox, zone)
    backfill(
        inject_batch_failure(start_query, stop_after, "replace"), events, instalments=3
    )
    summary = jobs.daily_cases(zone).read()
    appended = zone.read("adverse_event_std")
    assert_tables_equal(
        summary.toArrow(), expected_table("daily_vaccine_cases", awkward_dir)
    )
    assert_tables_equal(
        appended.toArrow(), expected_table("standardize_events", awkward_dir)
    )


def test_latest_cases_count_each_version_once(
    spark, zone, tmp_path, awkward_dir, stop_after
):
    reports = read_table(spark, awkward_dir, "faers_demographics")
    history = BackfillSource(reports, str(tmp_path), ("primaryid",))
    start_query = partial(jobs.start_latest_cases, history.inbox, zone)
    backfill(
        inject_batch_failure(start_query, stop_after, "append"), history, instalments=3
    )
    latest = jobs.latest_cases(zone).compact()
    assert_tables_equal(
        latest.toArrow(), expected_table("stream_latest_case", awkward_dir)
    )


def test_alerts_join_late_data_on_either_side_without_duplicates(
    spark, zone, tmp_path, stop_after
):
    input_dirs = {
        table: str(tmp_path / table) for table in ("vaers_events", "vaers_vaccines")
    }

    def process_batch(*inputs):
        for (table, input_dir), rows in zip(input_dirs.items(), inputs):
            make_staging_df(spark, table, *rows).write.mode("append").parquet(input_dir)
        start_query = partial(
            jobs.start_serious_dose_alerts, *input_dirs.values(), zone
        )
        inject_batch_failure(start_query, stop_after, "append")().awaitTermination()
        return collect_sorted_rows(
            jobs.serious_dose_alerts(zone), "vaers_id", "vax_lot", "died"
        )

    reports = [
        {"vaers_id": 1, "died": True},
        {"vaers_id": 2, "hospital": True},
        {"vaers_id": 4},
    ]
    doses = [{"vaers_id": report_id} for report_id in (1, 1, 3, 4, 5)]
    assert process_batch(reports, doses) == [(1, None, True)]
    late_doses = [{"vaers_id": 1}, {"vaers_id": 1, "vax_lot": "B"}, {"vaers_id": 2}]
    assert process_batch([{"vaers_id": 3, "disable": True}], late_doses) == [
        (1, None, True),
        (1, "B", True),
        (2, None, False),
        (3, None, False),
    ]


def test_cli_revise_and_stream_can_share_a_zone(spark, zone, awkward_dir, tmp_path):
    events_path, log_path = (
        f"{awkward_dir}/vaers_{table}.parquet" for table in ("events", "revisions")
    )
    spark.read.parquet(events_path).write.parquet(str(tmp_path / "events"))
    for command in (
        [
            "revise",
            "--start-from",
            events_path,
            "--revisions",
            log_path,
            "--batch",
            "2019-06-30",
        ],
        ["stream", "daily-cases", "--inbox", str(tmp_path)],
    ):
        assert cli.main([*command, "--zone", zone.path]) == 0
    revised = get_revised_summary(zone).read()
    streamed = jobs.daily_cases(zone).read()
    assert_tables_equal(
        revised.toArrow(), expected_table("refresh_cases_by_date", awkward_dir)
    )
    assert_tables_equal(
        streamed.toArrow(), expected_table("daily_vaccine_cases", awkward_dir)
    )
