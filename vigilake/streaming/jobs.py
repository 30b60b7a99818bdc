"""Structured Streaming jobs that update a zone's tables as files arrive in an inbox folder.

Each `start_` function returns the running query. With an `interval` such as "5 minutes" it runs
until stopped; without one it processes the available files and exits, which suits a scheduler.
Checkpoints are stored in the zone alongside the tables, and writes are tagged with the batch ID,
so a stream that is stopped at any point resumes without losing or duplicating rows.

There are no watermarks: reports arrive years after the event, and none may be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from vigilake import schemas
from vigilake.models import faers, vaers
from vigilake.operators.repairs import apply_repairs
from vigilake.operators.rows import latest_per_key
from vigilake.plans.summaries import DailySummary
from vigilake.schemas import BIGINT, BOOLEAN, DATE, STRING, schema_of
from vigilake.session import cached
from vigilake.sources.feeds import (
    QUARANTINE_SCHEMA,
    Feed,
    get_accepted_rows,
    read_feed,
    get_rejected_records,
)
from vigilake.sources.folders import Folder
from vigilake.sources.tables import Table, UpsertTable
from vigilake.sources.zones import Zone

LATEST_CASE_SCHEMA = schema_of(
    caseid=BIGINT,
    primaryid=BIGINT,
    caseversion=BIGINT,
    fda_dt_num=DATE,
    event_dt_num=DATE,
    age=BIGINT,
    age_cod=STRING,
    sex=STRING,
    occr_country=STRING,
    versions=BIGINT,
)

ALERT_SCHEMA = schema_of(
    vaers_id=BIGINT, vax_name=STRING, vax_lot=STRING, onset_date=DATE, died=BOOLEAN
)

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
_MAX_BYTES_PER_TRIGGER = 256 << 30


def get_feed_tables(zone: Zone, feed: Feed) -> tuple[Table, Table]:
    """Return the staging and quarantine tables that `start_feed_ingest` appends to."""
    staging = zone.table(feed.name, _schema_with_source_file(feed))
    return staging, zone.table(f"{feed.name}_rejected", QUARANTINE_SCHEMA)


def start_feed_ingest(
    feed: Feed, inbox: str, zone: Zone, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming CSV files, repair and stage valid rows, and quarantine rejected records."""

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            accepted_df = get_accepted_rows(batch_df, feed, "source_file")
            zone.append(
                feed.name,
                apply_repairs(accepted_df, feed.repairs),
                batch_label,
                _schema_with_source_file(feed),
            )
            zone.append(
                f"{feed.name}_rejected",
                get_rejected_records(batch_df, feed),
                batch_label,
                QUARANTINE_SCHEMA,
            )

    stream_df = read_feed(_stream_reader(zone, inbox), inbox, feed)
    return _start_foreach_batch(
        stream_df, ingest_batch, zone, f"ingest_{feed.name}", interval
    )


def daily_cases(zone: Zone) -> DailySummary:
    """Return the daily summary maintained by `start_daily_cases`."""
    return DailySummary(zone, "cases_by_date")


def start_daily_cases(
    inbox: str, zone: Zone, interval: str | None = None
) -> StreamingQuery:
    """Append incoming vaccine reports to `adverse_event_std`, and update `daily_cases`."""

    def append_and_summarize(batch_df: DataFrame, batch_label: str) -> None:
        appended_df = zone.append(
            "adverse_event_std", batch_df, batch_label, vaers.STANDARDIZED_EVENT_SCHEMA
        )
        daily_cases(zone).update(batch_label, appended_df)

    stream_df = _stream_reader(zone, inbox).schema(schemas.VAERS_EVENTS).parquet(inbox)
    return _start_foreach_batch(
        vaers.adverse_event_std(stream_df),
        append_and_summarize,
        zone,
        "daily_cases",
        interval,
    )


def latest_cases(zone: Zone) -> UpsertTable:
    """Return the table of each drug case's latest report and its number of `versions`."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return latest_per_key(df, "caseid", faers.VERSION_ORDER, "versions")

    return UpsertTable(
        zone.table("latest_case", LATEST_CASE_SCHEMA), "caseid", get_latest_versions
    )


def start_latest_cases(
    inbox: str, zone: Zone, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming drug reports into `latest_cases`. Older versions never replace newer ones."""
    stream_df = (
        _stream_reader(zone, inbox).schema(schemas.FAERS_DEMOGRAPHICS).parquet(inbox)
    )
    versions_df = stream_df.selectExpr(*LATEST_CASE_SCHEMA.names[:-1], "1L AS versions")
    return _start_foreach_batch(
        versions_df, latest_cases(zone).upsert, zone, "latest_cases", interval
    )


def serious_dose_alerts(zone: Zone) -> DataFrame:
    """Return the alerts that `start_serious_dose_alerts` has raised so far."""
    return zone.table("serious_dose_alerts", ALERT_SCHEMA).read()


def start_serious_dose_alerts(
    events_inbox: str, doses_inbox: str, zone: Zone, interval: str | None = None
) -> StreamingQuery:
    """Raise one alert per serious report, vaccine and lot, regardless of arrival order.

    The stream is stateless. Reports and doses are appended to tables, and each side's micro-batch
    is joined with the other's table, so Spark can split skewed keys (reports with very many doses).
    """
    serious_reports_df = (
        _stream_reader(zone, events_inbox)
        .schema(schemas.VAERS_EVENTS)
        .parquet(events_inbox)
        .filter("died OR l_threat OR hospital OR disable")
        .selectExpr("vaers_id", "onset_date", "coalesce(died, false) AS died")
    )
    dose_lots_df = (
        _stream_reader(zone, doses_inbox)
        .schema(schemas.VAERS_VACCINES)
        .parquet(doses_inbox)
        .select("vaers_id", "vax_name", "vax_lot")
    )
    join_condition = F.expr(
        " AND ".join(f"found.{name} <=> raised.{name}" for name in dose_lots_df.columns)
    )

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        reports_df = batch_df.filter("died IS NOT NULL").select(
            serious_reports_df.columns
        )
        doses_df = (
            batch_df.filter("died IS NULL").select(dose_lots_df.columns).distinct()
        )
        new_reports_df = zone.append("serious_reports", reports_df, batch_label)
        new_doses_df = zone.append("dose_lots", doses_df, batch_label)
        dose_matches_df = new_doses_df.join(zone.read("serious_reports"), "vaers_id")
        report_matches_df = zone.read("dose_lots").join(new_reports_df, "vaers_id")
        candidates_df = (
            dose_matches_df.union(report_matches_df)
            .dropDuplicates(dose_lots_df.columns)
            .alias("found")
        )
        new_alerts_df = candidates_df.join(
            serious_dose_alerts(zone).alias("raised"), join_condition, "left_anti"
        )
        zone.append("serious_dose_alerts", new_alerts_df, batch_label, ALERT_SCHEMA)

    combined_df = serious_reports_df.unionByName(dose_lots_df, allowMissingColumns=True)
    return _start_foreach_batch(
        combined_df, write_alerts, zone, "dose_alerts", interval
    )


def _schema_with_source_file(feed: Feed) -> StructType:
    return StructType([*feed.schema, *schema_of(source_file=STRING)])


def _stream_reader(zone: Zone, inbox: str) -> DataStreamReader:
    Folder(zone.spark, inbox).create()
    return zone.spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_TRIGGER)


def _start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    zone: Zone,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{name}_{batch_id}")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{zone.path}/progress/{name}"
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
