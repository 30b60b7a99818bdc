"""Queries that backfill the streaming jobs from the tables in `data_dir`.

Each query replays its full input through the stream in batches, restarting between them,
and returns the output the stream wrote to a scratch zone.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.models.faers import DRUGS
from vigilake.models.faers_repairs import UNKNOWN_INGREDIENT
from vigilake.session import scratch_path
from vigilake.sources.archive import restore_files, with_original_file_names
from vigilake.sources.inputs import read_table
from vigilake.sources.zones import Zone
from vigilake.streaming import jobs
from vigilake.streaming.backfill import BackfillSource, backfill


def stream_ingest_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest drug CSV files as they arrive, and return record counts per file."""
    zone = Zone.scratch(spark, "faers_staging")
    csv_source = BackfillSource(
        read_table(spark, data_dir, "faers_csv"),
        scratch_path(spark, "inbox"),
        split_by=("record_id",),
        deliver=lambda archive_df, inbox: restore_files(archive_df, DRUGS, inbox),
    )
    backfill(partial(jobs.start_feed_ingest, DRUGS, csv_source.inbox, zone), csv_source)
    staging_df, quarantine_df = (
        table.read() for table in jobs.get_feed_tables(zone, DRUGS)
    )
    return (
        with_original_file_names(
            staging_df.unionByName(quarantine_df, allowMissingColumns=True),
            csv_source.rows,
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("reason")).alias("loaded"),
            F.count("reason").alias("rejected"),
            F.count_if(F.col("prod_ai") == UNKNOWN_INGREDIENT).alias(
                "unknown_ingredients"
            ),
            F.count_distinct("primaryid").alias("reports"),
        )
    )


def stream_cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise vaccine reports as they arrive, and incrementally update their daily counts."""
    zone = Zone.scratch(spark, "vaers_modeled")
    events_source = _backfill_source(spark, data_dir, "vaers_events", "vaers_id")
    backfill(partial(jobs.start_daily_cases, events_source.inbox, zone), events_source)
    return jobs.daily_cases(zone).read()


def stream_latest_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert drug reports as they arrive, and return the latest version of each case."""
    zone = Zone.scratch(spark, "faers_modeled")
    reports_source = _backfill_source(
        spark, data_dir, "faers_demographics", "primaryid"
    )
    backfill(
        partial(jobs.start_latest_cases, reports_source.inbox, zone), reports_source
    )
    return jobs.latest_cases(zone).read()


def stream_serious_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report and dose streams, returning one alert per serious report, vaccine and lot."""
    zone = Zone.scratch(spark, "alerts")
    events_source = _backfill_source(spark, data_dir, "vaers_events", "vaers_id")
    doses_source = _backfill_source(
        spark, data_dir, "vaers_vaccines", "vaers_id", "vax_dose_series", "vax_lot"
    )
    start_query = partial(
        jobs.start_serious_dose_alerts, events_source.inbox, doses_source.inbox, zone
    )
    backfill(start_query, events_source, doses_source)
    return jobs.serious_dose_alerts(zone)


def _backfill_source(
    spark: SparkSession, data_dir: str, table: str, *split_by: str
) -> BackfillSource:
    return BackfillSource(
        read_table(spark, data_dir, table), scratch_path(spark, "inbox"), split_by
    )
