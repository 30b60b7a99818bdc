"""Batch jobs that run on the tables in `data_dir`.

Each query runs in a scratch zone or warehouse and returns what the job wrote there. Jobs that
load CSV files either unpack the archived deliveries `vaers_csv` and `faers_csv`, or parse
records from the raw text in `csv_files`.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.aggregates import total
from vigilake.functions.csv_fields import split_record
from vigilake.models import faers, vaers
from vigilake.models.entities import Source, write_entities
from vigilake.operators.rows import union_all
from vigilake.plans import build, revisions, sampling, standardize
from vigilake.plans.append import append_delivery, summarize_append
from vigilake.plans.cleanse import cleanse
from vigilake.plans.dimensions import extend_dimension
from vigilake.plans.ingest import reconcile_loads, load_delivery, load_feed
from vigilake.reports import views
from vigilake.reports.drugs import rows_per_case
from vigilake.reports.unified import unify_cases
from vigilake.reports.warehouse import union_reports, build_vaccine_reports
from vigilake.session import materialize, new_run_id, run_concurrently, scratch_path
from vigilake.sources.archive import (
    split_archived_files,
    get_feed_records,
    unpack_delivery,
    unpack_with_header,
)
from vigilake.sources.feeds import Feed, parse_records
from vigilake.sources.inference import infer_feed
from vigilake.sources.inputs import read_staging, read_table, read_tables
from vigilake.sources.splitting import CHUNK_BYTES
from vigilake.sources.zones import Warehouse, Zone


def load_vaers_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vaccine reports from CSV, parsing Y/blank flags, mixed dates and multiline text."""
    return _load_feed(spark, data_dir, vaers.SOURCE, vaers.EVENTS)


def load_vaers_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load symptom rows from ragged CSV, dropping extra trailing fields."""
    return _load_feed(spark, data_dir, vaers.SOURCE, vaers.SYMPTOMS)


def load_faers_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load drug reports from CSV without repairs, applying the declared schema by position."""
    raw_feed = Feed("demographics", faers.DEMOGRAPHICS.schema, faers.DIALECT)
    return _load_feed(spark, data_dir, faers.SOURCE, raw_feed)


def csv_load_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vaccine reports from CSV, inferring column names and types."""
    archive = read_table(spark, data_dir, "vaers_csv")
    folder = unpack_with_header(archive, vaers.EVENTS, scratch_path(spark, "delivery"))
    feed = infer_feed(
        spark, folder, "events", vaers.DIALECT, always_text=vaers.LETTER_CODES
    )
    return load_feed(folder, feed, Zone.scratch(spark, "staging")).rows


def split_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into fields, splitting the largest file into at least four chunks."""
    blocks = read_table(spark, data_dir, "csv_files")
    sizes = blocks.groupBy("feed", "file_name").agg(
        F.sum(F.octet_length("csv_text")).alias("size")
    )
    max_size = sizes.agg(F.max("size")).first()[0] or 0
    records = split_archived_files(blocks, min(max_size // 4, CHUNK_BYTES)).filter(
        "record_no > 0"
    )
    fields_expr = (
        f"transform({split_record('csv_text')}, field -> nullif(field, '')) AS fields"
    )
    return records.selectExpr("* EXCEPT (csv_text)", fields_expr)


def ingest_vaers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three vaccine feeds and reconcile record counts."""
    folder = _unpack_delivery(spark, data_dir, vaers.SOURCE)
    loads = load_delivery(
        folder, vaers.SOURCE.feeds, Zone.scratch(spark, "vaers_staging")
    )
    return reconcile_loads(loads, "distinct_ids", "null_values")


def ingest_faers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and repair the five drug feeds and reconcile record counts."""
    folder = _unpack_delivery(spark, data_dir, faers.SOURCE)
    loads = load_delivery(
        folder, faers.SOURCE.feeds, Zone.scratch(spark, "faers_staging")
    )
    return reconcile_loads(loads, "repaired", "null_values")


def cleanse_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the drug reports with senders, ages and event dates repaired."""
    return _cleanse_feed(spark, data_dir, faers.DEMOGRAPHICS)


def cleanse_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the drug rows with missing active ingredient names filled in."""
    return _cleanse_feed(spark, data_dir, faers.DRUGS)


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vaccine adverse events with flags converted to booleans, snapshotting each stage."""
    zone = Zone.scratch(spark, "vaers_modeled")
    events = vaers.adverse_event(read_table(spark, data_dir, "vaers_events"))
    return standardize.standardize_events(events, zone, f"{zone.path}/snapshots").table


def standardize_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in unknown vaccination codes and look up each vaccine's name and type."""
    zone = Zone.scratch(spark, "vaers_modeled")
    events, doses = read_tables(spark, data_dir, "vaers_events", "vaers_vaccines")
    staged = {"events": events, "vaccines": doses}
    tables = write_entities(vaers.SOURCE.only("vaccination").entities, staged, zone)
    tables["adverse_event"] = vaers.adverse_event(events)
    standardized = standardize.standardize_vaccinations(
        tables, zone, f"{zone.path}/snapshots"
    ).table
    enriched = standardized.join(tables["vaccine"], "vax_id", "left")
    return enriched.selectExpr(*standardized.columns, "vax_name", "vax_type")


def model_vaers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight modeled VAERS tables and return the audit results."""
    return _build_and_audit_model(spark, data_dir, vaers.SOURCE)


def model_faers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten modeled FAERS tables and return the audit results."""
    return _build_and_audit_model(spark, data_dir, faers.SOURCE)


def build_vaers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, model and audit the vaccine delivery; return one row per table written."""
    return build.build_source(
        vaers.SOURCE, *_prepare_build(spark, data_dir, vaers.SOURCE)
    ).summary()


def build_faers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, repair, model and audit the drug delivery; return one row per table written."""
    return build.build_source(
        faers.SOURCE, *_prepare_build(spark, data_dir, faers.SOURCE)
    ).summary()


def resume_faers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the drug build after `administration`, resume it, and count each report's rows."""
    build_args = _prepare_build(spark, data_dir, faers.SOURCE)
    run_id = new_run_id()
    with suppress(build.BuildStopped):
        build.build_source(
            faers.SOURCE, *build_args, run_id, stop_after="administration"
        )
    result = build.build_source(faers.SOURCE, *build_args, run_id)
    return rows_per_case(result.model.tables)


def build_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both sources from raw CSV, mapping columns by header; return one row per table."""
    records = split_archived_files(read_table(spark, data_dir, "csv_files"))
    records = materialize(
        records.withColumnRenamed("file_name", "source_file"), "records"
    )

    def build_and_summarize(source: Source) -> DataFrame:
        delivery = {
            feed.name: records.filter(F.col("feed") == feed.name)
            for feed in source.feeds
        }
        result = build.build_source(
            source.by_header(), delivery, *_scratch_zones(spark, source)
        )
        summary = result.summary().join(
            result.filled_columns(), ["zone_name", "table_name"], "left"
        )
        return summary.selectExpr(f"'{source.name}' AS source", "*")

    sources = (vaers.SOURCE, faers.SOURCE)
    return union_all(
        run_concurrently(
            spark, {s.name: partial(build_and_summarize, s) for s in sources}
        ).values()
    )


def append_faers_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the drug delivery to the model built from staging and audit the combined result."""
    folder, staging, modeled = _prepare_build(spark, data_dir, faers.SOURCE)
    write_entities(
        faers.SOURCE.entities, faers.SOURCE.read_repaired(spark, data_dir), modeled
    )
    append_delivery(faers.SOURCE, folder, staging, modeled, "faers_csv")
    return summarize_append(faers.SOURCE, modeled, "faers_csv")


def report_vaers_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modeled VAERS tables and build all ten vaccine reports from those tables only."""
    modeled = Zone.scratch(spark, "vaers_modeled")
    write_entities(
        vaers.SOURCE.entities, vaers.SOURCE.read_repaired(spark, data_dir), modeled
    )
    return union_reports(build_vaccine_reports(modeled))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from both deliveries and return the `cases_by_month` view."""
    sources = (vaers.SOURCE, faers.SOURCE)
    folders = run_concurrently(
        spark, {s.name: partial(_unpack_delivery, spark, data_dir, s) for s in sources}
    )
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(warehouse, folders["vaers"], folders["faers"])
    return spark.table(warehouse.zone("reporting").sql_name("cases_by_month"))


def publish_vaers_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three vaccine dashboard views and return the union of their rows."""
    warehouse = Warehouse.scratch(spark)
    modeled = _write_view_tables(warehouse, data_dir, vaers.SOURCE)
    published = views.publish_vaccine_views(modeled, warehouse.zone("reporting"))
    labeled_views = (
        view.selectExpr(
            f"'{name}' AS view_name", f"string({view.columns[0]}) AS label", "*"
        )
        for name, view in published.items()
    )
    combined = union_all(labeled_views, pad=True)
    return combined.select("view_name", "label", "cases", "deaths", "recovered")


def publish_cross_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four drug vs. vaccine comparison views and return control totals for each."""
    warehouse = Warehouse.scratch(spark)
    sources = (faers.SOURCE, vaers.SOURCE)
    modeled = run_concurrently(
        spark,
        {s.name: partial(_write_view_tables, warehouse, data_dir, s) for s in sources},
    )
    reporting = warehouse.zone("reporting")
    published = views.publish_comparison_views(
        modeled["faers"], modeled["vaers"], reporting
    )
    measures = ("drug_cases", "vaccine_cases", "drug_death", "vaccine_death")
    control_totals = (
        view.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            *(
                total(measure).alias(measure)
                for measure in measures
                if measure in view.columns
            ),
        )
        for name, view in published.items()
    )
    return union_all(control_totals, pad=True)


def unified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write drug and vaccine reports to one table with conformed date, sex, age and outcomes."""
    tables = read_tables(
        spark, data_dir, "faers_demographics", "faers_outcomes", "vaers_events"
    )
    return Zone.scratch(spark, "reporting").replace(
        "unified_cases", unify_cases(*tables)
    )


def merge_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vaccine reports after merging all updates, inserts and withdrawals."""
    events, revision_log = read_tables(
        spark, data_dir, "vaers_events", "vaers_revisions"
    )
    store = revisions.ReportStore(Zone.scratch(spark, "revisions"))
    store.start_from(events)
    store.merge(revision_log, "all_revisions")
    return store.reports()


def refresh_cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily vaccine summary from batches of the revision log."""
    events, revision_log = read_tables(
        spark, data_dir, "vaers_events", "vaers_revisions"
    )
    zone = Zone.scratch(spark, "revisions")
    revisions.initialize_revisions(zone, events)
    for batch_id, batch_df in revisions.split_revision_log(
        revision_log, batches=2
    ).items():
        revisions.apply_revisions(zone, batch_df, batch_id)
    return revisions.get_revised_summary(zone).read()


def extend_drug_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the drug dimension from a new delivery, returning current and previous keys."""
    drugs, archive = read_tables(spark, data_dir, "faers_drugs", "faers_csv")
    zone = Zone.scratch(spark, "faers_modeled")
    previous_dim = zone.replace("drug", faers.drug(drugs)).toDF(
        "previous_id", "previous_name"
    )
    incoming = parse_records(get_feed_records(archive, faers.DRUGS), faers.DRUGS)
    drug_names = incoming.selectExpr("drugname AS drug_name")
    return (
        extend_dimension(zone, "drug", drug_names, "drug_id")
        .join(previous_dim, F.expr("drug_name <=> previous_name"), "left")
        .selectExpr(
            "drug_name", "previous_id IS NULL AS is_new", "drug_id", "previous_id"
        )
    )


def sample_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the drug cases and summarize it per report."""
    staged = read_staging(spark, data_dir, "faers_")
    sample_tables = sampling.write_sample(staged, Zone.scratch(spark, "faers_sample"))
    return sampling.describe_sample(staged["demographics"], sample_tables)


def _unpack_delivery(
    spark: SparkSession, data_dir: str, source: Source, *feeds: Feed
) -> str:
    archive = read_table(spark, data_dir, f"{source.name}_csv")
    return unpack_delivery(
        archive, feeds or source.feeds, scratch_path(spark, "delivery")
    )


def _load_feed(
    spark: SparkSession, data_dir: str, source: Source, feed: Feed
) -> DataFrame:
    folder = _unpack_delivery(spark, data_dir, source, feed)
    return load_delivery(folder, [feed], Zone.scratch(spark, "staging"))[feed.name].rows


def _cleanse_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    df = read_table(spark, data_dir, f"faers_{feed.name}")
    return cleanse(df, feed.repairs, Zone.scratch(spark, "faers_staging"), feed.name)


def _build_and_audit_model(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    zone = Zone.scratch(spark, f"{source.name}_modeled")
    return build.model_source(source, source.read_repaired(spark, data_dir), zone).audit


def _prepare_build(
    spark: SparkSession, data_dir: str, source: Source
) -> tuple[str, Zone, Zone]:
    """Unpack a source's delivery and return its path with scratch staging and modeled zones."""
    return _unpack_delivery(spark, data_dir, source), *_scratch_zones(spark, source)


def _scratch_zones(spark: SparkSession, source: Source) -> list[Zone]:
    return [
        Zone.scratch(spark, f"{source.name}_{zone}") for zone in ("staging", "modeled")
    ]


def _write_view_tables(warehouse: Warehouse, data_dir: str, source: Source) -> Zone:
    zone = warehouse.zone(f"{source.name}_modeled")
    view_source = source.only(*views.VIEW_SOURCE_TABLES[source.name])
    write_entities(
        view_source.entities, view_source.read_repaired(warehouse.spark, data_dir), zone
    )
    return zone
