"""Query, build and update a warehouse of vaccine and drug adverse-event reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from vigilake.models import faers, vaers
from vigilake.plans.append import append_delivery, summarize_append
from vigilake.plans.build import build_warehouse
from vigilake.plans.ingest import BadRecordError
from vigilake.plans.revisions import apply_revisions, initialize_revisions
from vigilake.registry import PACKAGES, get_all_queries, get_package_queries
from vigilake.reports.scope import DEFAULT_SCOPE, Scope
from vigilake.reports.warehouse import build_vaccine_reports
from vigilake.schemas import VAERS_EVENTS, VAERS_REVISIONS
from vigilake.session import build_session, new_run_id
from vigilake.sources.zones import Warehouse, Zone
from vigilake.streaming import jobs

_MAX_DISPLAY_ROWS = 200

_SOURCES = {source.name: source for source in (vaers.SOURCE, faers.SOURCE)}

# Maps each streaming job to its start function and the inbox subfolders it reads.
_STREAMS = {
    "drugs": (partial(jobs.start_feed_ingest, faers.DRUGS), ["drugs"]),
    "daily-cases": (jobs.start_daily_cases, ["events"]),
    "latest-cases": (jobs.start_latest_cases, ["demographics"]),
    "alerts": (jobs.start_serious_dose_alerts, ["events", "vaccines"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vigilake").setLevel(logging.INFO)
    try:
        return options.command(options)
    except BadRecordError as error:
        logging.getLogger(__name__).error("%s; see the table refused_records", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vigilake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_cmd_list
    )

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    query.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    query.set_defaults(command=_cmd_query)

    build = subparsers.add_parser(
        "build", help="build the warehouse from two CSV deliveries"
    )
    build.add_argument(
        "--vaers", required=True, help="folder with a subfolder per vaccine feed"
    )
    build.add_argument(
        "--faers", required=True, help="folder with a subfolder per drug feed"
    )
    build.add_argument(
        "--resume", metavar="RUN_ID", help="finish a run that was stopped"
    )
    build.add_argument(
        "--year", type=int, default=DEFAULT_SCOPE.year, help="covered by the views"
    )
    build.add_argument(
        "--country", default=DEFAULT_SCOPE.country, help="of drug reports shown"
    )
    build.set_defaults(command=_cmd_build)

    append = subparsers.add_parser(
        "append", help="add a CSV delivery to a built warehouse"
    )
    append.add_argument("source", choices=_SOURCES)
    append.add_argument(
        "--delivery", required=True, help="folder with a subfolder per feed"
    )
    append.add_argument(
        "--batch", required=True, help="name of the delivery; keep it for a retry"
    )
    append.set_defaults(command=_cmd_append)

    report = subparsers.add_parser(
        "report", help="show the vaccine reports of a built warehouse"
    )
    report.add_argument(
        "--year", type=int, default=DEFAULT_SCOPE.year, help="of yearly reports"
    )
    report.set_defaults(command=_cmd_report)

    for subparser in (build, append, report):
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the zones"
        )
        subparser.add_argument(
            "--prefix", default="", help="put before the catalog database names"
        )
    for subparser in (build, append):
        subparser.add_argument(
            "--by-header", action="store_true", help="bind columns by their names"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="refuse any bad record"
        )

    revise = subparsers.add_parser(
        "revise", help="apply revisions to stored vaccine reports"
    )
    revise.add_argument(
        "--zone", required=True, help="folder of the reports and their summary"
    )
    revise.add_argument(
        "--start-from", metavar="EVENTS", help="first store these Parquet reports"
    )
    revise.add_argument("--revisions", required=True, help="Parquet table of revisions")
    revise.add_argument(
        "--batch", required=True, help="name of the batch; keep it for a retry"
    )
    revise.set_defaults(command=_cmd_revise)

    stream = subparsers.add_parser("stream", help="keep tables current as files arrive")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per feed"
    )
    stream.add_argument(
        "--zone", required=True, help="folder of the tables and their progress"
    )
    stream.add_argument(
        "--database", help="catalog database in which SQL finds appended tables"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    stream.set_defaults(command=_stream)
    return parser


def _cmd_list(_: argparse.Namespace) -> int:
    for package in PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name:<33}{query.__doc__}")
    return 0


def _cmd_query(options: argparse.Namespace) -> int:
    result = get_all_queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return 0


def _cmd_build(options: argparse.Namespace) -> int:
    run_id = options.resume or new_run_id()
    print(f"If this build stops, finish it with --resume {run_id}")
    warehouse = Warehouse(build_session(), options.warehouse, options.prefix)
    scope = Scope(options.year, options.country)
    builds = build_warehouse(
        warehouse,
        options.vaers,
        options.faers,
        run_id,
        scope,
        options.by_header,
        options.strict,
    )
    for source, build in builds.items():
        print(source)
        build.summary().orderBy("zone_name", "table_name").show(truncate=False)
    return 0


def _cmd_append(options: argparse.Namespace) -> int:
    source = (
        _SOURCES[options.source].by_header()
        if options.by_header
        else _SOURCES[options.source]
    )
    warehouse = Warehouse(build_session(), options.warehouse, options.prefix)
    staging, modeled = (
        warehouse.zone(f"{source.name}_{zone}") for zone in ("staging", "modeled")
    )
    append_delivery(
        source, options.delivery, staging, modeled, options.batch, options.strict
    )
    summary = summarize_append(source, modeled, options.batch)
    summary.orderBy("table_name", "check_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _cmd_report(options: argparse.Namespace) -> int:
    modeled = Warehouse(build_session(), options.warehouse, options.prefix).zone(
        "vaers_modeled"
    )
    for name, df in build_vaccine_reports(modeled, options.year).items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _cmd_revise(options: argparse.Namespace) -> int:
    spark = build_session()
    zone = Zone(spark, options.zone)
    if options.start_from:
        initialize_revisions(
            zone, spark.read.schema(VAERS_EVENTS).parquet(options.start_from)
        )
    revisions = spark.read.schema(VAERS_REVISIONS).parquet(options.revisions)
    apply_revisions(zone, revisions, options.batch)
    return 0


def _stream(options: argparse.Namespace) -> int:
    start_job, feeds = _STREAMS[options.job]
    input_dirs = (f"{options.inbox}/{feed}" for feed in feeds)
    zone = Zone(build_session(), options.zone, options.database)
    start_job(*input_dirs, zone, options.interval).awaitTermination()
    return 0
