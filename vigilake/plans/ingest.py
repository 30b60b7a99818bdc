"""Load CSV feeds into typed staging tables.

Each feed produces up to four tables in the staging zone:

    <feed>             typed and repaired rows
    <feed>_rejected    records that failed to load, with the reason and raw text
    <feed>_repaired    original values of the rows changed by a repair
    <feed>_headers     each file's missing and unknown columns, if columns are mapped by header
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from vigilake.functions.aggregates import total
from vigilake.operators.repairs import apply_repairs, validate_repairs, build_repair_log
from vigilake.operators.rows import union_all
from vigilake.session import materialize, new_run_id, run_concurrently
from vigilake.sources.feeds import (
    Feed,
    get_accepted_rows,
    validate_records,
    read_headers,
    get_rejected_records,
)
from vigilake.sources.splitting import CHUNK_BYTES, read_records
from vigilake.sources.zones import Zone

logger = logging.getLogger(__name__)

# A folder with one subfolder of CSV files per feed, or a mapping of feed name to records.
Delivery = str | Mapping[str, DataFrame]


class BadRecordError(ValueError):
    """Raised when a strict load finds bad records. `records` holds them with `feed` and reason."""

    def __init__(self, records: DataFrame) -> None:
        self.records = records
        self.counts: dict[str, int] = dict(records.groupBy("feed").count().collect())
        example = records.drop("csv_text").first().asDict()
        super().__init__(
            f"refused for bad records, by feed {self.counts}, such as {example}"
        )


@dataclass(frozen=True)
class LoadResult:
    """The staging tables written for one feed. `repaired` is None if it has no repair rules."""

    rows: DataFrame
    rejected: DataFrame
    repaired: DataFrame | None


@dataclass(frozen=True)
class _ValidatedFeed:
    """A feed that has been parsed and validated, but not yet written to staging."""

    rows: DataFrame
    headers: DataFrame | None


def load_feed(
    folder: str,
    feed: Feed,
    zone: Zone,
    run_id: str | None = None,
    strict: bool = False,
    piece_bytes: int = CHUNK_BYTES,
) -> LoadResult:
    """Load the CSV files under `folder` as a single-feed delivery, in chunks of `piece_bytes`."""
    records = {feed.name: read_records(zone.spark, folder, piece_bytes)}
    return load_delivery(records, [feed], zone, run_id, strict)[feed.name]


def load_delivery(
    delivery: Delivery,
    feeds: Sequence[Feed],
    zone: Zone,
    run_id: str | None = None,
    strict: bool = False,
) -> dict[str, LoadResult]:
    """Overwrite all feeds' staging tables concurrently, skipping feeds already loaded by `run_id`.

    If `strict`, any bad record rejects the whole delivery: all bad records are written to the
    `refused_records` table, no other table changes, and `BadRecordError` is raised.
    """
    run_id = run_id or new_run_id()
    loads = {feed.name: _get_completed_load(feed, zone, run_id) for feed in feeds}
    pending_feeds = [feed for feed in feeds if loads[feed.name] is None]
    jobs = {
        feed.name: partial(_validate_feed, delivery, feed, zone)
        for feed in pending_feeds
    }
    validated = run_concurrently(zone.spark, jobs)
    if strict and pending_feeds:
        rejected_df = union_all(
            get_rejected_records(validated[f.name].rows, f).selectExpr(
                f"'{f.name}' AS feed", "*"
            )
            for f in pending_feeds
        )
        if not rejected_df.isEmpty():
            raise BadRecordError(zone.replace("refused_records", rejected_df, run_id))

    def finalize_load(feed: Feed) -> LoadResult:
        load = loads[feed.name] or _write_load(validated[feed.name], feed, zone, run_id)
        if feed.repairs:
            validate_repairs(load.rows, feed.repairs)
        return load

    return run_concurrently(
        zone.spark, {feed.name: partial(finalize_load, feed) for feed in feeds}
    )


def reconcile_loads(loads: Mapping[str, LoadResult], *extra_metrics: str) -> DataFrame:
    """Return `records`, `loaded` and `rejected` counts per `feed`, from the stored tables.

    `extra_metrics` may include `repaired` (rows changed), `null_values` (null count) and
    `distinct_ids` (distinct count of the first column, which is the report id in every feed).
    """
    counts = []
    for feed, load in loads.items():
        feed_sql = f"'{feed}' AS feed"
        null_count_sql = " + ".join(
            f"int({column} IS NULL)" for column in load.rows.columns
        )
        metric_exprs = {
            "null_values": f"sum({null_count_sql})",
            "distinct_ids": f"count(DISTINCT {load.rows.columns[0]})",
        }
        extra_exprs = (
            f"{sql} AS {metric}"
            for metric, sql in metric_exprs.items()
            if metric in extra_metrics
        )
        counts.append(
            load.rows.selectExpr(
                feed_sql, "count(*) AS loaded", "0L AS repaired", *extra_exprs
            )
        )
        counts.append(load.rejected.selectExpr(feed_sql, "count(*) AS rejected"))
        if "repaired" in extra_metrics and load.repaired is not None:
            counts.append(load.repaired.selectExpr(feed_sql, "count(*) AS repaired"))
    metrics = ("loaded", "rejected", *extra_metrics)
    return (
        union_all(counts, pad=True)
        .groupBy("feed")
        .agg(*(total(metric).alias(metric) for metric in metrics))
        .selectExpr("feed", "loaded + rejected AS records", *metrics)
    )


def _validate_feed(delivery: Delivery, feed: Feed, zone: Zone) -> _ValidatedFeed:
    if isinstance(delivery, str):
        records = read_records(zone.spark, f"{delivery}/{feed.name}")
    else:
        records = delivery[feed.name]
    headers = None
    if feed.binds_by_header:
        headers = materialize(read_headers(records, feed), "headers")
        records = records.join(headers, "source_file")
    # Parsing is expensive, so materialize the result once and reuse it for all the feed's tables.
    return _ValidatedFeed(
        materialize(validate_records(records, feed), feed.name), headers
    )


def _write_load(
    validated: _ValidatedFeed, feed: Feed, zone: Zone, run_id: str
) -> LoadResult:
    accepted_df = get_accepted_rows(validated.rows, feed)
    table_builders = {
        "": lambda: apply_repairs(accepted_df, feed.repairs),
        "_rejected": lambda: get_rejected_records(validated.rows, feed),
        "_repaired": lambda: build_repair_log(accepted_df, feed.repairs),
        "_headers": lambda: validated.headers.drop("layout"),
    }

    def write_table(suffix: str) -> DataFrame:
        return zone.replace(feed.name + suffix, table_builders[suffix](), run_id)

    tables = run_concurrently(
        zone.spark, {s: partial(write_table, s) for s in _table_suffixes(feed)}
    )
    logger.info("run %s loaded %s into %s", run_id, feed.name, zone.path)
    return LoadResult(tables[""], tables["_rejected"], tables.get("_repaired"))


def _get_completed_load(feed: Feed, zone: Zone, run_id: str) -> LoadResult | None:
    tables = {
        suffix: zone.written_by(feed.name + suffix, run_id)
        for suffix in _table_suffixes(feed)
    }
    if any(table is None for table in tables.values()):
        return None
    return LoadResult(tables[""], tables["_rejected"], tables.get("_repaired"))


def _table_suffixes(feed: Feed) -> list[str]:
    """Return the name suffixes of the feed's staging tables."""
    optional = {"_repaired": feed.repairs, "_headers": feed.binds_by_header}
    return [
        "",
        "_rejected",
        *(suffix for suffix, enabled in optional.items() if enabled),
    ]
