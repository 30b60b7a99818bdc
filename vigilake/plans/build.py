"""Build the warehouse from CSV deliveries: staging tables, modeled tables and views.

Every table is tagged with the id of the run that wrote it. Reusing the id of an interrupted run
resumes that run; any other id overwrites every table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models import faers, vaers
from vigilake.models.entities import Source, audit_entities, write_entities
from vigilake.operators.rows import union_all
from vigilake.plans.ingest import Delivery, LoadResult, reconcile_loads, load_delivery
from vigilake.reports import views
from vigilake.reports.scope import DEFAULT_SCOPE, Scope
from vigilake.session import new_run_id, run_concurrently
from vigilake.sources.zones import Warehouse, Zone

logger = logging.getLogger(__name__)


class BuildStopped(RuntimeError):
    """Raised when a build stops early after writing its `stop_after` table."""


@dataclass(frozen=True)
class Model:
    """The stored modeled tables of one source, and their audit results."""

    tables: dict[str, DataFrame]
    audit: DataFrame


@dataclass(frozen=True)
class BuildResult:
    """The staging and modeled tables written by the build of one source."""

    loads: dict[str, LoadResult]
    model: Model

    def summary(self) -> DataFrame:
        """Return each table's row count and its number of rejected records or audit violations."""
        staging_df = reconcile_loads(self.loads).selectExpr(
            "'staging' AS zone_name",
            "feed AS table_name",
            "loaded AS row_count",
            "rejected AS violations",
        )
        modeled_df = (
            self.model.audit.groupBy("table_name")
            .agg(
                F.max("row_count").alias("row_count"),
                F.sum("violations").alias("violations"),
            )
            .withColumn("zone_name", F.lit("modeled"))
        )
        return staging_df.unionByName(modeled_df)

    def filled_columns(self) -> DataFrame:
        """Return each staging table's per-column non-null counts as the array `filled`."""
        return union_all(
            load.rows.selectExpr(
                "'staging' AS zone_name",
                f"'{feed}' AS table_name",
                f"array({', '.join(f'count({column})' for column in load.rows.columns)}) AS filled",
            )
            for feed, load in self.loads.items()
        )


def model_source(
    source: Source,
    staged_dfs: Mapping[str, DataFrame],
    zone: Zone,
    run_id: str | None = None,
) -> Model:
    """Write a source's entities from its repaired staging tables, then audit the written tables."""
    tables = write_entities(source.entities, staged_dfs, zone, run_id)
    return Model(tables, zone.record_audit(audit_entities(source.entities, tables)))


def build_source(
    source: Source,
    delivery: Delivery,
    staging: Zone,
    modeled: Zone,
    run_id: str | None = None,
    strict: bool = False,
    stop_after: str | None = None,
) -> BuildResult:
    """Load, repair, model and audit a delivery.

    A `strict` build raises `BadRecordError` on any bad record and leaves existing tables unchanged.
    If `stop_after` names an entity, the build raises `BuildStopped` after writing it and can be
    resumed later.
    """
    run_id = run_id or new_run_id()
    logger.info("building %s as run %s", source.name, run_id)
    loads = load_delivery(delivery, source.feeds, staging, run_id, strict)
    staged_dfs = {feed: load.rows for feed, load in loads.items()}
    if stop_after:
        stop_index = [entity.name for entity in source.entities].index(stop_after)
        write_entities(source.entities[: stop_index + 1], staged_dfs, modeled, run_id)
        raise BuildStopped(f"run {run_id} stopped after {stop_after}")
    return BuildResult(loads, model_source(source, staged_dfs, modeled, run_id))


def build_warehouse(
    warehouse: Warehouse,
    vaers_folder: str,
    faers_folder: str,
    run_id: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    by_header: bool = False,
    strict: bool = False,
) -> dict[str, BuildResult]:
    """Build both sources concurrently, and publish the seven views to the `reporting` zone.

    With `by_header`, columns are mapped using each file's header. If `strict`, each source's
    delivery is accepted or rejected independently.
    """
    run_id = run_id or new_run_id()
    modeled_zones, jobs = {}, {}
    for source, folder in ((vaers.SOURCE, vaers_folder), (faers.SOURCE, faers_folder)):
        staging = warehouse.zone(f"{source.name}_staging")
        modeled_zones[source.name] = zone = warehouse.zone(f"{source.name}_modeled")
        configured_source = source.by_header() if by_header else source
        jobs[source.name] = partial(
            build_source, configured_source, folder, staging, zone, run_id, strict
        )
    builds = run_concurrently(warehouse.spark, jobs)

    reporting = warehouse.zone("reporting")
    views.publish_vaccine_views(modeled_zones["vaers"], reporting, scope)
    views.publish_comparison_views(
        modeled_zones["faers"], modeled_zones["vaers"], reporting, scope
    )
    return builds
