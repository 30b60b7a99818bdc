"""Entity models: which tables to derive from staging, how to write them, and how to audit them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake.operators import audits
from vigilake.operators.repairs import apply_repairs
from vigilake.operators.rows import union_all
from vigilake.session import new_run_id
from vigilake.sources.feeds import Feed
from vigilake.sources.inputs import read_table
from vigilake.sources.zones import Zone

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Entity:
    """The definition of a modeled table.

    Attributes:
        name: The table's name in the modeled zone.
        build: Builds the table from the `inputs`, passed in order.
        inputs: Names of staging feeds or upstream entities.
        key: The primary key column.
        key_is_generated: True for a surrogate key, False for a natural key from the reports.
        parents: The entities referenced by foreign keys, each named after the parent's key.
        schema: An explicit write schema; defaults to the schema of the built DataFrame.
        keeps_rows_of: An entity whose row count this table should match.
        distinct_rows: Whether rows should be unique, ignoring any surrogate key.
        is_dimension: Whether this is a dimension table, which new deliveries only append to.
        dated_by: A date column used to partition the stored table by year.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: str
    key_is_generated: bool = True
    parents: tuple[str, ...] = ()
    schema: StructType | None = None
    keeps_rows_of: str | None = None
    distinct_rows: bool = False
    is_dimension: bool = False
    dated_by: str | None = None


@dataclass(frozen=True)
class Source:
    """A reporting system: its feeds and the entities built from them, in dependency order."""

    name: str
    feeds: tuple[Feed, ...]
    entities: tuple[Entity, ...]

    def only(self, *names: str) -> Source:
        """Return a copy with only the named entities and their dependencies, for partial builds."""
        required = set(names)
        if unknown := required - {entity.name for entity in self.entities}:
            raise ValueError(f"{self.name} has no entities {sorted(unknown)}")
        for entity in reversed(self.entities):
            if entity.name in required:
                required.update(entity.inputs)
        return Source(
            self.name,
            tuple(feed for feed in self.feeds if feed.name in required),
            tuple(entity for entity in self.entities if entity.name in required),
        )

    def by_header(self) -> Source:
        """Return a copy whose feeds map columns by header name, except for fixed-layout feeds."""
        feeds = (
            replace(feed, binds_by_header=not feed.fixed_layout) for feed in self.feeds
        )
        return replace(self, feeds=tuple(feeds))

    def read_repaired(self, spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        """Read the Parquet staging tables and apply their repair rules, keyed by feed name."""
        return {
            feed.name: apply_repairs(
                read_table(spark, data_dir, f"{self.name}_{feed.name}"), feed.repairs
            )
            for feed in self.feeds
        }


def write_entities(
    entities: Sequence[Entity],
    staged: Mapping[str, DataFrame],
    zone: Zone,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build and write the entities from repaired staging tables, and return the stored tables.

    Each table is built from its stored inputs, so foreign keys always match their parent tables.
    Independent tables are written concurrently. If one fails, its downstream tables are skipped
    and the error is raised; retrying with the same `run_id` writes only the missing tables.
    """
    run_id = run_id or new_run_id()

    def write_entity(entity: Entity, inputs: Sequence[DataFrame]) -> DataFrame:
        stored_df = zone.written_by(entity.name, run_id)
        if stored_df is None:
            df = entity.build(*inputs)
            stored_df = zone.replace(
                entity.name, df, run_id, entity.schema, entity.dated_by
            )
            logger.info("run %s wrote %s/%s", run_id, zone.path, entity.name)
        return stored_df

    return for_each_entity(zone.spark, entities, staged, write_entity)


def for_each_entity(
    spark: SparkSession,
    entities: Sequence[Entity],
    staged: Mapping[str, DataFrame],
    func: Callable[[Entity, Sequence[DataFrame]], DataFrame],
) -> dict[str, DataFrame]:
    """Run `func` for each entity as soon as its inputs are ready, and return results by name."""
    futures: dict[str, Future[DataFrame]] = {}

    def run(entity: Entity) -> DataFrame:
        return func(
            entity,
            [futures[n].result() if n in futures else staged[n] for n in entity.inputs],
        )

    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        for entity in entities:
            futures[entity.name] = pool.submit(
                inheritable_thread_target(spark)(run), entity
            )
    return {name: future.result() for name, future in futures.items()}


def audit_entities(
    entities: Sequence[Entity], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every declared data quality check whose tables are present in `tables`."""
    available_entities = [entity for entity in entities if entity.name in tables]
    checks = []
    for entity in available_entities:
        df = tables[entity.name]
        children = {
            e.name: tables[e.name]
            for e in available_entities
            if entity.name in e.parents
        }
        if children:
            checks.append(audits.check_keys(entity.name, df, entity.key, children))
        else:
            checks.append(audits.check_primary_key(entity.name, df, entity.key))
        if entity.distinct_rows:
            ignored_columns = [entity.key] if entity.key_is_generated else []
            checks.append(audits.check_duplicates(entity.name, df, ignored_columns))
        if entity.keeps_rows_of in tables:
            checks.append(
                audits.check_row_loss(entity.name, df, tables[entity.keeps_rows_of])
            )
    return union_all(checks)
