"""Incrementally append a delivery to modeled tables, preserving existing rows and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models.entities import Entity, Source, audit_entities, for_each_entity
from vigilake.operators.audits import count_keys
from vigilake.operators.keys import get_max_key, get_new_members
from vigilake.operators.rows import union_all
from vigilake.plans.build import Model
from vigilake.plans.ingest import Delivery, load_delivery
from vigilake.sources.zones import Zone


def append_delivery(
    source: Source,
    delivery: Delivery,
    staging: Zone,
    modeled: Zone,
    batch_id: str,
    strict: bool = False,
) -> Model:
    """Load a delivery into `staging`, model it in isolation and append it as `batch_id`.

    Only new members are added to dimensions, and surrogate keys continue from each table's maximum.
    Tables that already contain the batch are skipped, so the job is idempotent and resumable.
    """
    entities = {entity.name: entity for entity in source.entities}

    def append_entity(entity: Entity, inputs: Sequence[DataFrame]) -> DataFrame:
        """Append the batch; return the full dimension, or else the new rows, for downstream use."""
        table = modeled.table(entity.name)
        if table.has(batch_id):
            df = table.batch(batch_id)
        else:
            df = entity.build(*inputs)
            inherits_key = any(
                entities[n].key == entity.key for n in entity.inputs if n in entities
            )
            if entity.is_dimension:
                df = get_new_members(table.read(), df.drop(entity.key), entity.key)
            elif entity.key_is_generated and not inherits_key:
                max_key = get_max_key(table.read(), entity.key)
                df = df.withColumn(entity.key, F.col(entity.key) + max_key)
        appended_df = modeled.append(entity.name, df, batch_id, entity.schema)
        return table.read() if entity.is_dimension else appended_df

    if not all(modeled.table(name).has(batch_id) for name in [*entities, "audit"]):
        loads = load_delivery(delivery, source.feeds, staging, batch_id, strict)
        staged_dfs = {feed: load.rows for feed, load in loads.items()}
        for_each_entity(modeled.spark, source.entities, staged_dfs, append_entity)
        updated_tables = {name: modeled.read(name) for name in entities}
        modeled.record_audit(
            audit_entities(source.entities, updated_tables), run_id=batch_id
        )
    return Model({name: modeled.read(name) for name in entities}, modeled.read("audit"))


def summarize_append(source: Source, modeled: Zone, batch_id: str) -> DataFrame:
    """Return the stored audit with each table's `added_rows` and each key's `distinct_keys`."""
    keys = {entity.name: entity.key for entity in source.entities}
    added_counts, distinct_counts = [], []
    for entity in source.entities:
        table, name_sql = modeled.table(entity.name), f"'{entity.name}' AS table_name"
        added_counts.append(
            table.batch(batch_id).selectExpr(name_sql, "count(*) AS added_rows")
        )
        df = table.read()
        key_checks = {"pk": entity.key} | {
            f"fk_{keys[p]}": keys[p] for p in entity.parents
        }
        distinct_counts += [
            count_keys(df, key).selectExpr(
                name_sql, f"'{check}' AS check_name", "distinct_keys"
            )
            for check, key in key_checks.items()
        ]
    audit_df = modeled.read("audit").join(union_all(added_counts), "table_name")
    return audit_df.join(
        union_all(distinct_counts), ["table_name", "check_name"], "left"
    )
