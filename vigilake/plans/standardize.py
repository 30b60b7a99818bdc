"""Standardization of vaccine report codes, with an audit trail for each step.

A full build writes the same two tables. These jobs also snapshot every stage so that a value's
lineage can be traced.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models import vaers
from vigilake.operators.audits import check_conditions, check_keys, check_primary_key
from vigilake.operators.rows import union_all
from vigilake.sources.snapshots import write_snapshots
from vigilake.sources.zones import Zone


@dataclass(frozen=True)
class StandardizationResult:
    """The output table, check results and snapshot directory of a standardization run."""

    table: DataFrame
    checks: DataFrame
    snapshots: str


def standardize_events(
    adverse_events: DataFrame, zone: Zone, snapshot_root: str
) -> StandardizationResult:
    """Write `adverse_event_std`, check its primary key, and count unrecognized codes."""
    name = "adverse_event_std"
    stages = {"input": adverse_events}
    stages["recovd"] = vaers.recode_recovery(stages["input"])
    stages["birth_defect"] = vaers.recode_birth_defect(stages["recovd"])
    stages["flags"] = vaers.fill_checkbox_nulls(stages["birth_defect"])
    snapshot_dir = write_snapshots(stages, snapshot_root)
    table = zone.replace(
        name,
        stages["flags"],
        schema=vaers.STANDARDIZED_EVENT_SCHEMA,
        dated_by="onset_date",
    )

    invalid_code_conditions = {
        f"known_{column}": ~F.col(column).isin(*codes)
        for column, codes in vaers.LETTER_CODES.items()
    }
    checks = [
        check_primary_key(name, table, "vaers_id"),
        check_conditions(name, adverse_events, invalid_code_conditions),
    ]
    return StandardizationResult(
        table, zone.record_audit(union_all(checks), f"{name}_audit"), snapshot_dir
    )


def standardize_vaccinations(
    tables: Mapping[str, DataFrame], zone: Zone, snapshot_root: str
) -> StandardizationResult:
    """Write `vaccination_std` and check its primary key and three foreign keys.

    `tables` must contain the modeled `vaccination`, `adverse_event`, `vaccine` and `manufacturer`.
    """
    name = "vaccination_std"
    filled = vaers.fill_unknown_codes(tables["vaccination"])
    snapshot_dir = write_snapshots(
        {"input": tables["vaccination"], "filled": filled}, snapshot_root
    )
    table = zone.replace(name, filled, schema=vaers.VACCINATION_SCHEMA)

    parent_keys = {
        "adverse_event": "vaers_id",
        "vaccine": "vax_id",
        "manufacturer": "manu_id",
    }
    checks = [check_primary_key(name, table, "vaccination_id")]
    checks += [
        check_keys(p, tables[p], key, {name: table}) for p, key in parent_keys.items()
    ]
    table_checks = union_all(checks).filter(F.col("table_name") == name)
    return StandardizationResult(
        table, zone.record_audit(table_checks, f"{name}_audit"), snapshot_dir
    )
