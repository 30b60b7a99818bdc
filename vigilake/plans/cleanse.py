"""Apply repair rules to an existing staging table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilake.operators.repairs import RepairRule, apply_repairs, validate_repairs
from vigilake.sources.zones import Zone


def cleanse(
    df: DataFrame, rules: Sequence[RepairRule], zone: Zone, table_name: str
) -> DataFrame:
    """Overwrite `table_name` with the repaired `df`, then validate that no violations remain.

    All rules are applied in one pass. To update an existing table, pass `zone.read(table_name)`.
    """
    repaired_df = zone.replace(table_name, apply_repairs(df, rules))
    validate_repairs(repaired_df, rules)
    return repaired_df
