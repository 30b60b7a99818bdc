"""Rule-based data repairs, applied as conditional updates in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RepairRule:
    """Set `column` to the SQL expression `value` wherever the SQL `condition` is true."""

    name: str
    condition: str
    column: str
    value: str


class RepairError(RuntimeError):
    """Raised when rows still match a repair rule after the repairs have been applied."""


def apply_repairs(df: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Return `df` with the repair rules applied.

    Every rule is evaluated against the original row, a null condition is treated as false, and the
    first matching rule for a column takes precedence.
    """
    return df.withColumns(
        {name: F.expr(sql) for name, sql in _repair_expressions(rules).items()}
    )


def build_repair_log(df: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Return the original rows that match any rule, with the matching rule names in `repairs`."""
    rule_names_sql = ", ".join(
        f"if({rule.condition}, '{rule.name}', NULL)" for rule in rules
    )
    needs_repair = " OR ".join(f"({rule.condition})" for rule in rules)
    return df.filter(needs_repair).selectExpr(
        "*", f"array_compact(array({rule_names_sql})) AS repairs"
    )


def get_changed_values(
    df: DataFrame, rules: Sequence[RepairRule], key: str
) -> DataFrame:
    """Return one row per input row and matching rule, with the old and new values as strings."""
    changes_sql = ", ".join(
        f"struct({rule.condition} AS applies, '{rule.name}' AS rule_name, "
        f"'{rule.column}' AS column_name, CAST({rule.column} AS STRING) AS old_value, "
        f"CAST({rule.value} AS STRING) AS new_value)"
        for rule in rules
    )
    invalid_df = build_repair_log(df, rules)
    return (
        invalid_df.selectExpr(key, f"inline(array({changes_sql}))")
        .filter("applies")
        .drop("applies")
    )


def validate_repairs(df: DataFrame, rules: Sequence[RepairRule]) -> None:
    """Raise `RepairError` if any row still matches a rule's condition."""
    violations_df = build_repair_log(df, rules).select(
        F.explode("repairs").alias("rule")
    )
    violation_counts = dict(violations_df.groupBy("rule").count().collect())
    if violation_counts:
        raise RepairError(f"rows that still need a repair, by rule: {violation_counts}")


def count_violations(
    df: DataFrame,
    rules: Sequence[RepairRule],
    extra_checks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the rows matching each rule before and after the repairs, in a single scan.

    `extra_checks` maps names to additional SQL conditions, to count issues that no rule repairs.
    """
    conditions = {
        **{rule.name: rule.condition for rule in rules},
        **(extra_checks or {}),
    }
    flagged_df = df.withColumns(
        {f"_was_{name}": F.expr(sql) for name, sql in conditions.items()}
    )
    counts_sql = ", ".join(
        f"struct('{name}' AS rule_name, count(*) AS row_count, "
        f"count_if(_was_{name}) AS offending_before, count_if({sql}) AS offending_after)"
        for name, sql in conditions.items()
    )
    return (
        apply_repairs(flagged_df, rules)
        .selectExpr(f"inline(array({counts_sql}))")
        .selectExpr("*", "offending_after = 0 AS passed")
    )


def _repair_expressions(rules: Sequence[RepairRule]) -> dict[str, str]:
    exprs: dict[str, str] = {}
    for rule in reversed(rules):
        otherwise = exprs.get(rule.column, rule.column)
        exprs[rule.column] = f"if({rule.condition}, {rule.value}, {otherwise})"
    return exprs
