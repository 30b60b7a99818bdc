"""Detect duplicate drug reports by shared case ids and reference numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.components import connected_components
from vigilake.session import materialize


def find_linked_cases(demographics: DataFrame) -> DataFrame:
    """Return the connected `component` of each `caseid` that shares a reference number with another.

    Authority and manufacturer numbers are compared separately and must contain a digit, which
    excludes placeholders. Each case is linked only to the lowest `caseid` with the same number,
    so a report produces at most two edges.
    """
    reference_numbers = demographics.selectExpr(
        "caseid AS src", "posexplode(array(auth_num, mfr_num)) AS (issuer, number)"
    ).filter("number RLIKE '[0-9]'")
    shared_numbers = (
        reference_numbers.groupBy("issuer", "number")
        .agg(F.min("src").alias("dst"), F.max("src").alias("last"))
        .filter("dst != last")
    )
    edges = reference_numbers.join(
        materialize(shared_numbers, "shared_numbers"), ["issuer", "number"]
    )
    components = connected_components(
        edges.select("src", "dst").filter("src != dst").distinct()
    )
    return components.withColumnRenamed("node", "caseid")


def find_duplicate_groups(demographics: DataFrame) -> DataFrame:
    """Group reports that are transitively linked by shared case ids or reference numbers."""
    cases = materialize(
        demographics.groupBy("caseid")
        .agg(F.min("primaryid").alias("first_report"), F.count("*").alias("reports"))
        .join(find_linked_cases(demographics), "caseid", "left")
        .withColumn("component", F.coalesce("component", "caseid")),
        "cases",
    )
    groups = cases.groupBy("component").agg(
        F.min("first_report").alias("group_id"),
        F.sum("reports").alias("group_reports"),
        F.count("*").alias("group_cases"),
    )
    # Most reports are singletons and need no lookup. Materialize the remaining groups so that
    # adaptive query execution can split a skewed group in the join.
    case_groups = cases.join(
        materialize(groups.filter("group_reports > 1"), "groups"), "component"
    )
    return demographics.join(case_groups, "caseid", "left").selectExpr(
        "primaryid",
        "coalesce(group_id, primaryid) AS group_id",
        "coalesce(group_reports, 1) AS group_reports",
        "coalesce(group_cases, 1) AS group_cases",
    )
