"""Referentially consistent sampling of the drug reports for trial runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import count_by_key
from vigilake.session import run_concurrently
from vigilake.sources.zones import Zone

CHILD_FEEDS = ("drugs", "reactions", "outcomes", "indications")

_HASH_BUCKETS = 1_000_000


def is_sampled(case_id_column: str, fraction: float, seed: int) -> Column:
    """Sample by hashing the case ID, so selection is deterministic and independent per row."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), case_id_column), F.lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def write_sample(
    staged: Mapping[str, DataFrame], zone: Zone, fraction: float = 0.1, seed: int = 0
) -> dict[str, DataFrame]:
    """Write a sample of cases with all their versions and child rows, excluding orphans."""
    sampled = staged["demographics"].filter(is_sampled("caseid", fraction, seed))
    reports = zone.replace("demographics", sampled)

    def write_child_table(feed: str) -> DataFrame:
        df = staged[feed]
        return zone.replace(
            feed, df.join(reports, "primaryid", "left_semi"), schema=df.schema
        )

    jobs = {feed: partial(write_child_table, feed) for feed in CHILD_FEEDS}
    return {"demographics": reports, **run_concurrently(zone.spark, jobs)}


def describe_sample(
    demographics: DataFrame, sample_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag whether each report was sampled and count its child rows in the sample."""
    row_counts = count_by_key(sample_tables, ["primaryid"])
    return demographics.join(row_counts, "primaryid", "left").selectExpr(
        "primaryid",
        "caseid",
        "coalesce(demographics, 0) > 0 AS sampled",
        *(f"coalesce({feed}, 0) AS {feed}" for feed in CHILD_FEEDS),
    )
