"""JSON snapshots of a job's stages, used to trace where a value changed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from vigilake.session import new_run_id, run_concurrently


def write_snapshots(stages: Mapping[str, DataFrame], root: str) -> str:
    """Write each stage as JSON Lines to a new timestamped folder, and return its path."""
    folder = f"{root}/{new_run_id()}"
    spark = next(iter(stages.values())).sparkSession
    run_concurrently(
        spark,
        {
            stage: partial(df.write.json, f"{folder}/{stage}")
            for stage, df in stages.items()
        },
    )
    return folder
