"""Inspect the physical plans of a job's intermediate writes, which its final plan does not show."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def assert_scalable(plans: list[str]) -> None:
    """Assert that no plan has row-at-a-time Python UDFs, cross joins or unpartitioned windows."""
    assert plans
    for plan in plans:
        assert not re.search(
            "BatchEvalPython|CartesianProduct|NestedLoopJoin", plan
        ), plan
        assert not ("Window" in plan and "SinglePartition" in plan), plan


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle files currently on disk for a local session."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def new_shuffle_bytes(spark: SparkSession, baseline_files: set[Path]) -> int:
    """Return the total size in bytes of current shuffle files not in `baseline_files`."""
    total_bytes = 0
    for file in list_shuffle_files(spark) - baseline_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes
