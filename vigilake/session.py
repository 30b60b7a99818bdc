"""Session settings, shared scratch space and concurrent Spark jobs."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from functools import cache, partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vigilake.sources.folders import Folder

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods over 8,000 bytes, which codegen for wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by `settings`."""
    merged = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("vigilake").config(map=merged).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up the shuffle files of each query in the block as soon as it finishes.

    Otherwise they accumulate on disk until JVM garbage collection triggers their cleanup.
    """
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def new_run_id() -> str:
    """Return a unique id prefixed with a UTC timestamp, so that ids sort chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:12]}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's configured shared directory, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    if shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None):
        return shared_dir.rstrip("/")
    if spark.conf.get("spark.master").split("[")[0] != "local":
        raise RuntimeError(f"set {SHARED_DIR_CONFIG_KEY} to a folder on shared storage")
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="vigilake-")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/vigilake/{new_run_id()}_{purpose}"


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors so that Python tasks can import it."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "library"))
    name = f"vigilake_{new_run_id()}.zip"
    folder.add_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back to avoid recomputation.

    This truncates the lineage, and the result survives executor loss. Spark also gets accurate
    size statistics, so it broadcasts the result in a join only when that is safe.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Materialize tables concurrently, with each keyword as `purpose`, and return them in order."""
    spark = next(iter(tables.values())).sparkSession
    jobs = {
        purpose: partial(materialize, df, purpose) for purpose, df in tables.items()
    }
    return list(run_concurrently(spark, jobs).values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the block exits. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently and return their results keyed by name."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
