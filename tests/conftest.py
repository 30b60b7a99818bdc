from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.tables import generate_edge_case_tables, write_tables
from vigilake.session import build_session
from vigilake.sources.zones import Zone


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler: its overhead isn't worth it for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables, with a few thousand reports of each type."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with nulls, duplicates, orphan records and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def zone(spark: SparkSession) -> Zone:
    return Zone.scratch(spark, "test")
