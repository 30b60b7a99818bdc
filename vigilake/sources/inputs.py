"""Readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilake.schemas import INPUT_TABLES, STAGING_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_staging(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> dict[str, DataFrame]:
    """Read the staging tables whose names start with `prefix`, keyed by name without the prefix."""
    return {
        name.removeprefix(prefix): read_table(spark, data_dir, name)
        for name in STAGING_TABLES
        if name.startswith(prefix)
    }
