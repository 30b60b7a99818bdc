"""Corpus table reader and column expressions for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_token_count(text_column: str) -> Column:
    """Count words delimited by ASCII whitespace, plus one EOS token; null text counts as 1."""
    return F.zeroifnull(F.regexp_count(text_column, F.lit(r"\S+"))).cast("long") + 1


def dedup_key(id_column: str, text_column: str) -> Column:
    """Return a deduplication key of id and text hash that sorts by id with nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
