"""DataFrame helpers for creation, unions, casting, hashing, deduplication and top-N queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. With `pad`, fill missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=pad), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, cast to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def fingerprints(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a 128-bit hash of all columns, to avoid shuffling full rows.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"`{column}` IS NULL, `{column}`" for column in df.columns)
    return df.selectExpr(
        *keep_cols,
        *(f"xxhash64({seed}, {hash_args}) AS _hash{seed}" for seed in (1, 2)),
    )


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Return each key's latest row by `order_by`, with `sum_cols` summed over all its rows.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle. Nulls sort first in `order_by`.
    """
    value_cols = [column for column in df.columns if column not in (key, *sum_cols)]
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _latest"
    )
    return (
        df.groupBy(key)
        .agg(latest, *(F.sum(column).alias(column) for column in sum_cols))
        .selectExpr(*(f"_latest.{c}" if c in value_cols else c for c in df.columns))
    )


def top_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1 in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    ranked_df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_with_multiplicity(
    df: DataFrame, count_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows as if each were repeated `count_col` times (must be at least 1).

    Computes the top N of a many-to-many join from one side's counts, without running the join.
    """
    repeats = F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(limit))))
    top_df = df.orderBy(*order_by).limit(limit)
    return (
        top_df.withColumn(count_col, repeats)
        .drop(count_col)
        .orderBy(*order_by)
        .limit(limit)
    )
