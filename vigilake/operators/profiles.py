"""Data profiling: candidate keys, table relationships and value domains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.aggregates import total
from vigilake.operators.joins import count_by_key
from vigilake.operators.keys import with_dense_key
from vigilake.operators.rows import fingerprints, create_small_df, union_all
from vigilake.schemas import BIGINT, STRING, schema_of
from vigilake.session import run_concurrently

# Data types supported by value profiling; each type is sorted in a separate column.
_PROFILED_TYPES = ("boolean", "bigint", "double", "date", "string")


def preview(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return up to `limit` arbitrary rows per table as JSON, reading only the files needed."""
    spark = next(iter(tables.values())).sparkSession
    json_dfs = {
        name: df.selectExpr("to_json(struct(*))") for name, df in tables.items()
    }
    samples = run_concurrently(
        spark, {name: partial(df.take, limit) for name, df in json_dfs.items()}
    )
    preview_rows = [
        (name, row_no, row[0])
        for name, rows in samples.items()
        for row_no, row in enumerate(rows, 1)
    ]
    return create_small_df(
        spark,
        preview_rows,
        schema_of(table_name=STRING, row_no=BIGINT, row_json=STRING),
    )


def profile_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row reporting whether `key_cols` is a valid primary key and rows are unique."""
    hashed_df = fingerprints(df, *key_cols)
    row_counts = hashed_df.groupBy(*hashed_df.columns).agg(
        F.count("*").alias("_copies")
    )
    key_counts = row_counts.groupBy(*key_cols).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants")
    )
    return key_counts.agg(
        total("_rows").alias("row_count"),
        total("_rows", where=_any_null(key_cols)).alias("null_keys"),
        F.count_if(~_any_null(key_cols)).alias("distinct_keys"),
        total("_variants").alias("distinct_rows"),
    ).selectExpr(
        "*",
        "distinct_keys = row_count AS key_passed",
        "distinct_rows = row_count AS rows_passed",
    )


def profile_relations(tables: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    """Profile the cardinality of each pair of tables on `join_key`: 1-1, 1-N, N-1 or M-N.

    Join sizes are computed from per-key counts, without running the joins.
    """

    def build_stats(left: str, right: str) -> Column:
        in_left = F.isnotnull(join_key) & (F.col(left) > 0)
        in_right = F.isnotnull(join_key) & (F.col(right) > 0)
        return F.struct(
            F.lit(f"{left}_{right}").alias("relation"),
            total(left).alias("left_rows"),
            total(right).alias("right_rows"),
            F.count_if(in_left).alias("left_keys"),
            F.count_if(in_right).alias("right_keys"),
            total(left, where=~in_right).alias("left_unmatched"),
            total(right, where=~in_left).alias("right_unmatched"),
            total(F.col(left) * F.col(right), where=in_left).alias("join_rows"),
        )

    relations = F.array(
        *(build_stats(left, right) for left, right in combinations(tables, 2))
    )
    left_unique = F.expr("left_rows = left_keys")
    right_unique = F.expr("right_rows = right_keys")
    cardinality = (
        F.when(left_unique & right_unique, "1-1")
        .when(left_unique, "1-N")
        .when(right_unique, "N-1")
        .otherwise("M-N")
    )
    return (
        count_by_key(tables, [join_key])
        .select(F.inline(relations))
        .withColumn("relationship", cardinality)
    )


def find_orphan_keys(
    parent: DataFrame, children: Mapping[str, DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Return each `child_table`'s keys with no match in `parent`, and their `orphan_rows` count."""
    return (
        count_by_key({"_parent": parent, **children}, key_cols)
        .filter((F.col("_parent") == 0) | _any_null(key_cols))
        .unpivot(list(key_cols), list(children), "child_table", "orphan_rows")
        .filter("orphan_rows > 0")
    )


def value_domains(*tables: DataFrame) -> DataFrame:
    """Return the distinct values of every column in `tables`, ranked in their type's sort order."""

    def unpivot_columns(df: DataFrame) -> DataFrame:
        structs = []
        for name, column_type in df.dtypes:
            if column_type not in _PROFILED_TYPES:
                raise ValueError(f"cannot profile column {name} of type {column_type}")
            typed_fields = ", ".join(
                f"CAST({name if dtype == column_type else 'NULL'} AS {dtype}) AS as_{dtype}"
                for dtype in _PROFILED_TYPES
            )
            structs.append(f"struct('{name}' AS column_name, {typed_fields})")
        return df.selectExpr(f"inline(array({', '.join(structs)}))")

    values_df = union_all(map(unpivot_columns, tables))
    ranked_df = with_dense_key(
        count_by_key({"row_count": values_df}, values_df.columns), "position"
    )
    start_positions = ranked_df.groupBy("column_name").agg(
        F.min("position").alias("start")
    )
    string_casts = ", ".join(f"CAST(as_{dtype} AS STRING)" for dtype in _PROFILED_TYPES)
    # Safe to broadcast: there is only one row per profiled column.
    return ranked_df.join(F.broadcast(start_positions), "column_name").selectExpr(
        "column_name",
        "position - start + 1 AS sort_rank",
        f"coalesce({string_casts}) AS value_text",
        "row_count",
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))
