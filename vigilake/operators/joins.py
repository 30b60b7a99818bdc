"""Skew-tolerant joins, and aggregations that avoid a join altogether."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.rows import union_all
from vigilake.session import materialize, get_shuffle_partitions

# Maximum salt buckets per side of a hot key; past this limit the buckets get larger instead.
_MAX_SALT_BUCKETS = 4096
# Sampling this many rows per prospective bucket is enough to detect every hot key.
_SAMPLES_PER_BUCKET = 20


def large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides scale with the data.

    Spark estimates sizes from compressed files and ignores rows added by `explode`, so it can
    mistake a narrow projection of many millions of rows for a small table.
    """
    return rows.hint("merge")


def count_by_key(tables: Mapping[str, DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, including null, with a row count column named after each table.

    The counts reveal a join's orphans, fan-out and output size without running it. They need a
    single shuffle, before which partial aggregation reduces a hot key to one row per task.
    """
    tagged_df = union_all(
        df.selectExpr(*key_cols, f"{side} AS _side")
        for side, df in enumerate(tables.values())
    )
    counts = (
        F.expr(f"count_if(_side = {side}) AS `{name}`")
        for side, name in enumerate(tables)
    )
    return tagged_df.groupBy(*key_cols).agg(*counts)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    slice_rows: int = 1000,
) -> DataFrame:
    """Join like `left.join(right, on, how)`, salting hot keys to distribute them across tasks.

    Adaptive query execution (AQE) detects skew by input size and cannot split the nullable side of
    an outer join, so it misses output skew. Here, a key producing more than `slice_rows` squared
    rows is salted on both sides, and each pair of salt buckets is joined independently. Falls back
    to a plain join if there are no hot keys.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"a salted join is inner, left or full, not {how}")
    on = list(on)
    hot_keys = _find_hot_keys(left, right, on, slice_rows)
    if hot_keys.count() == 0:
        return left.join(large(right), on, how)
    hot_keys = materialize(hot_keys, "hot_keys")
    # An explicit partition count stops AQE from coalescing buckets based on their small input size.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = [*on, "_left_slice", "_right_slice"]
    left_salted = _slices(left, hot_keys, on, "_left", "_right").repartition(
        num_partitions, *join_keys
    )
    right_salted = _slices(right, hot_keys, on, "_right", "_left").repartition(
        num_partitions, *join_keys
    )
    return (
        left_salted.join(large(right_salted), join_keys, how)
        # Replicated rows always have a match, so drop unmatched replicas caused by empty buckets.
        .filter("NOT (_left_copied <=> true AND _right_copied IS NULL)")
        .filter("NOT (_right_copied <=> true AND _left_copied IS NULL)")
        .drop("_left_slice", "_right_slice", "_left_copied", "_right_copied")
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: list[str], slice_rows: int
) -> DataFrame:
    """Return the keys with a large join output, and their salt bucket count for each side.

    Sizes are estimated from a sample. They only affect partitioning, never the join result.
    """
    fraction = min(_SAMPLES_PER_BUCKET / slice_rows, 1.0)
    sides = {"_left": left, "_right": right}
    # A struct key forces a separate shuffle, so AQE can still split a skewed join upstream.
    key_struct = F.struct(*on).alias("_key")
    samples = {
        side: df.select(key_struct).sample(fraction, seed=0)
        for side, df in sides.items()
    }
    bucket_count_exprs = (
        f"least(greatest(ceil({side} / {fraction * slice_rows}D), 1), {_MAX_SALT_BUCKETS}) AS {side}_slices"
        for side in samples
    )
    return (
        count_by_key(samples, ["_key"])
        .filter(
            f"greatest(_left, 1D) * greatest(_right, 1D) > {(fraction * slice_rows) ** 2}"
        )
        .selectExpr("_key.*", *bucket_count_exprs)
        .dropna(subset=on)
    )


def _slices(
    rows: DataFrame, hot_keys: DataFrame, on: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row to a salt bucket and replicate it for every bucket of the other side."""
    # Assigning ids after a sort distributes identical rows and keeps salts stable on task retry.
    salted_df = rows.sortWithinPartitions(*rows.columns).selectExpr(
        "*", "xxhash64(monotonically_increasing_id()) AS _salt"
    )
    return salted_df.join(hot_keys, on, "left").selectExpr(
        *rows.columns,
        f"pmod(_salt, coalesce({side}_slices, 1)) AS {side}_slice",
        f"coalesce({other_side}_slices, 1) > 1 AS {side}_copied",
        f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
    )
