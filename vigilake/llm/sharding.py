"""Sorted, byte-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Each iteration computes exact byte and row counts between candidate key boundaries, using a narrow
table of keys and sizes. Only key ranges that still contain an unresolved splitter, or are too large
for one task, are refined in the next iteration. The full rows are shuffled once, directly to their
target partition. All row-level processing uses built-in Spark functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vigilake.llm.documents import unique_column_name
from vigilake.session import materialize, get_shuffle_partitions


class KeyRange(NamedTuple):
    """A histogram bucket: its minimum and maximum key, size in bytes and row count."""

    low: str
    high: str
    size: int
    rows: int


def shard_by_bytes(
    df: DataFrame,
    order_by: Sequence[Column | str],
    size: Column,
    shards: int,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort `df` and add `shard` and `slot` (consecutive row index in the shard), both zero-based.

    Each shard boundary is within `tolerance` times the shard size of its ideal byte offset, or
    otherwise at the nearest key boundary. Each shard is sorted by multiple tasks, so shard size is
    not limited. `df` is read twice and must produce the same keys both times.

    Integers sort numerically and other types by the bytes of their string form, nulls first. Rows
    with equal keys, such as duplicates, get adjacent slots in the same shard, so end `order_by`
    with an id to let a large group be split. Null or negative sizes count as 0. Some shards are
    empty if there are too few distinct keys. Existing `shard` and `slot` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_key = _sort_key(df, order_by)
    keys_df = df.select(
        sort_key.alias("key"), F.greatest(size, F.lit(0)).cast("long").alias("size")
    )
    histogram = refine_histogram(
        materialize(keys_df, "shard_keys"), shards, tolerance, num_partitions
    )

    byte_offsets = [0, *accumulate(bucket.size for bucket in histogram)]
    row_offsets = [0, *accumulate(bucket.rows for bucket in histogram)]
    splitters = [
        _nearest_index(byte_offsets, target)
        for target in _target_boundaries(byte_offsets[-1], shards)
    ]
    shard_ids = [bisect_right(splitters, i) for i in range(len(histogram))]
    partition_ids = [
        offset * num_partitions // (byte_offsets[-1] + 1)
        for offset in byte_offsets[:-1]
    ]
    # slot = row index in the partition + rows before the partition - rows before the shard
    slot_offsets = [
        row_offsets[bisect_left(partition_ids, partition_id)]
        - row_offsets[bisect_left(shard_ids, shard_id)]
        for partition_id, shard_id in zip(partition_ids, shard_ids)
    ]

    key_column, index_column, partition_column = (
        unique_column_name(df, name) for name in ("key", "place", "task")
    )
    indexed_df = _with_range_index(
        df.withColumn(key_column, sort_key),
        key_column,
        index_column,
        [bucket.low for bucket in histogram],
    )
    indexed_df = indexed_df.withColumn(
        partition_column, F.get(_array_literal(partition_ids, "int"), index_column)
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_column).orderBy(key_column))
        - 1
    )
    shard_columns = {
        "shard": F.get(_array_literal(shard_ids, "int"), index_column),
        "slot": F.get(_array_literal(slot_offsets, "long"), index_column) + row_index,
    }
    return (
        indexed_df.repartitionById(num_partitions, partition_column)
        .withColumns(shard_columns)
        .drop(key_column, index_column, partition_column)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `shard_by_bytes` output to a new directory, partitioned by shard, and read it back.

    Reading a shard's files in name order yields its rows in slot order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def refine_histogram(
    keys_df: DataFrame, shards: int, tolerance: float, num_partitions: int
) -> list[KeyRange]:
    """Return sorted `key` ranges, refined until their boundaries can balance shards by `size`.

    Each iteration splits at most `shards` + 2 * `num_partitions` ranges, each on the first
    character after its common prefix.
    """
    aggregations = [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]
    full_range = KeyRange(*keys_df.agg(*aggregations).first())
    if not full_range.rows:
        return [KeyRange("", "", 0, 0)]
    histogram, tolerance_bytes = [full_range], tolerance * full_range.size / shards
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in histogram)]
        coarse_buckets = {
            bucket
            for bucket in histogram
            if 2 * num_partitions * bucket.size > full_range.size
        }
        for target in _target_boundaries(full_range.size, shards):
            if (
                abs(byte_offsets[_nearest_index(byte_offsets, target)] - target)
                > tolerance_bytes
            ):
                coarse_buckets.add(histogram[bisect_right(byte_offsets, target) - 1])
        to_split = sorted(
            bucket for bucket in coarse_buckets if bucket.low < bucket.high
        )
        if not to_split:
            return histogram
        prefix_lengths = [
            len(commonprefix([bucket.low, bucket.high])) + 1 for bucket in to_split
        ]
        upper_bounds = _array_literal([bucket.high for bucket in to_split], "string")
        refined_df = (
            _with_range_index(
                keys_df, "key", "place", [bucket.low for bucket in to_split]
            )
            .filter(F.col("key").between(to_split[0].low, F.get(upper_bounds, "place")))
            .groupBy(
                "place",
                F.left("key", F.get(_array_literal(prefix_lengths, "int"), "place")),
            )
            .agg(*aggregations)
        )
        unchanged = set(histogram).difference(to_split)
        histogram = sorted(
            [*unchanged, *(KeyRange(*row[2:]) for row in refined_df.collect())]
        )


def _target_boundaries(total_bytes: int, shards: int) -> list[int]:
    return [total_bytes * shard // shards for shard in range(1, shards)]


def _nearest_index(sorted_values: list[int], target: int) -> int:
    right = bisect_left(sorted_values, target)
    return min(max(right - 1, 0), right, key=lambda i: abs(sorted_values[i] - target))


def _sort_key(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Return an order-preserving hex key. Delimiters and null markers sort before all digits."""
    parts = []
    for column, field in zip(order_by, df.select(*order_by).schema):
        value = F.col(column) if isinstance(column, str) else column
        if isinstance(field.dataType, IntegralType):
            digits = F.lpad(F.hex(value.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
        else:
            digits = F.hex(value.cast("string"))
        parts.append(F.coalesce(F.concat(digits, F.lit(".")), F.lit("-")))
    return F.concat(*parts)


def _with_range_index(
    df: DataFrame, key_column: str, index_column: str, lower_bounds: list[str]
) -> DataFrame:
    """Add the index of the last lower bound <= the key (0 if none), using binary search."""
    bounds = _array_literal(lower_bounds, "string")
    strides = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride) <= F.col(key_column), index + stride
        ).otherwise(index)

    return df.withColumn(
        index_column, F.aggregate(_array_literal(strides, "int"), F.lit(0), advance)
    )


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array from a single string literal, so its length does not slow query planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
