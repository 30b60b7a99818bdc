"""Dense surrogate key generation and dimension table helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.literals import sql_array_literal
from vigilake.session import materialize, get_shuffle_partitions

# Number of low bits in `monotonically_increasing_id` that hold the row offset within a partition.
_ROW_OFFSET_BITS = 33
# Ranges are hash-partitioned across tasks, which is balanced only if each task gets several.
_RANGES_PER_TASK = 8


def with_dense_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    start: int = 1,
    spread: bool = False,
) -> DataFrame:
    """Prepend a gapless surrogate key column `key`, assigned in `order_by` order.

    Nulls sort first and the remaining columns break ties, so keys are deterministic. A global
    `row_number` would run in a single task. Instead, the rows are sorted and materialized, and each
    key is the row's offset within its partition plus the row count of all preceding partitions.

    AQE coalesces partitions by compressed size, which is tiny for any number of identical rows.
    Set `spread` for the output of a many-to-many join to preserve the sort's parallelism.
    """
    # The input partition id as final tiebreaker distributes identical rows and is stable on retry.
    sort_cols = [*_total_order(rows, order_by), "_origin"]
    tagged_df = rows.selectExpr("*", "spark_partition_id() AS _origin")
    if spread:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        sorted_df = tagged_df.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = tagged_df.orderBy(*sort_cols)
    indexed_df = sorted_df.selectExpr(
        "monotonically_increasing_id() AS _slot", "* EXCEPT (_origin)"
    )
    sorted_df = materialize(indexed_df, key)
    row_offset_sql = f"_slot & {(1 << _ROW_OFFSET_BITS) - 1}"
    key_sql = f"{start} + {_partition_offset_sql(sorted_df)} + ({row_offset_sql})"
    return sorted_df.selectExpr(f"{key_sql} AS {key}", "* EXCEPT (_slot)")


def with_fact_key(
    rows: DataFrame, key: str, order_by: Sequence[str], task_rows: int = 100_000
) -> DataFrame:
    """Assign the same keys as `with_dense_key` without materializing, which suits wide tables.

    `order_by` must start with an integer id, which is bucketed into ranges and counted. This scans
    only the id column, twice, so `rows` should be cheap to scan and must not change between scans.
    Full rows are shuffled once, in the downstream job. If a hot id makes a range exceed both the
    mean partition size and `task_rows`, falls back to `with_dense_key`, which can split that id.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucketed_df = _with_range_bucket(
        rows, order_by[0], num_partitions * _RANGES_PER_TASK
    )
    sizes = dict(bucketed_df.groupBy("_range").count().collect())
    if max(sizes.values(), default=0) > max(
        sum(sizes.values()) / num_partitions, task_rows
    ):
        return with_dense_key(rows, key, order_by)
    window = Window.partitionBy("_range").orderBy(*_total_order(rows, order_by))
    key_expr = F.expr(
        f"{_cumulative_offsets_sql(sizes)}[_range]"
    ) + F.row_number().over(window)
    return bucketed_df.select(key_expr.alias(key), *rows.columns)


def extract_dimension(members: DataFrame, key: str) -> DataFrame:
    """Deduplicate `members`, treating null as a value, and assign keys from 1 in column order."""
    return with_dense_key(members.distinct(), key)


def get_new_members(dimension: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the `members` missing from `dimension`, with keys continuing from its maximum."""
    incoming_df = members.distinct().alias("arrived")
    existing_df = dimension.alias("known")
    condition = reduce(
        and_, (F.expr(f"arrived.{name} <=> known.{name}") for name in members.columns)
    )
    new_members = incoming_df.join(existing_df, condition, "left_anti")
    return with_dense_key(new_members, key, start=get_max_key(dimension, key) + 1)


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the maximum value of `key`, or 0 if there is none."""
    return rows.agg(F.max(key)).first()[0] or 0


def _total_order(rows: DataFrame, order_by: Sequence[str]) -> list[str]:
    return [*order_by, *(column for column in rows.columns if column not in order_by)]


def _with_range_bucket(rows: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Add `_range`, the approximate quantile bucket of `column`; nulls go to bucket 0."""
    percentiles_sql = sql_array_literal(
        (i / num_ranges for i in range(1, num_ranges)), "DOUBLE"
    )
    quantiles = rows.selectExpr(
        f"percentile_approx({column}, {percentiles_sql}, {4 * num_ranges})"
    ).first()[0]
    bounds = sorted(set(quantiles or [0]))
    bucketed_df = rows.selectExpr(
        "*", f"{sql_array_literal(bounds, 'BIGINT')} AS _starts", "0 AS _range"
    )
    # Binary search with one projection per step gets codegen, whereas a lambda is interpreted.
    for bit in reversed(range(len(bounds).bit_length())):
        condition = f"get(_starts, _range + {(1 << bit) - 1}) <= {column}"
        bucketed_df = bucketed_df.withColumn(
            "_range", F.expr(f"_range + if({condition}, {1 << bit}, 0)")
        )
    return bucketed_df.drop("_starts")


def _partition_offset_sql(sorted_df: DataFrame) -> str:
    """Return SQL for the number of rows in preceding partitions, using per-partition counts."""
    if len(sorted_df.inputFiles()) <= 1:
        return "0"
    partition_id_sql = f"int(shiftright(_slot, {_ROW_OFFSET_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    return f"{_cumulative_offsets_sql(sizes)}[{partition_id_sql}]"


def _cumulative_offsets_sql(sizes: Mapping[int, int]) -> str:
    """Return a SQL array of the exclusive prefix sums of `sizes`, indexed by partition or range."""
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return sql_array_literal(offsets, "BIGINT")
