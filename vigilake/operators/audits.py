"""Data quality checks for keys, duplicate rows and row counts.

Every check returns the columns `table_name`, `check_name`, `row_count`, `violations` and `passed`,
so results can be unioned into one audit. A failed check is reported without raising an exception.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vigilake.functions.aggregates import total
from vigilake.operators.joins import count_by_key
from vigilake.operators.rows import fingerprints


def check_primary_key(table: str, df: DataFrame, key: str) -> DataFrame:
    """Count rows with a null key or a key that duplicates an earlier row's, as check `pk`."""
    violations = total(F.col("row_count") - F.col("distinct_keys"))
    return _run_checks(
        count_keys(df, key),
        [_check_result_struct(table, "pk", total("row_count"), violations)],
    )


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the `row_count` and the number of non-null `distinct_keys`."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        counts = count_by_key({"_size": df}, [key])
        return counts.agg(
            total("_size").alias("row_count"), F.count(key).alias("distinct_keys")
        )
    # Pack each range of 64 consecutive keys into a bitmap to minimize the shuffle for dense keys.
    bucket_counts = df.groupBy(F.shiftright(key, 6)).agg(
        F.expr("count(*) AS size"),
        F.expr(
            f"coalesce(bit_count(bit_or(shiftleft(1L, int({key} & 63)))), 0) AS keys"
        ),
    )
    return bucket_counts.agg(
        total("size").alias("row_count"), total("keys").alias("distinct_keys")
    )


def check_keys(
    table: str, df: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Check a primary key and the foreign keys of the same name in `children`, in one shuffle.

    The `fk_<key>` check counts child rows whose key is null or has no matching parent row.
    """
    is_parent_key = F.isnotnull(key) & (F.col(table) > 0)
    checks = [
        _check_result_struct(
            table, "pk", total(table), total(table) - F.count_if(is_parent_key)
        )
    ]
    for child in children:
        checks.append(
            _check_result_struct(
                child, f"fk_{key}", total(child), total(child, where=~is_parent_key)
            )
        )
    return _run_checks(count_by_key({table: df, **children}, [key]), checks)


def check_duplicates(
    table: str, df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate rows, comparing all columns except those in `ignore`."""
    hashed_df = fingerprints(df.drop(*ignore))
    counts = hashed_df.groupBy(*hashed_df.columns).count()
    return _run_checks(
        counts,
        [
            _check_result_struct(
                table, "duplicates", total("count"), total(F.col("count") - 1)
            )
        ],
    )


def check_row_loss(table: str, df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count the rows lost when deriving `df` from `source_df`."""
    counts = count_by_key({"kept": df, "given": source_df}, [])
    output_count = total("kept")
    return _run_checks(
        counts,
        [
            _check_result_struct(
                table, "rows_kept", output_count, total("given") - output_count
            )
        ],
    )


def check_conditions(
    table: str, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition as violations of that check."""
    checks = [
        _check_result_struct(table, name, F.count("*"), F.count_if(condition))
        for name, condition in conditions.items()
    ]
    return _run_checks(df, checks)


def _check_result_struct(
    table: str, check: str, row_count: Column, violations: Column
) -> Column:
    return F.struct(F.lit(table), F.lit(check), row_count, violations)


def _run_checks(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    """Compute all check aggregates in a single pass over `df` and return one row per check."""
    return (
        df.select(F.inline(F.array(*checks)))
        .toDF("table_name", "check_name", "row_count", "violations")
        .selectExpr("*", "violations = 0 AS passed")
    )
