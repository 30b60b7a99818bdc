"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from vigilake.schemas import INPUT_TABLES
from vigilake.statements import get_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def expected_table(name: str, data_dir: str) -> pa.Table:
    """Return the result of the named reference query."""
    return run_sql(get_statement(name), data_dir)


def table_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(
        sort_rows(table_to_tuples(actual)), sort_rows(table_to_tuples(expected))
    ):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
