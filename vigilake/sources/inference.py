"""Infer CSV column types from a full scan of their values.

A column gets the first of boolean, bigint, double and date that matches every value, falling back
to string. Unlike Spark's schema inference, this supports Y-or-blank flags and mixed date formats.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.csv_fields import Dialect, split_record
from vigilake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, schema_of
from vigilake.sources.feeds import Feed, get_accepted_rows, validate_records
from vigilake.sources.splitting import read_records

# Candidate types in order of preference, each with its bit in the bitmask of compatible types.
_TYPE_BITS = {BOOLEAN: 1, BIGINT: 2, DOUBLE: 4, DATE: 8}


def infer_archived_types(
    archive: DataFrame,
    feed_names: Sequence[str],
    dialect: Dialect,
    always_text: Collection[str] = (),
) -> DataFrame:
    """Return the inferred type and non-null count of each column in the given archived feeds.

    Column names come from a feed's earliest header. Records with another field count are ignored.
    """
    records_df = archive.filter(F.col("feed").isin(*feed_names))

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.selectExpr("feed", f"{split_record('csv_text')} AS fields")
        with_width_df = split_df.selectExpr("feed", "fields", "size(fields) AS width")
        return with_width_df.selectExpr(
            "feed", "width", "posexplode_outer(fields) AS (position, field)"
        )

    first_headers_df = (
        records_df.filter("record_no = 0")
        .groupBy("feed")
        .agg(F.min_by("csv_text", "record_id").alias("csv_text"))
    )
    key_columns = ["feed", "width", "position"]
    profile_df = _profile_fields(
        explode_fields(records_df.filter("record_no != 0")), key_columns, dialect
    )
    column_name = F.lower("field")
    inferred_type = F.when(column_name.isin(*always_text), "string").otherwise(
        _best_type()
    )
    return (
        explode_fields(first_headers_df)
        .join(profile_df, key_columns, "left")
        .select(
            "feed",
            (F.col("position") + 1).cast("long").alias("column_no"),
            column_name.alias("column_name"),
            inferred_type.alias("inferred_type"),
            F.coalesce("filled", F.lit(0)).alias("filled"),
        )
    )


def infer_feed(
    spark: SparkSession,
    folder: str,
    name: str,
    dialect: Dialect,
    always_text: Collection[str] = (),
) -> Feed:
    """Infer a `Feed` from the first header and all values of the CSV files under `folder`."""
    records_df = read_records(spark, folder)
    first_header_df = records_df.filter("record_no = 0").agg(
        F.min_by("csv_text", "source_file").alias("header")
    )
    header = first_header_df.selectExpr(split_record("header")).first()[0] or []
    column_names = [
        re.sub(r"[^a-z0-9]+|^(?=[0-9])", "_", field.lower()) for field in header
    ]
    if not column_names or len(set(column_names)) < len(column_names):
        raise ValueError(
            f"the files in {folder} need a header of distinct names, not {header}"
        )
    untyped_feed = Feed(name, schema_of(**dict.fromkeys(column_names, STRING)), dialect)
    valid_df = get_accepted_rows(
        validate_records(records_df, untyped_feed), untyped_feed
    )
    fields_df = valid_df.selectExpr("posexplode(array(*)) AS (position, field)")
    profile_df = _profile_fields(fields_df, ["position"], dialect).select(
        "position", _best_type()
    )
    types_by_name = {
        data_type.simpleString(): data_type for data_type in (*_TYPE_BITS, STRING)
    }
    column_types = dict.fromkeys(column_names, STRING)
    for position, type_name in profile_df.collect():
        if column_names[position] not in always_text:
            column_types[column_names[position]] = types_by_name[type_name]
    return Feed(name, schema_of(**column_types), dialect)


def _profile_fields(
    fields_df: DataFrame, key_columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Count each column's non-null values and compute the bitmask of types matching all of them."""
    # The formats are mutually exclusive, except that every bigint is also a valid double.
    masks = {**_TYPE_BITS, BIGINT: _TYPE_BITS[BIGINT] | _TYPE_BITS[DOUBLE]}
    when_clauses = " ".join(
        f"WHEN {dialect.value('field', data_type)} IS NOT NULL THEN {mask}"
        for data_type, mask in masks.items()
    )
    return (
        fields_df.filter(f"NOT {dialect.is_null('field')}")
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS filled"),
            F.expr(f"bit_and(CASE {when_clauses} ELSE 0 END) AS fits"),
        )
    )


def _best_type() -> Column:
    when_clauses = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{data_type.simpleString()}'"
        for data_type, bit in _TYPE_BITS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'string' END")
