"""Read CSV feeds, cast their fields to the schema and validate their records.

A record is rejected with the first `reason` that applies: `too_few_fields`, `too_many_fields`, or
`bad_value` for a field that cannot be cast to its column's type. If none applies but Spark failed
to parse the record, the reason is `bad_quoting`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from vigilake.functions.csv_fields import Dialect, join_fields, split_record
from vigilake.operators.repairs import RepairRule
from vigilake.schemas import BIGINT, STRING, schema_of

QUARANTINE_SCHEMA = schema_of(
    source_file=STRING,
    csv_text=STRING,
    reason=STRING,
    field_count=BIGINT,
    bad_column=STRING,
    bad_text=STRING,
)

# Quoted fields may contain line breaks and doubled quotes. Backslashes are treated literally.
READER_OPTIONS = {
    "recursiveFileLookup": "true",
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class Feed:
    """Schema and parsing options for one type of CSV file.

    By default, fields map to columns by position and the header is ignored. With `binds_by_header`,
    they map by the names in each file's header. `fixed_layout` marks headers as unreliable.
    """

    name: str
    schema: StructType
    dialect: Dialect
    drops_surplus_fields: bool = False
    repairs: tuple[RepairRule, ...] = ()
    binds_by_header: bool = False
    fixed_layout: bool = False


def read_headers(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each `source_file` with its `absent` and `unknown` columns, and its `layout`.

    Name matching is case-insensitive (ASCII only). Duplicate names use the first occurrence.
    """
    lowercase_text = F.translate("csv_text", ascii_uppercase, ascii_lowercase)
    headers_df = records_df.filter("record_no = 0").withColumn(
        "csv_text", lowercase_text
    )
    positions_sql = "transform(declared, name -> int(array_position(names, name)) - 1)"
    return (
        headers_df.withColumn("names", F.expr(split_record("csv_text")))
        .withColumn("declared", F.lit(feed.schema.names))
        .selectExpr(
            "source_file",
            "array_except(declared, names) AS absent",
            "array_except(names, declared) AS unknown",
            f"struct(size(names) AS width, {positions_sql} AS places) AS layout",
        )
    )


def validate_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and validate the non-header records, returning the same columns as `read_feed`.

    If the feed binds by header, each record needs its file's `layout`, which is kept in the output.
    """
    return _split_records(records_df.filter("record_no > 0")).selectExpr(
        *_cast_expressions(feed, _field_expressions(feed)),
        "source_file",
        f"if({' OR '.join(_validation_rules(feed))}, csv_text, NULL) AS rejected_text",
        *(["layout"] if feed.binds_by_header else []),
    )


def read_feed(reader: DataStreamReader, folder: str, feed: Feed) -> DataFrame:
    """Stream the CSV files under `folder`, validating fields by position in a single projection.

    Each row has the feed's typed columns, `source_file`, and `rejected_text`, which is null for
    valid records. Use `get_accepted_rows` and `get_rejected_records` to split the result.
    """
    fields = [f"`{name}`" for name in feed.schema.names]
    # Spark puts a record's raw text in `_ragged` if and only if its field count is wrong.
    has_wrong_field_count = "_ragged IS NOT NULL"
    if feed.drops_surplus_fields:
        has_wrong_field_count += (
            f" AND size({split_record('_ragged')}) <= {len(fields)}"
        )
    is_rejected = " OR ".join(
        [has_wrong_field_count, *_type_mismatch_conditions(feed, fields).values()]
    )
    return (
        reader.schema(
            schema_of(**dict.fromkeys([*feed.schema.names, "_ragged"], STRING))
        )
        .options(**READER_OPTIONS, columnNameOfCorruptRecord="_ragged")
        .csv(folder)
        .selectExpr(
            *_cast_expressions(feed, fields),
            "_metadata.file_path AS source_file",
            f"if({is_rejected}, coalesce(_ragged, {join_fields(fields)}), NULL) AS rejected_text",
        )
    )


def get_accepted_rows(
    validated_df: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Return the rows that passed validation, with the feed's columns and any `extra_columns`."""
    return validated_df.filter("rejected_text IS NULL").select(
        *feed.schema.names, *extra_columns
    )


def get_rejected_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that failed validation, conforming to `QUARANTINE_SCHEMA`."""
    records_df = validated_df.drop(*feed.schema.names).withColumnRenamed(
        "rejected_text", "csv_text"
    )
    return _with_rejection_reasons(_split_records(records_df.dropna()), feed).select(
        *QUARANTINE_SCHEMA.names
    )


def parse_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the raw records in `csv_text` into typed rows, dropping invalid ones."""
    valid_df = _split_records(records_df).filter(
        f"NOT ({' OR '.join(_validation_rules(feed))})"
    )
    return valid_df.selectExpr(*_cast_expressions(feed, _field_expressions(feed)))


def find_invalid_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the records whose `csv_text` fails validation, with their rejection reasons."""
    return _with_rejection_reasons(
        _split_records(records_df).filter(" OR ".join(_validation_rules(feed))), feed
    )


def _cast_expressions(feed: Feed, fields: Sequence[str]) -> list[str]:
    return [
        f"{feed.dialect.value(field, column.dataType)} AS `{column.name}`"
        for field, column in zip(fields, feed.schema, strict=True)
    ]


def _type_mismatch_conditions(feed: Feed, fields: Sequence[str]) -> dict[int, str]:
    """Map field positions to SQL conditions that match non-null values that fail to cast."""
    dialect = feed.dialect
    return {
        position: f"NOT {dialect.is_null(field)} AND {dialect.value(field, data_type)} IS NULL"
        for position, field in enumerate(fields)
        if (data_type := feed.schema[position].dataType) != STRING
    }


def _split_records(records_df: DataFrame) -> DataFrame:
    # Using explode stops downstream filters from re-splitting the record for each field they test.
    return records_df.selectExpr(
        "*", f"explode(array({split_record('csv_text')})) AS _fields"
    )


def _field_expressions(feed: Feed) -> list[str]:
    index_template = "layout.places[{}]" if feed.binds_by_header else "{}"
    return [
        f"get(_fields, {index_template.format(position)})"
        for position in range(len(feed.schema))
    ]


def _validation_rules(feed: Feed) -> dict[str, str]:
    """Map each failure condition, in priority order, to SQL for its reason, column and value."""
    fields = _field_expressions(feed)
    column_names = feed.schema.names
    expected_count = "layout.width" if feed.binds_by_header else len(fields)
    rules = {f"size(_fields) < {expected_count}": "'too_few_fields', NULL, NULL"}
    if not feed.drops_surplus_fields:
        rules[f"size(_fields) > {expected_count}"] = "'too_many_fields', NULL, NULL"
    for position, condition in _type_mismatch_conditions(feed, fields).items():
        rules[condition] = (
            f"'bad_value', '{column_names[position]}', {fields[position]}"
        )
    return rules


def _with_rejection_reasons(split_df: DataFrame, feed: Feed) -> DataFrame:
    errors_sql = ", ".join(
        f"if({condition}, array({details}), NULL)"
        for condition, details in _validation_rules(feed).items()
    )
    return split_df.selectExpr(
        "*", f"get(array_compact(array({errors_sql})), 0) AS _fault"
    ).selectExpr(
        "* EXCEPT (_fields, _fault)",
        "coalesce(_fault[0], 'bad_quoting') AS reason",
        "bigint(size(_fields)) AS field_count",
        "_fault[1] AS bad_column",
        "_fault[2] AS bad_text",
    )
