"""Strict type casting for CSV fields.

Spark's built-in casts are lenient: they trim spaces and accept `1e3`, `NaN` or a bare year as a
date. Here a field is cast only if it exactly matches its type's pattern, and is otherwise null.

The functions take and return SQL strings. A feed needs hundreds of these expressions, and strings
can be passed to Spark in one call, whereas `Column` objects would need thousands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType

from vigilake.functions.literals import sql_text

_INTEGER_PATTERN = r"-?[0-9]+(\.0)?"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Matches a field and trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


@dataclass(frozen=True)
class DateFormat:
    """A date format: its regex and a SQL template that rewrites `{text}` as year-month-day."""

    form: str
    as_iso: str


ISO_DATE = DateFormat(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "{text}")
SLASHED_DATE = DateFormat(
    r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
    "concat(substr({text}, -4), '-', replace(substring_index({text}, '/', 2), '/', '-'))",
)
# Two-digit years 69-99 map to the 1900s, and 00-68 to the 2000s.
SHORT_DATE = DateFormat(
    r"[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "concat(if(substr({text}, 7) < '69', '20', '19'), substr({text}, 7), '-', left({text}, 5))",
)


@dataclass(frozen=True)
class Dialect:
    """A publisher's date formats and null markers. An empty field is always null."""

    date_styles: tuple[DateFormat, ...] = (ISO_DATE,)
    null_words: tuple[str, ...] = ()

    def is_null(self, field: str) -> str:
        """Return a SQL predicate that is true if a field is missing, empty or a null marker."""
        null_literals = ", ".join(map(sql_text, ("", *self.null_words)))
        return f"({field} IS NULL OR {field} IN ({null_literals}))"

    def value(self, field: str, data_type: DataType) -> str:
        """Return SQL that casts a field to `data_type`, giving null for null or malformed input."""
        match data_type.simpleString():
            case "string":
                return f"if({self.is_null(field)}, NULL, {field})"
            case "boolean":
                return f"CASE {field} WHEN 'Y' THEN true WHEN 'N' THEN false END"
            case "bigint":
                sql_by_pattern = {_INTEGER_PATTERN: f"substring_index({field}, '.', 1)"}
            case "double":
                sql_by_pattern = {_DECIMAL_PATTERN: field}
            case "date":
                sql_by_pattern = {
                    fmt.form: fmt.as_iso.format(text=field) for fmt in self.date_styles
                }
            case other:
                raise ValueError(f"a CSV field cannot have type {other}")
        branches = " ".join(
            rf"WHEN {field} RLIKE r'\A{pattern}\z' THEN {value_sql}"
            for pattern, value_sql in sql_by_pattern.items()
        )
        return f"try_cast(CASE {branches} END AS {data_type.simpleString()})"


def split_record(record: str) -> str:
    """Return SQL that splits a CSV record into a variable-length array of unquoted fields."""
    fields = f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}')"
    unquoted_field = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    parsed_fields = f"transform({fields}, f -> {unquoted_field})"
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def join_fields(fields: Sequence[str]) -> str:
    """Return SQL that joins fields into a CSV record, quoting them where needed."""
    quoted_field = """concat('"', replace(f, '"', '""'), '"')"""
    serialized_field = rf"""if(f RLIKE r'[",\r\n]', {quoted_field}, coalesce(f, ''))"""
    return f"array_join(transform(array({', '.join(fields)}), f -> {serialized_field}), ',')"
