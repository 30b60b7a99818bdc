"""Edge-case tests for column expressions."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tests.tables import frame
from vigilake.functions import ages, codes, dates, text
from vigilake.functions.csv_fields import join_fields, split_record
from vigilake.functions.literals import sql_array_literal, sql_text
from vigilake.models import faers, vaers
from vigilake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING


def evaluate(spark, ddl, cases, expression):
    """Map each input in `cases` (a value or tuple of values) to the expression's result."""
    df = frame(
        spark, ddl, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    result_df = (
        df.selectExpr(expression)
        if isinstance(expression, str)
        else df.select(expression)
    )
    return dict(zip(cases, (row[0] for row in result_df.collect()), strict=True))


def test_round_age_rounds_half_away_from_zero(spark):
    cases = {
        0.17: 0,
        0.49999999999999994: 0,
        0.5: 1,
        2.5: 3,
        -0.5: -1,
        1e300: None,
        None: None,
    }
    assert evaluate(spark, "x double", cases, ages.round_age("x")) == cases


def test_completed_years_converts_every_unit(spark):
    cases = {
        (7, "DEC"): 70,
        (40, "YR"): 40,
        (40, "yr"): None,
        (40, None): None,
        (None, "YR"): None,
    }
    for unit, units_per_year in {"MON": 12, "WK": 53, "DY": 365, "HR": 8760}.items():
        cases |= {(units_per_year - 1, unit): 0, (units_per_year, unit): 1}
    assert (
        evaluate(spark, "x long, u string", cases, ages.completed_years("x", "u"))
        == cases
    )


def test_age_bands(spark):
    cases = {
        1.9: "infant",
        2.0: "child",
        18.0: "adult",
        65.0: "elderly",
        None: "unknown",
    }
    assert evaluate(spark, "x double", cases, ages.age_band("x")) == cases


def test_yes_no_codes_require_exact_match(spark):
    yes_no_cases = {"Y": True, "N": False, "U": None, "y": None, None: None}
    assert (
        evaluate(spark, "x string", yes_no_cases, codes.parse_yes_no_unknown("x"))
        == yes_no_cases
    )
    flag_cases = {"Y": True, None: False, "N": None, "Y ": None, "": None}
    assert (
        evaluate(spark, "x string", flag_cases, codes.parse_yes_or_blank("x"))
        == flag_cases
    )


def test_in_year_bounds_are_inclusive(spark):
    cases = {date(2018, 1, 1): True, date(2018, 12, 31): True, None: None}
    cases |= {date(2017, 12, 31): False, date(2019, 1, 1): False}
    assert evaluate(spark, "x date", cases, dates.in_year("x", 2018)) == cases


def test_parse_list_items(spark):
    cases = {
        "Flu, flu ;ÉDÈME\r\n\tcold": ["flu", "édème", "\tcold"],
        " None,N/A;": [],
        None: None,
    }
    assert evaluate(spark, "x string", cases, text.parse_list_items("x")) == cases


def test_normalize_name_only_uppercases_ascii_and_trims(spark):
    cases = {
        " . aspirin 0.5. ": "ASPIRIN 0.5",
        "straße é": "STRAßE é",
        "\tx": "\tX",
        "..": "",
    }
    assert evaluate(spark, "x string", cases, text.normalize_name("x")) == cases


@pytest.mark.parametrize(
    ("dialect", "kind", "fitting", "unfit"),
    [
        (vaers.DIALECT, BOOLEAN, {"Y": True, "N": False}, ["y", "true", "Y "]),
        (
            vaers.DIALECT,
            BIGINT,
            {"72": 72, "72.0": 72, "-007": -7, "9223372036854775807.0": 2**63 - 1},
            ["4.5", "72.00", "+1", " 1", "1\n", "1e3", "٣", "9223372036854775808"],
        ),
        (
            vaers.DIALECT,
            DOUBLE,
            {"-0.25": -0.25, "3": 3.0},
            [".5", "5.", "1e3", "NaN", "70 KG"],
        ),
        (
            vaers.DIALECT,
            DATE,
            {
                "1/2/2018": date(2018, 1, 2),
                "02/29/2016": date(2016, 2, 29),
                "12-31-68": date(2068, 12, 31),
                "01-01-69": date(1969, 1, 1),
                "02-29-00": date(2000, 2, 29),
                "2018-03-04": date(2018, 3, 4),
            },
            [
                "02/30/2018",
                "13/01/2018",
                "1/2/18",
                "1-2-18",
                "2018-3-4",
                "2018",
                "1/1/0000",
            ],
        ),
        (
            faers.DIALECT,
            DATE,
            {"1018-03-02": date(1018, 3, 2), "1582-10-10": date(1582, 10, 10)},
            ["1/2/2018", "1500-02-29", "0000-01-01", "2018-01-01T00:00"],
        ),
        (vaers.DIALECT, STRING, {"None": "None", " ": " "}, [""]),
        (faers.DIALECT, STRING, {"NA": "NA", "none": "none"}, ["", "None", "NaN"]),
    ],
)
def test_field_parsing_requires_exact_format(spark, dialect, kind, fitting, unfit):
    cases = fitting | dict.fromkeys(unfit)
    assert evaluate(spark, "x string", cases, dialect.value("x", kind)) == cases


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    records = {
        tuple(
            "".join(rng.choices('a ,"\n\r\\😀', k=rng.randrange(4))) for _ in range(3)
        )
        for _ in range(3000)
    }
    cases = {
        record: list(record)
        for record in [*records, ("x", 'long, "quoted"\n' * 20_000, "")]
    }
    round_trip_expr = split_record(join_fields(["a", "b", "c"]))
    assert (
        evaluate(spark, "a string, b string, c string", cases, round_trip_expr) == cases
    )


def test_sql_literals_round_trip(spark):
    unescaped_text = "it's \\ a\\'b"
    numbers = [0.1, -1e-300, 2 / 3]
    query = f"SELECT {sql_text(unescaped_text)}, {sql_array_literal(numbers, 'DOUBLE')}"
    assert tuple(spark.sql(query).first()) == (unescaped_text, numbers)
