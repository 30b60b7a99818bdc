"""Build input tables for tests. All rows are synthetic, and malformed CSV is intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import sort_rows
from vigilake.operators.rows import create_small_df
from vigilake.schemas import INPUT_TABLES, STAGING_TABLES, SYMPTOM_COLUMNS

TEXTS = [
    "a",
    "A",
    " a",
    "",
    " ",
    "é",
    "～",
    "😀",
    'say "hi"',
    "x,y",
    "two\nlines",
    "cr\r\nlf",
]
TEXTS += ["back\\", "None", "NaN", "N/A"]
DATES = [date(2017, 12, 31), date(2018, 1, 1), date(2018, 3, 2), date(2018, 12, 31)]
DATES += [date(2019, 1, 1), date(2016, 2, 29), date(1969, 7, 20)]
REACTION_TERMS = [
    "Nausea",
    "Nausea",
    "Vomiting",
    "Vomiting",
    "Blindness",
    "nausea",
    "Rash ",
    "Ödem",
    "😀",
]
DRUG_NAMES = [
    "ASPIRIN",
    "aspirin. ",
    "ASPIRN",
    "ASPIRINN",
    "ASPIRÏN",
    "ASPIR",
    "ASPI😀IN",
    " . ",
    "ß",
]
CASE_NUMBERS = ["NOT GIVEN", "N/A", *(f"US-{number}" for number in range(90))]

VALUES_BY_TYPE = {
    "string": TEXTS,
    "date": DATES,
    "boolean": [True, True, False],
    "bigint": [-1, 0, 1, 2, 3],
    "double": [-1.5, 0.0, 2.5, 70.25],
    "timestamp": [datetime(2019, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)],
}
VALUES_BY_COLUMN = {
    "state": ["TX", "TX", "TX", "tx", "CA", "NY"],
    "age_yrs": [
        -0.5,
        0.17,
        0.49999999999999994,
        0.5,
        1.99,
        2.5,
        9.99,
        10.0,
        17.5,
        64.5,
        65.0,
    ],
    "sex": ["F", "F", "M", "M", "U", "UNK", "f"],
    "recovd": ["Y", "Y", "N", "U", "y"],
    "birth_defect": ["Y", "N", "Y "],
    "cur_ill": [
        "Cold, cold ;FLU",
        "None",
        " n/a ",
        "flu\r\nÉdème",
        ",;",
        "\tcold",
        "Unknown",
    ],
    "vax_type": ["FLUX", "HPVX", "MMR", "flux"],
    "vax_name": ["FLU", "HPV", "flu", "ÉBOLA"],
    "vax_manu": ["ACME", "ZETA", "acme", "UNKNOWN MANUFACTURER"],
    "vax_route": ["IM", "UN", "UNK"],
    "vax_site": ["LA", "UN"],
    **dict.fromkeys([*SYMPTOM_COLUMNS, "pt", "indi_pt"], REACTION_TERMS),
    "caseid": range(-5, 90),
    "event_dt": [2018, 201803, 20180302, 20181231],
    "event_dt_num": [*DATES, date(1018, 3, 2), date(2108, 9, 26), date(2019, 8, 29)],
    "auth_num": CASE_NUMBERS,
    "mfr_num": CASE_NUMBERS[:2] * 90 + CASE_NUMBERS,
    "age": [-3, 0, 7, 11, 12, 52, 53, 364, 365, 2607, 8759, 8760],
    "age_cod": ["YR", "DEC", "MON", "WK", "DY", "HR", "yr"],
    "age_grp": ["A", "A", "N", "E"],
    "occr_country": ["US", "US", "US", "us", "GB"],
    "role_cod": ["PS", "SS", "C"],
    "drugname": DRUG_NAMES,
    "prod_ai": ["ASPIRIN", "A\\B", "UNKNOWN", ""],
    "outc_cod": ["DE", "HO", "LT", "DS", "OT", "de"],
}
MALFORMED_FIELDS = [
    "02/30/2018",
    "70 KG",
    "4.5",
    " 1",
    "1e3",
    "y",
    "2018",
    "9223372036854775808",
]
FILE_NAMES = ["first.csv", "_second one+%2F é/.csv", "", "long" * 100]


def frame(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_small_df(spark, list(rows), StructType.fromDDL(ddl))


def make_staging_df(
    spark: SparkSession, table: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    schema = INPUT_TABLES[table]
    assert all(row.keys() <= set(schema.names) for row in rows)
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(df.select(*(columns or ["*"])).collect())


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(
    seed: int = 1, n_reports: int = 150
) -> dict[str, list[dict]]:
    """Generate all input tables from small pools of edge-case values, so collisions are common."""
    rng = random.Random(seed)

    def make_row(table: str, **overrides: object) -> dict:
        values = {}
        for column in INPUT_TABLES[table]:
            pool = (
                VALUES_BY_COLUMN.get(column.name)
                or VALUES_BY_TYPE[column.dataType.simpleString()]
            )
            required = column.name in (
                "caseid",
                "caseversion",
                "drug_seq",
                "revised_at",
            )
            values[column.name] = (
                rng.choice(pool) if required or rng.random() > 0.15 else None
            )
        return values | overrides

    def sample_report_id() -> int:
        return 7 if rng.random() < 0.1 else rng.randrange(n_reports + 20)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    tables = {"csv_files": []}
    for table, schema in STAGING_TABLES.items():
        key = schema.names[0]
        if table in ("vaers_events", "faers_demographics"):
            tables[table] = [
                make_row(table, **{key: i})
                for i in rng.sample(range(n_reports), n_reports)
            ]
        else:
            child_rows = [
                make_row(table, **{key: sample_report_id()})
                for _ in range(2 * n_reports)
            ]
            tables[table] = add_duplicates(child_rows)
    tables["vaers_revisions"] = add_duplicates(
        [
            make_row(
                "vaers_revisions",
                revision_id=i,
                vaers_id=sample_report_id(),
                withdrawn=i % 4 == 0,
            )
            for i in range(n_reports)
        ]
    )

    for table, schema in STAGING_TABLES.items():
        source, feed = table.split("_")
        archive = tables.setdefault(f"{source}_csv", [])
        null_key_rows = [make_row(table, **{schema.names[0]: None}) for _ in range(5)]
        texts = [
            _csv_record(r, source, rng)
            for r in add_duplicates(tables[table]) + null_key_rows
        ]
        records = [
            (feed, FILE_NAMES[0], 0, ",".join(schema.names).upper()),
            ("other", "x", 1, "1"),
        ]
        records += [
            (feed, rng.choice(FILE_NAMES), record_number, text)
            for record_number, text in enumerate([*texts, "", " ", '""', "#"], 1)
        ]
        for record in records:
            archive.append(
                dict(zip(INPUT_TABLES["vaers_csv"].names, (len(archive), *record)))
            )
        text, blocks = (
            "\n".join([records[0][3], *(r[3] for r in records[2:])]),
            tables["csv_files"],
        )
        for start in range(0, len(text), 500):
            block = (len(blocks), feed, "all.csv", text[start : start + 500])
            blocks.append(dict(zip(INPUT_TABLES["csv_files"].names, block)))
    return tables


def _csv_record(row: Mapping[str, object], source: str, rng: random.Random) -> str:
    """Serialize a row as CSV in a random mix of its source's formats, sometimes corrupting it."""

    def format_field(value: object) -> str:
        match value:
            case None:
                return rng.choice(["", "None", "NaN"]) if source == "faers" else ""
            case bool():
                return "Y" if value else "N"
            case int():
                return rng.choice([f"{value}", f"{value}.0"])
            case date() if source == "vaers":
                unpadded = f"{value.month}/{value.day}/{value.year}"
                return rng.choice(
                    [f"{value}", f"{value:%m/%d/%Y}", f"{value:%m-%d-%y}", unpadded]
                )
        return str(value)

    fields = [format_field(value) for value in row.values()]
    match rng.randrange(20):
        case 0:
            fields.pop()
        case 1:
            fields += rng.choices(TEXTS, k=rng.randint(1, 3))
        case 2 | 3:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    return ",".join(
        (
            '"' + f.replace('"', '""') + '"'
            if set(f) & set(',"\r\n') or rng.random() < 0.1
            else f
        )
        for f in fields
    )
