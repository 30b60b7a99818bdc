"""Test data and helpers for the corpus tests. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vigilake.statements import get_statement

SYLLABLES = {
    "north": ["ka", "rik", "sto", "vel", "brum", "tz"],
    "south": ["ña", "lo", "ció", "que", "mi", "do"],
    "east": ["да", "ни", "вор", "ку", "жи", "ла"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "É é\xa0x\x1cy\x0bz",
    "😀 1 2 3",
    "a\x00b",
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def extract_lowercase_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Lowercase only the ASCII letters in `text` and return all matches of `pattern`."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query over the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(get_statement(name)).to_arrow_table()
