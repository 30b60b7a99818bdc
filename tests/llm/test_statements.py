"""Check that corpus queries expressible in SQL match the DuckDB reference results."""

from __future__ import annotations

import pytest

from tests.compare import assert_tables_equal
from tests.llm.corpora import run_reference_query
from vigilake.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.benchmark_contamination,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_tables_equal(
        query(spark, sample_dir).toArrow(),
        run_reference_query(query.__name__, sample_dir),
    )
