"""Test resuming failed pipeline runs and reporting row counts per source."""

from __future__ import annotations

import pytest

from tests.tables import frame, collect_sorted_rows
from vigilake.llm.stages import rows_by_source, run_stages


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rows = [(1, "web"), (2, "web"), (2, "web"), (3, "books"), (4, None)]
    frame(spark, "doc_id long, source string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def make_filter_stages(calls, **conditions):
    """Build one filter stage per condition; each appends its name to `calls` when it runs."""

    def make_stage(name):
        def stage(spark, docs, data_dir):
            calls.append(name)
            return docs.filter(conditions[name])

        return name, stage

    return list(map(make_stage, conditions))


def test_resumed_run_skips_completed_stages(zone, corpus_dir):
    calls, is_even = [], "doc_id % 2 = 0"
    failing_stages = make_filter_stages(
        calls, even=is_even, low="assert_true(doc_id < 0, 'disk full') IS NULL"
    )
    with pytest.raises(Exception, match="disk full"):
        run_stages(failing_stages, corpus_dir, zone, "first")
    stages = make_filter_stages(calls, even=is_even, low="doc_id < 3")
    assert (
        collect_sorted_rows(run_stages(stages, corpus_dir, zone, "first")["low"])
        == [(2, "web")] * 2
    )
    assert calls == ["even", "low", "low"]
    run_stages(stages, corpus_dir, zone, "second")
    assert calls[3:] == ["even", "low"]


def test_row_counts_include_fully_filtered_sources(zone, corpus_dir):
    results = run_stages(
        make_filter_stages([], even="doc_id % 2 = 0", nothing="false"), corpus_dir, zone
    )
    counts = rows_by_source(results)
    assert counts.columns == ["source", "documents", "even", "nothing"]
    assert collect_sorted_rows(counts) == [
        (None, 1, 1, 0),
        ("books", 1, 0, 0),
        ("web", 3, 2, 0),
    ]
