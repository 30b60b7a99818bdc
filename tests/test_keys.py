"""Tests for dense surrogate keys and dimension tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows
from tests.plans import new_shuffle_bytes, list_shuffle_files
from tests.tables import frame, collect_sorted_rows
from vigilake.models.entities import Entity, Source
from vigilake.operators.audits import check_primary_key, count_keys
from vigilake.operators.keys import extract_dimension, with_dense_key, with_fact_key
from vigilake.plans.append import summarize_append
from vigilake.plans.dimensions import extend_dimension
from vigilake.session import materialize, session_settings


def partitions(spark, num_partitions):
    """Temporarily set the shuffle partition count and disable AQE partition coalescing."""
    return session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@pytest.mark.parametrize("with_key", [with_dense_key, with_fact_key])
@pytest.mark.parametrize("count", [1, 7, 40])
def test_keys_follow_sort_order_regardless_of_partitioning(spark, count, with_key):
    rng = random.Random(count)
    texts = [None, "", "a", "B", "é", "～", "😀"]
    rows = [(rng.choice(texts), rng.choice([None, -1, 5, 2**62])) for _ in range(500)]
    with partitions(spark, count):
        keyed_df = with_key(
            frame(spark, "t string, n long", rows).repartition(5), "id", ["n"]
        )
    sorted_rows = sort_rows([(n, t) for t, n in rows])
    assert collect_sorted_rows(keyed_df) == [
        (i, t, n) for i, (n, t) in enumerate(sorted_rows, 1)
    ]


def test_dense_key_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        F.lit("same").alias("t")
    )
    with partitions(spark, 8):
        keyed_df = with_dense_key(duplicates_df, "id")
    assert collect_sorted_rows(keyed_df, "id") == [(i,) for i in range(1, 8001)]
    assert len(keyed_df.inputFiles()) >= 6


@pytest.mark.parametrize(
    ("report", "stored"), [("id div 2", False), ("id * (id % 3)", True)]
)
def test_fact_key_materializes_only_when_ids_are_skewed(spark, report, stored):
    facts_df = materialize(spark.range(6000).selectExpr(f"{report} AS report"), "facts")
    with partitions(spark, 8):
        keyed_df = with_fact_key(facts_df, "id", ["report"], task_rows=100)
    assert collect_sorted_rows(keyed_df) == [
        (i, *row) for i, row in enumerate(collect_sorted_rows(facts_df), 1)
    ]
    assert set(keyed_df.inputFiles()).isdisjoint(facts_df.inputFiles()) == stored


def test_fact_key_range_lookup_supports_codegen(spark, capsys):
    with_fact_key(spark.range(1000).toDF("report"), "id", ["report"]).explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize("kind", ["long", "string"])
def test_count_keys_returns_exact_counts(spark, kind):
    values = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 64, 64, 2**63 - 1]
    df = frame(spark, "n long", [(value,) for value in values]).select(
        F.col("n").cast(kind)
    )
    assert collect_sorted_rows(count_keys(df, "n")) == [(12, 8)]
    assert collect_sorted_rows(count_keys(df.limit(0), "n")) == [(0, 0)]


def test_append_summary_does_not_shuffle_every_key(spark, zone):
    facts_df = zone.append("facts", spark.range(640_000), "batch")
    zone.record_audit(check_primary_key("facts", facts_df, "id"))
    source = Source("test", (), (Entity("facts", lambda: facts_df, (), key="id"),))
    shuffle_files_before = list_shuffle_files(spark)
    summary_df = summarize_append(source, zone, "batch")
    assert [(row.added_rows, row.distinct_keys) for row in summary_df.collect()] == [
        (640_000, 640_000)
    ]
    assert new_shuffle_bytes(spark, shuffle_files_before) < 640_000


def test_key_generation_handles_empty_input(spark):
    assert with_fact_key(frame(spark, "n long", []), "id", ["n"]).collect() == []
    assert with_dense_key(frame(spark, "t string", []), "id").collect() == []


def test_extend_dimension_preserves_existing_keys_and_single_null_row(spark, zone):
    def make_names_df(*values):
        return frame(spark, "name string", [(value,) for value in values])

    zone.replace("names", extract_dimension(make_names_df("m", None, "m", "x"), "id"))
    for _ in range(2):
        extended_df = extend_dimension(
            zone, "names", make_names_df("a", "a", None, "x", "X"), "id"
        )
        assert collect_sorted_rows(extended_df) == [
            (1, None),
            (2, "m"),
            (3, "x"),
            (4, "X"),
            (5, "a"),
        ]
    assert collect_sorted_rows(zone.read("names")) == collect_sorted_rows(extended_df)
