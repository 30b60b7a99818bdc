"""Table writes are atomic and idempotent, and the catalog stays in sync."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest

from tests.tables import frame, collect_sorted_rows
from vigilake.operators.rows import latest_per_key
from vigilake.schemas import BIGINT, STRING, schema_of
from vigilake.sources.folders import Folder
from vigilake.sources.tables import UpsertTable
from vigilake.sources.zones import Warehouse


def test_replace_can_read_from_target_table(spark, zone):
    original = zone.replace("t", spark.range(3))
    zone.replace("t", zone.read("t").filter("id > 0"))
    assert collect_sorted_rows(zone.read("t")) == [(1,), (2,)]
    (superseded,) = zone.table("t").superseded_files()
    assert original.count() == spark.read.parquet(superseded).count() == 3


def test_failed_write_leaves_table_unchanged(spark, zone):
    zone.replace("t", spark.range(2), "first")
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        zone.replace("t", failing_df, "second")
    assert collect_sorted_rows(zone.read("t")) == [(0,), (1,)]
    assert zone.written_by("t", "second") is None

    zone.replace("t", spark.range(1), "second")
    assert collect_sorted_rows(zone.written_by("t", "second")) == [(0,)]
    assert zone.written_by("t", "first") is None


def test_files_without_success_marker_are_ignored(spark, zone):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5).write.options(**no_marker_options).parquet(
        f"{zone.path}/t/000001-replace-run"
    )
    assert not zone.table("t").has("run")
    with pytest.raises(FileNotFoundError):
        zone.read("t")


def test_declared_schema_enforces_column_order_and_types(spark, zone):
    table = zone.table("t", schema_of(name=STRING, n=BIGINT))
    assert table.read().collect() == []
    table.replace(frame(spark, "n int, extra int, name string", [(1, 2, "a")]))
    assert zone.read("t").dtypes == [("name", "string"), ("n", "bigint")]


def test_append_is_idempotent_per_batch(spark, zone):
    table = zone.table("t")
    for label in ("batch_1", "batch_2", "batch_1"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_upserts_survive_compaction_and_replay(spark, zone):
    base_table = zone.table("t", schema_of(k=BIGINT, v=BIGINT, n=BIGINT))
    table = UpsertTable(
        base_table, "k", lambda df: latest_per_key(df, "k", ["v"], "n"), 2
    )
    rng, expected = random.Random(0), {}
    for batch in range(4):
        rows = [(rng.randrange(12), rng.randrange(99), 1) for _ in range(8)]
        for label in (f"batch_{batch}", "batch_0"):
            table.upsert(frame(spark, "k long, v long, n long", rows), label)
        for k, v, _ in rows:
            expected.setdefault(k, []).append(v)
        assert collect_sorted_rows(table.read()) == sorted(
            (k, max(v), len(v)) for k, v in expected.items()
        )
    assert [write.mode for write in base_table.current_writes()] == [
        "replace",
        "append",
    ]


def test_replace_updates_catalog_table_and_view(spark, tmp_path):
    relative_root = os.path.relpath(tmp_path / "it's 100% ours")
    zone = Warehouse(spark, relative_root, "relative_").zone("modeled")
    zone.replace("case", spark.range(2))
    zone.create_view("total", f"SELECT sum(id) AS total FROM {zone.sql_name('case')}")
    assert spark.table(zone.sql_name("total")).first().total == 1
    zone.replace("case", spark.range(4))
    assert spark.table(zone.sql_name("total")).first().total == 6
    zone.replace("case", spark.range(5).selectExpr("id", "'new' AS added"))
    assert spark.table(zone.sql_name("total")).first().total == 10
    assert spark.table(zone.sql_name("case")).columns == ["id", "added"]


def test_replace_does_not_drop_managed_table_with_same_name(spark):
    zone = Warehouse.scratch(spark).zone("modeled")
    spark.range(3).write.saveAsTable(zone.sql_name("t"))
    with pytest.raises(ValueError, match="not an external table"):
        zone.replace("t", spark.range(1))
    assert spark.table(zone.sql_name("t")).count() == 3


def test_append_updates_catalog_table_and_view(spark):
    zone = Warehouse.scratch(spark).zone("modeled")
    zone.replace("t", spark.range(2))
    zone.create_view("total", f"SELECT count(*) AS total FROM {zone.sql_name('t')}")
    for batch, expected in (("first", 5), ("second", 8), ("first", 8)):
        zone.append("t", spark.range(3), batch)
        assert collect_sorted_rows(spark.table(zone.sql_name("total"))) == [(expected,)]


def test_compaction_preserves_rows_and_labels_and_limits_directory_count(spark, zone):
    table = zone.table("t", schema_of(id=BIGINT))
    table.replace(spark.range(1))
    for batch in range(1, 12):
        for label in (f"batch_{batch}", "batch_1"):
            table.append(spark.range(batch, batch + 1, numPartitions=1), label)
        table.compact(batches=2)
        assert len(table.current_writes()) <= 5
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(12)]
    assert len(table.superseded_files()) == len(table.history()) - len(
        table.current_writes()
    )


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names = ["a,b", "it's 100% ours", "year=2018", "{x}"]
    assert (
        Folder(spark, str(tmp_path)).names()
        == Folder(spark, f"{tmp_path}/none").names()
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(Folder(spark, str(tmp_path)).names()) == names


def test_year_partitioning_survives_empty_initial_write_appends_and_compaction(spark):
    zone = Warehouse.scratch(spark).zone("modeled")
    days = [(None,), (date(1018, 1, 1),), (date(2018, 1, 1),), (date(2018, 12, 31),)]
    df = frame(spark, "day date", days)
    table = zone.table("t")
    zone.replace("t", df.limit(0), dated_by="day")
    assert zone.read("t").dtypes == [("day", "date")]
    zone.create_view(
        "recent", f"SELECT day FROM {zone.sql_name('t')} WHERE year_of_day = 2018"
    )
    assert collect_sorted_rows(spark.table(zone.sql_name("recent"))) == []
    for num_batches in (1, 2, 3):
        table.compact(batches=2)
        zone.append("t", df, f"batch_{num_batches}")
        assert collect_sorted_rows(zone.read("t")) == [
            day for day in days for _ in range(num_batches)
        ]
        assert collect_sorted_rows(spark.table(zone.sql_name("recent"))) == sorted(
            days[2:] * num_batches
        )
    assert [write.mode for write in table.current_writes()] == [
        "replace",
        "merge",
        "append",
    ]
    assert spark.read.parquet(*table.superseded_files()).count() == 2 * len(days)
