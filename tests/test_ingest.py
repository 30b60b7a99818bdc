"""Tests for CSV ingestion, using synthetic records that include deliberately malformed ones."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_tables_equal, expected_table
from tests.tables import collect_sorted_rows, make_staging_df, write_tables
from vigilake.models import faers, vaers
from vigilake.operators.repairs import RepairRule
from vigilake.plans.ingest import BadRecordError, reconcile_loads, load_feed
from vigilake.plans.queries import csv_load_infer
from vigilake.schemas import BIGINT, DATE, STRING, schema_of
from vigilake.session import session_settings
from vigilake.sources import archive
from vigilake.sources.feeds import Feed
from vigilake.sources.inference import infer_feed
from vigilake.sources.inputs import read_table
from vigilake.sources.splitting import read_records

VISITS = Feed(
    "visits",
    schema_of(id=BIGINT, day=DATE, note=STRING),
    vaers.DIALECT,
    repairs=(RepairRule("no_note", "note IS NULL", "note", "'none given'"),),
)


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "unix.csv").write_bytes(
        b'ANY,HEADER\n1,1/2/2018,"two\nlines, ""quoted"" \\"\n2,,\n3,1/2/2018\n'
        b'4,1/2/2018,a,b\n5,02/30/2018," x,y"\n'
    )
    (tmp_path / "windows.csv").write_bytes(b"ID,DAY,NOTE\r\n6,01-02-98, spaced \r\n")
    return str(tmp_path)


def test_every_record_is_loaded_or_quarantined(delivery, zone):
    result = load_feed(delivery, VISITS, zone)
    assert collect_sorted_rows(zone.read("visits")) == [
        (1, date(2018, 1, 2), 'two\nlines, "quoted" \\'),
        (2, None, "none given"),
        (6, date(1998, 1, 2), " spaced "),
    ]
    rejected_df = zone.read("visits_rejected")
    assert collect_sorted_rows(
        rejected_df, "reason", "field_count", "bad_column", "bad_text", "csv_text"
    ) == [
        ("bad_value", 3, "day", "02/30/2018", '5,02/30/2018," x,y"'),
        ("too_few_fields", 2, None, None, "3,1/2/2018"),
        ("too_many_fields", 4, None, None, "4,1/2/2018,a,b"),
    ]
    assert all(row.source_file.endswith("/unix.csv") for row in rejected_df.collect())
    assert collect_sorted_rows(zone.read("visits_repaired")) == [
        (2, None, None, ["no_note"])
    ]
    reconciliation_df = reconcile_loads(
        {"visits": result}, "repaired", "null_values", "distinct_ids"
    )
    assert collect_sorted_rows(reconciliation_df) == [("visits", 6, 3, 3, 1, 1, 3)]


def test_records_with_unescaped_quotes_are_loaded_or_quarantined(tmp_path, zone):
    records = ["id,day,note", '1,,5" tall', '2,"a"b,c', '3,,"x"y', "4,,fine"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    result = load_feed(str(tmp_path), VISITS, zone)
    assert collect_sorted_rows(result.rows, "id") == [(1,), (3,), (4,)]
    assert collect_sorted_rows(result.rejected, "reason", "bad_column") == [
        ("bad_value", "day")
    ]


def test_load_is_idempotent(delivery, zone):
    for _ in range(2):
        load_feed(delivery, VISITS, zone)
    assert (zone.read("visits").count(), zone.read("visits_rejected").count()) == (3, 3)


def test_strict_load_fails_on_bad_record_without_writing(delivery, zone):
    with pytest.raises(BadRecordError, match="unix.csv"):
        load_feed(delivery, VISITS, zone, strict=True)
    assert not any(
        zone.table(name).current_writes() for name in ("visits", "visits_rejected")
    )
    assert (
        load_feed(f"{delivery}/windows.csv", VISITS, zone, strict=True).rows.count()
        == 1
    )


def test_schema_inference_scans_all_values(spark, tmp_path, zone):
    records = [
        "ID,Died,Dose (ml),Seen,Code,Recovd,Unused",
        *["1,Y,2,1/2/2018,7,Y,"] * 2000,
    ]
    records += ["2.0,,2.5,01-02-18,7+,N,", "too,short"]
    (tmp_path / "a.csv").write_text("\n".join(records))
    feed = infer_feed(spark, str(tmp_path), "t", vaers.DIALECT, always_text=["recovd"])
    assert feed.schema.simpleString() == (
        "struct<id:bigint,died:boolean,dose_ml_:double,seen:date,"
        "code:string,recovd:string,unused:string>"
    )
    assert load_feed(str(tmp_path), feed, zone).rows.count() == 2001


def test_schema_inference_requires_header(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    with pytest.raises(ValueError, match="need a header"):
        infer_feed(spark, str(tmp_path), "t", vaers.DIALECT)


def test_inferred_and_declared_schemas_load_same_sample_data(spark, sample_dir, zone):
    raw_df = read_table(spark, sample_dir, "vaers_csv")
    csv_dir = archive.unpack_with_header(
        raw_df, vaers.VACCINES, f"{zone.path}/delivery"
    )
    inferred_df = load_feed(
        csv_dir, infer_feed(spark, csv_dir, "t", vaers.DIALECT), zone
    ).rows
    assert_tables_equal(
        inferred_df.toArrow(), expected_table("load_vaers_vaccines", sample_dir)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_inferred_load_uses_column_names_from_source_header(spark, tmp_path, count):
    csv_lines = ["ID,FLAG,SEEN", "1,Y,1/2/2018", "2,,01-03-18"][: count + 1]
    metadata = {"feed": "events", "file_name": "a.csv"}
    records = [
        metadata | {"record_id": n, "record_no": n, "csv_text": line}
        for n, line in enumerate(csv_lines)
    ]
    loaded_df = csv_load_infer(spark, write_tables(tmp_path, {"vaers_csv": records}))
    assert loaded_df.columns == ["id", "flag", "seen"]
    assert (
        collect_sorted_rows(loaded_df)
        == [(1, True, date(2018, 1, 2)), (2, None, date(2018, 1, 3))][:count]
    )


def test_header_mapping_handles_reordered_extra_missing_and_duplicate_columns(
    tmp_path, zone
):
    (tmp_path / "a.csv").write_text(
        'Note,"ID",extra,day\nfirst,1,any,1/2/2018\nx,bad,,\n\n'
    )
    (tmp_path / "b.csv").write_text("id,ID\n2,ignored\n3,4,5")
    (tmp_path / "c.csv").write_text("id,day,note")
    result = load_feed(str(tmp_path), replace(VISITS, binds_by_header=True), zone)
    assert collect_sorted_rows(result.rows) == [
        (1, date(2018, 1, 2), "first"),
        (2, None, "none given"),
    ]
    assert collect_sorted_rows(result.rejected, "reason", "bad_text") == [
        ("bad_value", "bad"),
        ("too_few_fields", None),
        ("too_many_fields", None),
    ]
    header_diffs = [row[1:] for row in collect_sorted_rows(zone.read("visits_headers"))]
    assert header_diffs == [([], ["extra"]), (["day", "note"], []), ([], [])]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_splits_respect_record_boundaries(spark, tmp_path, zone, line_end):
    rng = random.Random(0)
    chunks = ["é", '""', line_end, f"{line_end}9,,looks like a record{line_end}"]
    for name, row_count in {
        "a/visits.csv": 150,
        "b/visits.csv": 150,
        "c/short.csv": 3,
    }.items():
        notes = (
            "".join(rng.choices(chunks, k=rng.randrange(9))) for _ in range(row_count)
        )
        records = ["id,day,note", *(f'{n},,"{note}"' for n, note in enumerate(notes))]
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(line_end.join(records).encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        split_result = load_feed(str(tmp_path), VISITS, zone, piece_bytes=2000)
        chunks = read_records(spark, str(tmp_path), 2000).select(
            "source_file", "piece_no"
        )
    assert chunks.distinct().count() > 12
    assert collect_sorted_rows(split_result.rows) == collect_sorted_rows(
        load_feed(str(tmp_path), VISITS, zone).rows
    )
    assert (split_result.rows.count(), split_result.rejected.count()) == (303, 0)


def test_large_archived_file_is_restored_as_multiple_part_files(
    spark, tmp_path, zone, monkeypatch
):
    monkeypatch.setattr(archive, "RECORDS_PER_PART", 300)
    metadata = {"feed": "outcomes", "file_name": "long.csv", "record_no": 1}
    records = (metadata | {"record_id": n, "csv_text": f"{n},1,DE"} for n in range(900))
    archive.restore_files(
        make_staging_df(spark, "faers_csv", *records), faers.OUTCOMES, str(tmp_path)
    )
    line_counts = [
        len(part.read_text().splitlines()) for part in tmp_path.rglob("part-*")
    ]
    assert line_counts == pytest.approx([300] * 3, rel=0.2)
    loaded_df = load_feed(str(tmp_path), faers.OUTCOMES, zone).rows
    assert collect_sorted_rows(loaded_df, "primaryid") == [(n,) for n in range(900)]
