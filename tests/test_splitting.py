"""CSV parsing is independent of split boundaries. Records are synthetic, some deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.tables import collect_sorted_rows, make_staging_df
from vigilake.models import vaers
from vigilake.plans.ingest import load_feed
from vigilake.plans.queries import split_csv_files
from vigilake.schemas import BIGINT, STRING, schema_of
from vigilake.session import session_settings
from vigilake.sources.archive import split_archived_files
from vigilake.sources.feeds import Feed

NOTES = Feed("notes", schema_of(id=BIGINT, first=STRING, second=STRING), vaers.DIALECT)
EDGE_CASE_FIELDS = [
    '5" tall',
    'a""',
    '""',
    '"""x"",""y"""',
    '"é\r\n9,a,b\n\n"',
    '",\n"""',
    "",
    "😀 plain",
]


def generate_edge_case_records(count):
    rng = random.Random(0)
    field_counts = rng.choices([1, 2, 2, 2, 3], k=count)
    records = [
        ",".join([str(n), *rng.choices(EDGE_CASE_FIELDS, k=k)])
        for n, k in enumerate(field_counts)
    ]
    records[5::20] = [""] * len(records[5::20])
    records = ["id,first,second", '0,long,"' + "line\n" * 200 + '"', *records]
    return (
        records,
        "".join(record + rng.choice(["\n", "\r\n"]) for record in records).rstrip(),
    )


def test_split_and_unsplit_loads_accept_and_reject_same_rows(spark, tmp_path, zone):
    records, text = generate_edge_case_records(400)
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    unsplit = load_feed(str(tmp_path), NOTES, zone)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "450"}):
        split = load_feed(str(tmp_path), NOTES, zone, piece_bytes=60)
    assert collect_sorted_rows(split.rows) == collect_sorted_rows(unsplit.rows)
    assert collect_sorted_rows(split.rejected) == collect_sorted_rows(unsplit.rejected)

    parsed = list(csv.reader(io.StringIO(text, newline="")))[1:]
    valid = {(int(r[0]), r[1] or None, r[2] or None) for r in parsed if len(r) == 3}
    assert set(collect_sorted_rows(unsplit.rows)) == valid
    malformed = [
        (record,) for record, fields in zip(records[1:], parsed) if len(fields) != 3
    ]
    assert collect_sorted_rows(unsplit.rejected, "csv_text") == sorted(malformed)


@pytest.mark.parametrize("piece_bytes", [1, 90])
def test_splitting_handles_arbitrary_block_boundaries(spark, piece_bytes):
    records, text = generate_edge_case_records(150)
    offsets = [0, *sorted(random.Random(0).choices(range(len(text)), k=60)), len(text)]
    blocks = [
        {
            "block_id": 9 * index + len(feed),
            "feed": feed,
            "file_name": "a",
            "csv_text": text[start:end],
        }
        for feed in ("one", "other")
        for index, (start, end) in enumerate(pairwise(offsets))
    ]
    actual = collect_sorted_rows(
        split_archived_files(
            make_staging_df(spark, "csv_files", *blocks[::-1]), piece_bytes
        )
    )
    assert [(row[2], row[4]) for row in actual] == list(enumerate(records)) * 2
    sizes_by_chunk = defaultdict(list)
    for feed, _, _, piece_no, record in actual:
        sizes_by_chunk[feed, piece_no].append(len(record.encode()) + 1)
    assert list(sizes_by_chunk) == sorted(sizes_by_chunk)
    assert all(
        sum(record_sizes[:-1]) <= piece_bytes
        for record_sizes in sizes_by_chunk.values()
    )


def test_split_sample_files_match_stdlib_csv_reader(spark, sample_dir, empty_dir):
    files = defaultdict(str)
    for block in (
        pq.read_table(f"{sample_dir}/csv_files.parquet").sort_by("block_id").to_pylist()
    ):
        files[block["feed"], block["file_name"]] += block["csv_text"]
    expected = [
        (*file_key, record_no, [field or None for field in fields or [""]])
        for file_key, text in sorted(files.items())
        for record_no, fields in enumerate(csv.reader(io.StringIO(text, newline="")))
        if record_no
    ]
    assert (
        collect_sorted_rows(split_csv_files(spark, sample_dir).drop("piece_no"))
        == expected
    )
    assert split_csv_files(spark, empty_dir).collect() == []
