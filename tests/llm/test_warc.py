"""Test WARC round trips by full scan and lookup. Pages are synthetic; corruption is intentional."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpora import generate_text
from tests.tables import frame, collect_sorted_rows
from vigilake.llm.seekable import SeekableReader
from vigilake.llm.warc import WebArchive
from vigilake.llm.warc_records import build_page_record, parse_record

PAGES_SCHEMA = "page_id long, url string, html string"


def test_edge_case_pages_round_trip(spark, tmp_path):
    rng = random.Random(0)
    archive_dir = tmp_path / "it's 100% ours"
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (n, f"http://example.org/{n}", generate_text(rng, 30)) for n in range(10, 90)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (4, "a b\r\nc: d", nested_warc),
        (3, "é", nested_warc),
    ]
    pages += [
        (None, "unnamed", nested_warc),
        (5, "long", generate_text(rng, 400_000)),
        pages[0],
    ]
    archive = WebArchive(spark, str(archive_dir))
    pages_df = (
        frame(spark, PAGES_SCHEMA, pages).selectExpr("*", "1 AS payload").coalesce(2)
    )
    archive.write(pages_df, min_revisit_bytes=1, frame_bytes=3000, bundle_bytes=1)
    bundles = list(archive_dir.glob("bundles/*"))
    (archive_dir / "bundles" / "00000000-lost.warc.zst").write_bytes(
        b"left by a lost executor"
    )

    records = archive.records().collect()
    by_id = {r.record_id: r for r in records}
    by_page = {r.page_id: r for r in records}
    payloads = {
        r.page_id: by_id[r.refers_to or r.record_id].payload.decode() for r in records
    }
    assert (len(records), payloads) == (
        len(pages),
        {n: html or "" for n, _, html in pages},
    )
    revisits = {
        r.page_id: by_id[r.refers_to].page_id for r in records if r.payload is None
    }
    assert revisits == {4: 3, None: 3}
    assert [by_page[n].url for n in (1, 3, 4)] == [
        "about:blank",
        "é",
        "a%20b%0D%0Ac:%20d",
    ]

    lookup_df = frame(
        spark, "record_id string", [(by_page[n].record_id,) for n in (4, 33, 34)]
    )
    assert collect_sorted_rows(archive.fetch(lookup_df)) == sorted(
        tuple(by_page[n]) for n in (4, 33, 34)
    )

    decoder = zstandard.ZstdDecompressor()
    decompressed = [
        decoder.stream_reader(b.read_bytes(), read_across_frames=True).read()
        for b in bundles
    ]
    assert len(decompressed) > 2
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in decompressed
    )
    assert sum(content.count(b"WARC-Target-URI") for content in decompressed) == len(
        pages
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(frame(spark, PAGES_SCHEMA, []))
    assert archive.records().collect() == []


def test_detects_corrupt_payload_and_missing_seek_table():
    record = build_page_record(
        "<urn:x>", 1, "u", b"payload", None, "2020-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"payload", b"pay1oad"), 0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(record)))
