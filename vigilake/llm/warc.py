"""WARC archives stored as seekable Zstandard bundles, with payload deduplication.

An archive is a directory: `bundles/` contains the `.warc.zst` files, and the Parquet table `index/`
maps each record id to its bundle, frame and offset within that frame. Fetching a record reads only
one frame, and multiple tasks can read the same bundle in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vigilake.llm.files import create_task_file, open_file
from vigilake.llm.seekable import SeekableReader, SeekableWriter
from vigilake.llm.texts import split_batches
from vigilake.llm.warc_records import (
    Record,
    build_info_record,
    build_page_record,
    parse_record,
)
from vigilake.session import materialize, ship_library, get_shuffle_partitions
from vigilake.sources.folders import Folder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

# Number of consecutive frames assigned to the same read task.
_CONSECUTIVE_FRAMES = 8


class WebArchive:
    """Reads and writes a WARC archive under `path`, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        root_dir = Folder(spark, path).path
        self._spark = spark
        self._bundles = f"{root_dir}/bundles"
        self._index = f"{root_dir}/index"
        ship_library(spark)

    def write(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row. Fails if the archive exists.

        The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among identical payloads
        of at least `min_revisit_bytes`, the smallest page id (nulls last) gets the response record
        and the others get revisit records. Duplicate rows produce duplicate records with the same
        id. Null or empty URLs become `about:blank`, and spaces and control characters in URLs are
        percent-encoded. Other columns are ignored. A large page is written to its own frame.
        """
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        write_partition = partial(
            _write_bundles,
            folder=self._bundles,
            date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
        )
        index_df = _plan_records(pages_df, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index_df.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return `record_id`, `page_id`, `bundle`, `frame` and `offset` for every page."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def records(self) -> DataFrame:
        """Parse all frames and return the `Record` fields for every page."""
        frames_df = self.index().select("bundle", "frame").distinct()
        return self._read(
            frames_df.withColumn("offsets", F.lit(None).cast("array<long>"))
        )

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Look up records by the `record_id` column, reading only the frames that contain them."""
        locations_df = self.index().join(
            record_ids_df.select("record_id"), "record_id", "semi"
        )
        offsets = F.collect_list("offset").alias("offsets")
        return self._read(locations_df.groupBy("bundle", "frame").agg(offsets))

    def _read(self, frames_df: DataFrame) -> DataFrame:
        frame_group = F.floor(F.col("frame") / _CONSECUTIVE_FRAMES)
        return (
            frames_df.repartition(
                get_shuffle_partitions(self._spark), "bundle", frame_group
            )
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(
                partial(_read_frames, folder=self._bundles),
                from_arrow_schema(_RECORDS_SCHEMA),
            )
        )


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a `record_id` and, for revisits, the response's id as `refers_to`.

    Only digests are aggregated. When few payloads are duplicated, Spark broadcasts their digests
    and the pages are not shuffled.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because the SHA-1 digest stored in records has known collisions.
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _name_based_uuid("page_id", "url", "content"))
    response_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    responses_df = (
        records_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(response_id.alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = records_df.join(
        materialize(responses_df, "repeated_payloads"), "content", "left"
    )
    refers_to = F.nullif("response", "record_id").alias("refers_to")
    return joined_df.select("record_id", "page_id", "url", "payload", refers_to)


def _name_based_uuid(*columns: str) -> Column:
    """Return a version 3 UUID derived from `columns`, so record ids are stable across retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    remaining_batches = split_batches(batches, "payload")
    for file_index, first_batch in enumerate(remaining_batches):
        file_name, stream = create_task_file(folder, file_index, ".warc.zst")
        with stream:
            writer = SeekableWriter(stream, frame_bytes)
            writer.append(build_info_record(file_name, date))
            for batch in chain([first_batch], remaining_batches):
                records = (
                    build_page_record(**page, date=date) for page in batch.to_pylist()
                )
                frames, offsets = zip(*map(writer.append, records))
                locations = [[file_name] * len(batch), frames, offsets]
                yield pa.record_batch(
                    [batch["record_id"], batch["page_id"], *locations], _INDEX_SCHEMA
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    requested_frames = (frame for batch in batches for frame in batch.to_pylist())
    for file_name, frames in groupby(requested_frames, itemgetter("bundle")):
        with open_file(folder, file_name) as file:
            reader = SeekableReader(file)
            for frame in frames:
                records = _parse_frame(reader.frame(frame["frame"]), frame["offsets"])
                yield pa.record_batch(list(zip(*records)), _RECORDS_SCHEMA)


def _parse_frame(content: bytes, offsets: list[int] | None) -> list[Record]:
    """Parse the page records at `offsets`, or all page records in the frame if it is None."""
    if offsets is not None:
        return [parse_record(content, offset)[0] for offset in offsets]
    records, offset = [], 0
    while offset < len(content):
        record, offset = parse_record(content, offset)
        if record:
            records.append(record)
    return records
