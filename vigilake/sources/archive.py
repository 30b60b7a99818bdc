"""Archive tables that store delivered CSV files as raw text, one row per record or block."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.operators.rows import union_all
from vigilake.session import materialize, run_concurrently
from vigilake.sources.feeds import Feed, find_invalid_records
from vigilake.sources.folders import Folder
from vigilake.sources.splitting import CHUNK_BYTES, blocks_to_records

# A stream reads each file in a single task, so large files are restored in multiple parts.
RECORDS_PER_PART = 100_000


def get_feed_records(archive: DataFrame, feed: Feed) -> DataFrame:
    """Return the records of one feed, excluding header rows."""
    return archive.filter(F.col("feed") == feed.name).filter("record_no != 0")


def find_rejected_records(archive: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the location and rejection reason of each invalid record, without loading data."""
    rejected_df = union_all(
        find_invalid_records(get_feed_records(archive, feed), feed) for feed in feeds
    )
    return rejected_df.selectExpr("feed", "* EXCEPT (feed, csv_text)")


def unpack_delivery(archive: DataFrame, feeds: Sequence[Feed], folder: str) -> str:
    """Export archived records as a delivery that can be reloaded, and return its `folder`.

    Each feed gets a subfolder of evenly sized CSV files, regardless of the original file layout.
    """
    jobs = {
        feed.name: partial(
            _unpack_feed, archive, feed, _declared_header(feed), f"{folder}/{feed.name}"
        )
        for feed in feeds
    }
    run_concurrently(archive.sparkSession, jobs)
    return folder


def unpack_with_header(archive: DataFrame, feed: Feed, folder: str) -> str:
    """Export one feed to `folder` with its earliest archived header, or else the declared one."""
    headers_df = archive.filter(F.col("feed") == feed.name).filter("record_no = 0")
    header = headers_df.agg(F.min_by("csv_text", "record_id")).first()[
        0
    ] or _declared_header(feed)
    _unpack_feed(archive, feed, header, folder)
    Folder(archive.sparkSession, folder).add_file("header.csv", header.encode())
    return folder


def split_archived_files(
    blocks: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split files archived as blocks into records, keeping their `feed` and `file_name`."""
    keyed_blocks_df = blocks.withColumn("source_file", F.struct("feed", "file_name"))
    return blocks_to_records(keyed_blocks_df, piece_bytes).selectExpr(
        "source_file.*", "* EXCEPT (source_file)"
    )


def restore_files(archive: DataFrame, feed: Feed, folder: str) -> None:
    """Append a feed's records to `folder` as CSV files traceable by `with_original_file_names`."""
    records_df = get_feed_records(archive, feed)
    large_files_df = (
        records_df.groupBy("file_name")
        .agg(F.ceil(F.count("*") / RECORDS_PER_PART).alias("parts"))
        .filter("parts > 1")
    )
    # File names can contain any character, so partition by a sanitized name plus the name's hash.
    partition_key = F.concat_ws(
        "-",
        F.expr("regexp_replace(right(file_name, 100), '[^A-Za-z0-9_.]', '_')"),
        F.expr("pmod(hash(record_id), parts)"),
        F.md5("file_name"),
    )
    partition_window = Window.partitionBy("delivered").orderBy("record_no", "record_id")
    (
        records_df.join(materialize(large_files_df, "long_files"), "file_name", "left")
        .withColumn("delivered", partition_key)
        .select(
            "delivered",
            _csv_lines(
                _declared_header(feed), F.row_number().over(partition_window) == 1
            ),
        )
        .write.partitionBy("delivered")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder)
    )


def with_original_file_names(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the archived `file_name` to rows whose `source_file` was restored from `archive`."""
    file_names_df = (
        archive.select("file_name").distinct().withColumn("_file", F.md5("file_name"))
    )
    file_name_hash = F.right(
        F.split_part("source_file", F.lit("/"), F.lit(-2)), F.lit(32)
    )
    return (
        df.withColumn("_file", file_name_hash)
        .join(file_names_df, "_file", "left")
        .drop("_file")
    )


def _unpack_feed(archive: DataFrame, feed: Feed, header: str, folder: str) -> None:
    is_first_in_partition = F.expr(
        "monotonically_increasing_id() = bigint(spark_partition_id()) << 33"
    )
    records_df = get_feed_records(archive, feed).hint("rebalance", "record_id")
    lines_df = records_df.select(_csv_lines(header, is_first_in_partition))
    lines_df.write.option("maxRecordsPerFile", 0).text(folder)


def _declared_header(feed: Feed) -> str:
    return ",".join(feed.schema.names)


def _csv_lines(header: str, is_first_record: Column) -> Column:
    """Return a record's text, prepending the header row if it is the first record of its file."""
    # Streams skip blank lines, so an empty record is written as one quoted empty field.
    record_text = F.expr("""if(csv_text = '', '""', csv_text)""")
    return F.concat_ws("\n", F.when(is_first_record, header), record_text)
