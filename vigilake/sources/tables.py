"""Parquet tables with atomic writes that are safe to interrupt and retry.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here every write goes
to a new numbered subfolder instead, and is committed only once Spark writes its `_SUCCESS` marker:

    patient/000001-replace-<label>/    superseded
    patient/000002-replace-<label>/    current
    patient/000003-replace-<label>/    no marker: uncommitted, so ignored

The label identifies the run or batch that wrote the folder, so a restart can detect committed
writes. The modes are `replace`, `append` and `merge`, a compaction that supersedes all earlier
writes starting at the number in its label. Nothing is ever deleted, and a table supports only one
writer at a time.

Event tables can partition each write by year, for example `year_of_onset_date=2018/`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.operators.rows import conform_to_schema, create_small_df
from vigilake.session import new_run_id
from vigilake.sources.folders import Folder

_WRITE_DIR_PATTERN = re.compile(r"([0-9]+)-(replace|append|merge)-([\w.-]+)", re.ASCII)
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_YEAR_PARTITION_PATTERN = re.compile(r"year_of_(\w+)=.+")
# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def year_partition_column(date_column: str) -> str:
    """Return the name of the year partition column derived from `date_column`."""
    return f"year_of_{date_column}"


class TableWrite(NamedTuple):
    """A single write to a table, stored in its own subfolder."""

    number: int
    mode: str
    label: str

    @property
    def folder_name(self) -> str:
        return f"{self.number:06d}-{self.mode}-{self.label}"

    @property
    def first_covered(self) -> int:
        """The number of the earliest write whose rows are included in this one."""
        return (
            int(self.label.removeprefix("from-"))
            if self.mode == "merge"
            else self.number
        )


class Table:
    """A Parquet table consisting of the latest committed `replace` write and all later appends.

    With a declared `schema`, rows are cast to it on write, and the table reads as empty
    until its first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def replace(
        self, df: DataFrame, label: str | None = None, dated_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from it, and return the stored rows.

        If `dated_by` names a date column, this write and later appends are partitioned by its
        year and sorted by it within each file.
        """
        return self._write(df, "replace", label or new_run_id(), dated_by)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless its `label` is already committed, and return the stored batch."""
        if existing_writes := self._finished_under(label):
            return self.read(existing_writes)
        return self._write(df, "append", label, self.dated_by())

    def batch(self, label: str) -> DataFrame:
        """Return the rows that were written under `label`."""
        return self.read(self._finished_under(label))

    def compact(self, batches: int = 32) -> None:
        """Compact the appended batches into one folder once there are at least `batches` of them.

        An earlier merge is included only when at least as many writes have followed it as it
        covers, which keeps write amplification logarithmic.
        """
        current = self.current_writes()
        writes_to_merge = [write for write in current if write.mode == "append"]
        if len(writes_to_merge) < batches:
            return
        for prior_merge in (
            write for write in reversed(current) if write.mode == "merge"
        ):
            if (
                prior_merge.number - prior_merge.first_covered
                > writes_to_merge[-1].number - prior_merge.number
            ):
                break
            writes_to_merge.insert(0, prior_merge)
        self._write(
            self.read(writes_to_merge),
            "merge",
            f"from-{writes_to_merge[0].first_covered}",
            self.dated_by(),
        )

    def dated_by(self) -> str | None:
        """Return the date column used for year partitioning, or None if unpartitioned."""
        current = self.current_writes()
        names = (
            Folder(self.spark, self.location(current[-1])).names() if current else []
        )
        return next(
            (
                match[1]
                for match in map(_YEAR_PARTITION_PATTERN.fullmatch, names)
                if match
            ),
            None,
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has ever been committed."""
        return bool(self._finished_under(label))

    def history(self) -> list[TableWrite]:
        """Return all committed writes, oldest first."""
        return list(filter(self._finished, self._writes()))

    def current_writes(self, before: TableWrite | None = None) -> list[TableWrite]:
        """Return the writes in the current table version, or the one just `before` a write."""
        candidates = [
            write for write in self._writes() if before is None or write < before
        ]
        current = []
        for write in reversed(candidates):
            if (
                current and write.number >= current[-1].first_covered
            ) or not self._finished(write):
                continue
            current.append(write)
            if write.mode == "replace":
                break
        return current[::-1]

    def superseded_files(self) -> list[str]:
        """Return glob patterns for the data files that a later write has made obsolete.

        A retention job may delete these. The folders and their markers must be kept, as they
        record which batches have been applied.
        """
        current = self.current_writes()
        obsolete = (
            w
            for w in self._writes()
            if current and w < current[-1] and w not in current
        )
        return [
            self.location(write) + "/{part-*,year_of_*/part-*}" for write in obsolete
        ]

    def current_location(self) -> str:
        """Return a single path or glob for all current folders, as a catalog table requires."""
        names = ",".join(write.folder_name for write in self.current_writes())
        return f"{self._folder.path}/" + (f"{{{names}}}" if "," in names else names)

    def location(self, write: TableWrite) -> str:
        """Return the folder that contains the Parquet files of one write."""
        return f"{self._folder.path}/{write.folder_name}"

    def read(self, writes: list[TableWrite] | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given writes, unaffected by later writes."""
        writes = self.current_writes() if writes is None else writes
        if writes:
            return self._scan(writes, self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"no finished table at {self._folder.path}")
        return create_small_df(self.spark, [], self._schema)

    def _scan(self, writes: list[TableWrite], schema: StructType | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self.location, writes), recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, mode: str, label: str, dated_by: str | None
    ) -> DataFrame:
        write = TableWrite(
            max((w.number for w in self._writes()), default=0) + 1, mode, label
        )
        if not _WRITE_DIR_PATTERN.fullmatch(write.folder_name):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self._schema:
            df = conform_to_schema(df, self._schema)
        if dated_by:
            _write_partitioned_by_year(df, dated_by, self.location(write))
        else:
            df.write.option(_SUCCESS_MARKER_OPTION, "true").parquet(
                self.location(write)
            )
        return self._scan([write], df.schema)

    def _writes(self) -> list[TableWrite]:
        matches = filter(None, map(_WRITE_DIR_PATTERN.fullmatch, self._folder.names()))
        return sorted(
            TableWrite(int(match[1]), match[2], match[3]) for match in matches
        )

    def _finished_under(self, label: str) -> list[TableWrite]:
        return [
            write
            for write in self._writes()
            if write.label == label and self._finished(write)
        ]

    def _finished(self, write: TableWrite) -> bool:
        return self._folder.holds(f"{write.folder_name}/_SUCCESS")


class UpsertTable:
    """A merge-on-read table with one row per non-null key. Upsert cost scales with batch size.

    Batches are appended, then merged with the base rows on read. `combine` reduces the rows of
    each key to one, and must be associative and commutative. The whole table is rewritten only
    once every `compact_after` batches.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ) -> None:
        self.table = table
        self._key = key
        self._combine = combine
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert a batch into the table unless its `label` is already committed."""
        self.table.append(self._combine(df), label)
        if len(self.table.current_writes()) > self._compact_after:
            self.compact()

    def compact(self) -> DataFrame:
        """Rewrite the table with all pending batches merged in, and return it."""
        return self.table.replace(self.read())

    def read(self) -> DataFrame:
        """Return one row per key."""
        return self._merged(self.table.current_writes(), ["*"])

    def change(
        self, batch: TableWrite, columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for a batch's keys before and after the batch was applied.

        `columns` must include those that `combine` needs.
        """
        batch_df = self.table.read([batch]).selectExpr(*columns)
        previous_snapshot_df = self._merged(
            self.table.current_writes(before=batch), columns
        )
        before_df = previous_snapshot_df.join(batch_df, self._key, "left_semi")
        return before_df, self._combine(batch_df.unionByName(before_df))

    def _merged(self, writes: list[TableWrite], columns: Sequence[str]) -> DataFrame:
        """Merge the appended batches into the base rows, combining only the affected keys."""
        base_df = self.table.read(
            [w for w in writes if w.mode == "replace"]
        ).selectExpr(*columns)
        pending_writes = [write for write in writes if write.mode == "append"]
        if not pending_writes:
            return base_df
        changes_df = self.table.read(pending_writes).selectExpr(*columns)
        matched_df = base_df.join(changes_df, self._key, "left_semi")
        unmatched_df = base_df.join(changes_df, self._key, "left_anti")
        merged_df = unmatched_df.unionByName(
            self._combine(changes_df.unionByName(matched_df))
        )
        return merged_df.selectExpr(*base_df.columns)


def _write_partitioned_by_year(df: DataFrame, date_column: str, path: str) -> None:
    year_column = year_partition_column(date_column)
    # Write an empty file first, so that an empty write still records its schema and partitioning.
    df.limit(0).write.parquet(f"{path}/{year_column}={_NULL_PARTITION}")
    sorted_df = df.withColumn(year_column, F.year(date_column)).sortWithinPartitions(
        year_column, date_column
    )
    sorted_df.write.option(_SUCCESS_MARKER_OPTION, "true").parquet(
        path, "append", partitionBy=year_column
    )
