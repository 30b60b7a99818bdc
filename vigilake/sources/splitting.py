"""Split CSV text into records in parallel, regardless of file size.

A line feed ends a record unless it is quoted, and a quote opens a field only at the field's start.
A chunk from the middle of a file can therefore be parsed only if its initial parser state is known.
Each chunk is first parsed speculatively from all three states. Chaining the results resolves the
actual states, and each chunk is then split independently. Only records that span chunks are
shuffled.

Records are rows of `source_file`, `record_no` (0 is the header), `piece_no` and `csv_text`. Only
`piece_no`, the chunk index, depends on file and chunk sizes. A blank line counts as a record.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.operators.keys import with_dense_key
from vigilake.session import materialize, ship_library
from vigilake.sources.folders import Folder

CHUNK_BYTES = 4 << 20

# Matches a record and its line feed. Possessive quantifiers avoid stack overflows on long records.
_RECORD_PATTERN = r'(?!\z)(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"?|")*+\n?'
# Prefixes that put the parser in each state: start of field, unquoted field and quoted field.
_PARSER_STATE_PREFIXES = ("", ".", '"')
_BLOCKS_PER_GROUP = 4096


def read_records(
    spark: SparkSession, folder: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the records of the CSV files under `folder`."""

    def read_text(**options: object) -> DataFrame:
        return spark.read.text(folder, recursiveFileLookup=True, **options)

    is_large_file = F.col("_metadata.file_size") > piece_bytes
    source_file_sql = "_metadata.file_path source_file"
    # A small file is a single chunk, so its initial parser state is known.
    records_df = read_text(wholetext=True).filter(~is_large_file)
    without_bom = "trim(LEADING '\ufeff' FROM value)"
    records_df = records_df.selectExpr(
        source_file_sql,
        f"posexplode({_split_records_sql(without_bom)}) AS (record_no, text)",
    )
    records_df = _finished(records_df.withColumn("piece_no", F.lit(0)))
    if (
        Folder(spark, folder).total_bytes() <= piece_bytes
        or read_text().filter(is_large_file).isEmpty()
    ):
        return records_df
    ship_library(spark)
    lines_df = read_text(lineSep="\n").filter(is_large_file)
    lines_df = lines_df.selectExpr(
        source_file_sql, "_metadata.file_block_start", "value"
    )
    schema = "source_file string, block long, part long, text string"
    return records_df.union(
        _chunks_to_records(
            lines_df.mapInArrow(partial(_lines_to_chunks, piece_bytes), schema)
        )
    )


def blocks_to_records(
    blocks_df: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the records of files stored as rows of `source_file`, `block_id` and `csv_text`.

    Block boundaries may fall anywhere. A chunk is at most `piece_bytes`, excluding its last record.
    """
    chars_per_slice = max(piece_bytes // 8, 1)
    slice_starts_sql = f"explode(sequence(1, greatest(length(csv_text), 1), {chars_per_slice})) AS start"
    slices_df = blocks_df.selectExpr("*", slice_starts_sql).selectExpr(
        "source_file",
        "block_id",
        "start",
        f"substr(csv_text, start, {chars_per_slice}) AS text",
    )
    numbered_df = with_dense_key(slices_df, "number").selectExpr(
        "*", f"number DIV {_BLOCKS_PER_GROUP} AS stretch", "octet_length(text) AS size"
    )
    # Compute byte offsets with a two-level prefix sum, so that no task holds a whole file.
    file_running_bytes = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("stretch")
    )
    groups_df = numbered_df.groupBy("source_file", "stretch").agg(
        F.sum("size").alias("size")
    )
    groups_df = groups_df.withColumn(
        "earlier", file_running_bytes - F.col("size")
    ).drop("size")
    group_running_bytes = F.sum("size").over(
        Window.partitionBy("source_file", "stretch").orderBy("number")
    )
    return _chunks_to_records(
        numbered_df.join(groups_df, ["source_file", "stretch"])
        .withColumn("offset", F.col("earlier") + group_running_bytes - F.col("size"))
        .selectExpr(
            "*", f"offset DIV {max(piece_bytes // 2, 1)} AS block", "0L AS part"
        )
        .groupBy("source_file", "block", "part")
        .agg(F.expr(f"{_ordered_concat_sql('number')} AS text"))
    )


def _chunks_to_records(chunks_df: DataFrame) -> DataFrame:
    """Split chunks of `text`, ordered within each file by `block` and `part`, into records."""
    chunk_keys = ["source_file", "block", "part"]
    chunks_df = materialize(chunks_df, "file_pieces")

    def split_chunk_sql(prefix: str) -> str:
        # The sentinel dot ensures the last element is the unterminated remainder, even if empty.
        return _split_records_sql(f"concat({prefix}, text, '.')")

    def is_unterminated_sql(suffix: str) -> str:
        extended_tail = rf"concat(substr(tail, 1, length(tail) - 1), '{suffix}\n.')"
        return f"size({_split_records_sql(extended_tail)}) = 1"

    # Infer the end state from whether a line feed would end the record, directly or after a quote.
    end_state_sql = "CASE WHEN {} THEN 2 WHEN {} THEN 0 ELSE 1 END".format(
        *map(is_unterminated_sql, ("", '"'))
    )
    transitions_df = (
        chunks_df.select(
            "*",
            F.posexplode(F.lit(list(_PARSER_STATE_PREFIXES))).alias("state", "lead_in"),
        )
        .selectExpr("*", f"explode(array({split_chunk_sql('lead_in')})) AS parts")
        .selectExpr("*", "element_at(parts, -1) AS tail")
        .selectExpr(
            *chunk_keys,
            "state",
            f"{end_state_sql} AS end_state",
            "size(parts) - 1 AS ended",
        )
    )
    schema_template_df = chunks_df.selectExpr(
        *chunk_keys, "'' AS lead_in", "0L AS first_record", "0L AS piece_no"
    )
    start_states_df = transitions_df.groupBy("source_file").applyInArrow(
        _resolve_chunk_states, schema_template_df.schema.toNullable()
    )
    ship_library(chunks_df.sparkSession)
    split_df = (
        chunks_df.join(materialize(start_states_df, "piece_starts"), chunk_keys)
        .selectExpr(
            "* EXCEPT (text)", f"explode(array({split_chunk_sql('lead_in')})) AS parts"
        )
        .selectExpr("*", "size(parts) - 1 AS last")
    )
    interior_df = split_df.selectExpr(
        "*", "posexplode(slice(parts, 2, greatest(last - 1, 0))) AS (i, text)"
    )
    prefix_length = "if(i = 0, length(lead_in), 0)"
    fragment_sql = f"substr(parts[i], 1 + {prefix_length}, length(parts[i]) - {prefix_length} - int(i = last))"
    boundary_df = (
        split_df.selectExpr("*", "explode(array_distinct(array(0, last))) AS i")
        .selectExpr(
            "source_file",
            "first_record + i record_no",
            "piece_no",
            f"{fragment_sql} text",
        )
        .filter("text != ''")
        .groupBy("source_file", "record_no")
        .agg(
            F.min("piece_no").alias("piece_no"),
            F.expr(f"{_ordered_concat_sql('piece_no')} AS text"),
        )
    )
    numbered_df = interior_df.withColumn("record_no", F.expr("first_record + i + 1"))
    return _finished(numbered_df).union(_finished(boundary_df))


def _resolve_chunk_states(trials: pa.Table) -> pa.Table:
    """Resolve the initial parser state and first record number of each chunk in one file."""
    trials = trials.sort_by(
        [(name, "ascending") for name in ("block", "part", "state")]
    )
    end_states = trials["end_state"].to_pylist()
    record_counts = trials["ended"].to_pylist()
    row_offsets = range(0, len(trials), len(_PARSER_STATE_PREFIXES))
    chunk_starts = []
    state = 0
    record_no = 0
    for chunk_no, offset in enumerate(row_offsets):
        chunk_starts.append((_PARSER_STATE_PREFIXES[state], record_no, chunk_no))
        state, record_no = (
            end_states[offset + state],
            record_no + record_counts[offset + state],
        )
    resolved = trials.select(["source_file", "block", "part"]).take(list(row_offsets))
    for name, values in zip(
        ("lead_in", "first_record", "piece_no"), zip(*chunk_starts)
    ):
        resolved = resolved.append_column(name, [values])
    return resolved


def _lines_to_chunks(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each input split into chunks, numbered in read order."""
    chunk_counter = count()
    for files, blocks, lines in (batch.columns for batch in batches):
        chunk_ids = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // piece_bytes
        chunk_keys = np.column_stack(
            [files.dictionary_encode().indices, blocks, chunk_ids]
        )
        boundaries = 1 + np.flatnonzero(np.diff(chunk_keys, axis=0).any(axis=1))
        for start, stop in pairwise([0, *boundaries, len(lines)]):
            text = "\n".join(lines[start:stop].to_numpy(zero_copy_only=False)) + "\n"
            columns = [
                files.slice(start, 1),
                blocks.slice(start, 1),
                [next(chunk_counter)],
                [text],
            ]
            yield pa.record_batch(
                columns, names=["source_file", "block", "part", "text"]
            )


def _split_records_sql(text_sql: str) -> str:
    return f"regexp_extract_all({text_sql}, r'{_RECORD_PATTERN}', 0)"


def _ordered_concat_sql(order_by: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_by}, text))).text, '')"


def _finished(records_df: DataFrame) -> DataFrame:
    line_ending_length = r"int(endswith(text, '\n')) + int(endswith(text, '\r\n'))"
    return records_df.selectExpr(
        "source_file",
        "bigint(record_no) AS record_no",
        "bigint(piece_no) AS piece_no",
        f"substr(text, 1, length(text) - ({line_ending_length})) AS csv_text",
    )
