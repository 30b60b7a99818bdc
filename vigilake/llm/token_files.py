"""Compact, random-access binary storage for a tokenized corpus.

A store is a directory: `tokens/` contains the token files, and the Parquet table `index/` lists
them with their token counts. Reading the files in name order yields documents in id order. The file
layout is as follows (all values little-endian):

    blocks     `pfor`-encoded blocks of 128 token ids; the last is padded with its final id
    starts     8-byte start offset per block, plus the 8-byte end offset of the last block
    documents  17 bytes per document: id, null flag for the id, and token count
    footer     8 bytes each: block count, document count, and `MAGIC`
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake.llm.arrays import binary_column, lengths_to_offsets, chunk_by_size
from vigilake.llm.files import create_task_file, open_file
from vigilake.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from vigilake.llm.texts import split_batches
from vigilake.llm.tokenizing import TextEncoder
from vigilake.session import ship_library, get_shuffle_partitions
from vigilake.sources.folders import Folder

MAGIC = b"PFORIDS1"

_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("unnamed", "?"), ("length", "<i8")])
_TOKEN_BATCH_SIZE = 1 << 19


class TokenStore:
    """Reads and writes token files under `path`, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        root_dir = Folder(spark, path).path
        self._spark = spark
        self._files = f"{root_dir}/tokens"
        self._index = f"{root_dir}/index"
        ship_library(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        percentile: float = 90,
        file_tokens: int = 1 << 26,
    ) -> None:
        """Tokenize each text in full, append `end_id` and write it. Fails if the store exists.

        `tokenizer_path` is a `tokenizers` JSON file and is only read on the driver. Null or empty
        texts are stored as just `end_id`. Null ids sort first. Rows with duplicate ids are all
        stored, ordered by text hash, and may span tasks. Other columns are ignored. Files roll over
        shortly after `file_tokens` tokens, which bounds the metadata that writers and readers hold
        in memory.
        """
        if not 0 < percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        tokens_dir = self._files
        encoder = self._spark.sparkContext.broadcast(TextEncoder(tokenizer_json))

        def encode_batch(
            batch: pa.RecordBatch,
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            token_ids, offsets = encoder.value.encode(batch["text"])
            return (
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id),
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded_batches = map(encode_batch, split_batches(batches, "text"))
            for file_index, first_batch in enumerate(encoded_batches):
                file_name, stream = create_task_file(tokens_dir, file_index, ".ids")
                with stream:
                    remaining_batches = chain([first_batch], encoded_batches)
                    num_tokens = write_token_file(
                        stream, remaining_batches, percentile, file_tokens
                    )
                yield pa.record_batch({"file": [file_name], "n_tokens": [num_tokens]})

        doc_id = F.col(id_column).cast("long").alias("doc_id")
        # Use the input partition id as the last range key to spread identical rows across tasks.
        (
            docs.select(doc_id, F.col(text_column).alias("text"))
            .withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange("doc_id", "text_hash", "origin")
            .sortWithinPartitions("doc_id", "text_hash")
            .select("doc_id", F.make_valid_utf8("text").alias("text"))
            .mapInArrow(write_partition, "file string, n_tokens long")
            .write.parquet(self._index)
        )

    def index(self) -> DataFrame:
        """Return each `file` with its `n_tokens` and its global token offset, `start`."""
        files_df = self._spark.read.schema("file string, n_tokens long").parquet(
            self._index
        )
        # An unpartitioned window is fine here because there is only one row per file.
        running_total = F.sum("n_tokens").over(Window.orderBy("file"))
        return files_df.withColumn("start", running_total - F.col("n_tokens"))

    def documents(self) -> DataFrame:
        """Decode the files into `doc_id`, `start`, `n_tokens` and `ids`.

        `start` is the document's global token offset. `ids` is a binary column of little-endian
        uint32 token ids, including the end-of-document token.
        """
        tokens_dir = self._files

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with open_file(tokens_dir, entry["file"]) as file:
                    yield from TokenFile(file).documents(entry["start"])

        files_df = self.index().repartition(get_shuffle_partitions(self._spark))
        return files_df.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: float,
    file_tokens: int,
) -> int:
    """Write batches of (document ids, lengths, token ids) and return the number of tokens written.

    Stops consuming `batches` after the batch that brings the token count to `file_tokens` or more.
    """
    block_sizes = []
    doc_entries = []
    pending_ids = np.empty(0, np.uint32)
    num_tokens = 0

    def write_blocks(token_ids: np.ndarray) -> None:
        if len(token_ids):
            padded = np.pad(token_ids, (0, -len(token_ids) % BLOCK_VALUES), "edge")
            data, sizes = encode_blocks(padded, percentile)
            stream.write(data)
            block_sizes.append(sizes)

    for doc_ids, lengths, token_ids in batches:
        fields = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
        doc_entries.append(np.rec.fromarrays(fields, _DOCUMENT_DTYPE))
        token_ids = np.concatenate([pending_ids, token_ids])
        full_blocks, pending_ids = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_VALUES]
        )
        write_blocks(full_blocks)
        num_tokens += int(lengths.sum())
        if num_tokens >= file_tokens:
            break
    write_blocks(pending_ids)

    block_offsets = lengths_to_offsets(np.concatenate(block_sizes))
    doc_table = np.concatenate(doc_entries)
    stream.write(block_offsets.astype("<i8").tobytes() + doc_table.tobytes())
    stream.write(_FOOTER.pack(len(block_offsets) - 1, len(doc_table), MAGIC))
    return num_tokens


class TokenFile:
    """Random-access reader for a single token file. Does not require Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        num_blocks, num_docs, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != MAGIC:
            raise ValueError("this is no finished token file")
        metadata_size = 8 * (num_blocks + 1) + _DOCUMENT_DTYPE.itemsize * num_docs
        metadata = file.read_at(metadata_size, footer_offset - metadata_size)
        self._file = file
        self._starts = np.frombuffer(metadata, "<i8", num_blocks + 1)
        self._documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, offset=self._starts.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range [start, stop), decoding only their blocks."""
        block_offsets = self._starts[
            start // BLOCK_VALUES : (stop - 1) // BLOCK_VALUES + 2
        ]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_VALUES :
        ][: stop - start]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches bounded by token count."""
        offsets = lengths_to_offsets(self._documents["length"])
        for chunk in chunk_by_size(self._documents["length"], _TOKEN_BATCH_SIZE):
            doc_entries = self._documents[chunk]
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_entries["id"].copy(), mask=doc_entries["unnamed"].copy()
                    ),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_column(
                        self.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )
