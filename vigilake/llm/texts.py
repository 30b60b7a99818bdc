"""Word splitting and Arrow UDF helpers for processing text with NumPy in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.arrays import binary_column, to_byte_buffers, chunk_by_size
from vigilake.session import ship_library

# Bytes of text processed at a time, to bound task memory. A longer text is still processed whole.
SLICE_BYTES = 512 << 10
# Larger slice size for operations with fixed per-slice overhead, such as vocabulary lookups.
LONG_SLICE_BYTES = 2 << 20

# Spark's default batch size is 64 MiB, and every worker holds several off-heap copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3584k"


class Words(NamedTuple):
    """Flattened words for a batch of texts, with the start offset of each text."""

    values: pa.Array
    offsets: np.ndarray

    def with_ends(self) -> Words:
        """Append an empty word to each text as an end marker; it never occurs within a text."""
        data, byte_offsets = to_byte_buffers(self.values)
        text_ends = self.offsets[1:]
        values = binary_column(
            data, np.insert(byte_offsets, text_ends, byte_offsets[text_ends])
        )
        return Words(values, self.offsets + np.arange(len(self.offsets)))


def split_words(texts: pa.Array, separators: bytes = b"") -> Words:
    """Split texts on ASCII whitespace and the ASCII `separators`. Null texts yield no words."""
    data, offsets = to_byte_buffers(texts)
    if separators:
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        data = np.frombuffer(data.tobytes().translate(to_spaces), np.uint8)
    trimmed = pc.ascii_trim_whitespace(binary_column(data, offsets).view(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words(
        words.values.view(pa.binary()), words.offsets.to_numpy().astype(np.int64)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `slice_bytes` each, without splitting individual texts."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches based on the byte size of the texts in `column`."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in slice_by_bytes(batch[column], LONG_SLICE_BYTES)
        )


def map_texts(
    spark: SparkSession,
    text_column: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to `text_column` as an Arrow UDF, one size-bounded slice at a time.

    Sets a small Arrow batch size on the session if none is configured.
    """

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()
        return results

    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    ship_library(spark)
    return F.arrow_udf(apply, return_type)(text_column)
