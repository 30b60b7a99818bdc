"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The chunks are hash-partitioned into pools of bounded size, which avoids skew from
a dominant source or cluster, and each pool is packed independently, longest chunk first. Text is
never shuffled: the result is a plan with each chunk's document, token range and bin position.
`fill_sequences` applies the plan to token ids.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import large
from vigilake.session import materialize, ship_library

_ID_BYTES = 4


@dataclass(slots=True)
class _Bin:
    """Bitmasks of a bin's sources and clusters. `sources[n]` marks sources with more than n chunks."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.clusters |= cluster_bit
        source_count = sum(1 for mask in self.sources if mask & source_bit)
        self.sources[source_count] |= source_bit


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 3,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    source_column: str = "source",
    cluster_column: str = "cluster",
    pool_pieces: int = 4096,
) -> DataFrame:
    """Pack all tokens of `docs` into bins of `capacity` tokens and return one row per chunk.

    A bin holds at most one chunk per duplicate cluster and `max_per_source` chunks per source. The
    output columns are `doc_id`, `source`, `cluster`, `doc_offset` (the chunk's token offset in its
    document), `n_tokens`, `bin_id` (unique but not consecutive) and `bin_offset`.

    A null source or cluster is unconstrained, and a null id is treated as a regular id. Documents
    whose length is null or below 1 produce no chunks. Rows are deduplicated on the four input
    columns. Ties are broken by id for chunks and by creation order for bins, so the plan is
    independent of the input partitioning. Other columns are ignored.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and per_source must be positive")
    projected = docs.select(
        id_column, source_column, cluster_column, F.col(length_column).cast("long")
    )
    doc_sizes = materialize(
        projected.toDF("doc_id", "source", "cluster", "length").distinct(), "sizes"
    )
    chunk_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(capacity)
    )
    chunks = (
        doc_sizes.filter("length > 0")
        .withColumn("doc_offset", F.explode(chunk_offsets))
        .withColumn("n_tokens", F.least(F.lit(capacity), F.expr("length - doc_offset")))
        .drop("length")
    )
    sort_keys = [("n_tokens", "descending")] + [
        (name, "ascending") for name in chunks.columns[:-1]
    ]

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(sort_keys)
        items = zip(
            pool["n_tokens"].to_pylist(),
            _encode_bitmasks(pool["source"]),
            _encode_bitmasks(pool["cluster"]),
        )
        bin_indices, offsets = zip(*best_fit(items, capacity, max_per_source))
        base_bin_id = pool["pool"][0].as_py() << 32
        assignments = pool.drop_columns("pool").append_column(
            "bin_id", [[base_bin_id + i for i in bin_indices]]
        )
        return assignments.append_column("bin_offset", [offsets])

    ship_library(docs.sparkSession)
    num_pools = chunks.count() // pool_pieces + 1
    bin_columns = dict.fromkeys(("bin_id", "bin_offset"), F.lit(None).cast("long"))
    return (
        chunks.withColumn("pool", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, chunks.withColumns(bin_columns).schema)
    )


def fill_sequences(plan: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per bin of a plan: `bin_id`, `n_tokens`, `ids`, `doc_ids` and `starts`.

    `documents` has `doc_id` and binary `ids`, as returned by `TokenStore.documents`, and the plan
    must be built from their lengths. `starts` holds each chunk's offset, for attention masks.
    Duplicate rows count once, and a null id is treated as a regular id. Conflicting tokens for the
    same id raise an error, since the plan's reference to that document would be ambiguous.
    """
    validated_ids = F.when(
        F.min("ids").eqNullSafe(F.max("ids")), F.min("ids")
    ).otherwise(
        F.raise_error(
            F.format_string("document %s has different tokens in two rows", "doc_id")
        )
    )
    doc_tokens = documents.groupBy("doc_id").agg(validated_ids.alias("ids"))
    chunk = F.struct("doc_offset", "n_tokens", "bin_id", "bin_offset")
    # Group chunks before the join so a long document is copied once rather than once per chunk.
    chunks_by_doc = plan.groupBy(F.col("doc_id").alias("owner")).agg(
        F.collect_list(chunk).alias("cuts")
    )
    chunk_tokens = F.expr(
        f"substring(ids, doc_offset * {_ID_BYTES} + 1, n_tokens * {_ID_BYTES}) AS ids"
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", chunk_tokens))
    )
    return (
        doc_tokens.join(large(chunks_by_doc), F.expr("doc_id <=> owner"))
        .select("doc_id", "ids", F.inline("cuts"))
        .groupBy("bin_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "bin_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (so_far, piece) -> so_far || piece) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.bin_offset AS starts",
        )
    )


def best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each (size, source bit, cluster bit) item.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and scans forward until one satisfies the source and cluster constraints.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_bit, cluster_bit in items:
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            if bins[open_bins[i][1]].admits(source_bit, cluster_bit):
                remaining, bin_index = open_bins.pop(i)
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_index].add(source_bit, cluster_bit)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def _encode_bitmasks(column: pa.ChunkedArray) -> Iterator[int]:
    """Encode each distinct value as a one-hot bitmask, and nulls as 0."""
    codes = column.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)
