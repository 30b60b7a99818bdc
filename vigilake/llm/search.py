"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Queries and candidates are each hash-partitioned into blocks of bounded size, and every block pair
is searched independently, so neither side is broadcast or has to fit in memory. Each pair builds an
inverted index of its candidates with one posting list per dimension. For each non-zero query term
it adds the weighted postings to a dense score array, then selects the top k with a partial sort. A
window function merges the per-pair results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from vigilake.session import materialize_concurrently, ship_library

_INT64_LIMITS = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(`scale` * x) for each component, clamped to the range of a long.

    Returns null if the vector is null or contains a null or non-finite component.
    """
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates.

    Vectors contain integers, and shorter vectors are treated as zero-padded. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped,
    as are duplicates. Different vectors with the same query id share one ranking. Scores are
    clamped to the range of a long. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<long>").alias("vector")
        df = df.select(F.col(id_column).cast("long").alias("id"), vector).distinct()
        return df.filter(
            F.isnotnull("id") & F.forall("vector", lambda x: x.isNotNull())
        )

    def assign_block_pairs(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        block_id = F.pmod(F.hash("id", "vector"), F.lit(block_counts[block_column]))
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_column] - 1))
        )
        return df.withColumn(block_column, block_id).withColumn(
            other_block_column, other_block_ids
        )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table.sort_by("id"), k)

    ship_library(queries.sparkSession)
    valid_queries, valid_candidates = materialize_concurrently(
        queries=select_valid_vectors(queries),
        candidates=select_valid_vectors(candidates),
    )
    block_counts = {
        "query_block": valid_queries.count() // query_block + 1,
        "candidate_block": valid_candidates.count() // candidate_block + 1,
    }
    partial_top_k = (
        assign_block_pairs(valid_queries, "query_block", "candidate_block")
        .groupBy(*block_counts)
        .cogroup(
            assign_block_pairs(
                valid_candidates, "candidate_block", "query_block"
            ).groupBy(*block_counts)
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return partial_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches from `candidates`, which must be sorted by id."""
    candidate_ids = candidates["id"].to_numpy()
    postings = _build_postings(candidates)
    max_abs_weight = max(
        (np.abs(values, dtype=float).max() for _, values in postings.values()),
        default=0,
    )
    row_indices, terms, weights = _nonzero_entries(queries)
    offsets = np.searchsorted(row_indices, np.arange(len(queries) + 1))
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, stop in zip(queries["id"].to_numpy(), offsets, offsets[1:]):
        may_overflow = (
            np.abs(weights[start:stop], dtype=float).sum() * max_abs_weight >= 2.0**62
        )
        scores = np.zeros(len(candidate_ids), object if may_overflow else np.int64)
        for term, weight in zip(
            terms[start:stop].tolist(), weights[start:stop].tolist()
        ):
            if term in postings:
                posting_indices, posting_weights = postings[term]
                scores[posting_indices] += np.multiply(
                    posting_weights, weight, dtype=scores.dtype
                )
        if may_overflow:
            scores = np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
                np.int64
            )
        non_self_indices = np.flatnonzero(candidate_ids != query_id)
        top_indices = non_self_indices[_top_k_indices(scores[non_self_indices], k)]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _nonzero_entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every non-zero component, in row order."""
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    nonzero = weights != 0
    return (
        offsets_to_row_indices(lengths_to_offsets(lengths))[nonzero],
        concat_ranges(0, lengths)[nonzero],
        weights[nonzero],
    )


def _build_postings(
    block: pa.Table,
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Build an inverted index mapping each term to its row indices and weights.

    Posting lists that cover most rows are stored as dense arrays, which are smaller and faster to add.
    """
    row_indices, terms, weights = _nonzero_entries(block)
    sort_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[sort_order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(sort_order, starts[1:])):
        if 2 * len(entries) > len(block):
            dense_weights = np.zeros(len(block), np.int64)
            dense_weights[row_indices[entries]] = weights[entries]
            postings[term] = slice(None), dense_weights
        else:
            postings[term] = row_indices[entries], weights[entries]
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
