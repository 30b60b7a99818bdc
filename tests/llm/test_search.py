"""Test top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

from tests.tables import frame, collect_sorted_rows
from vigilake.llm.search import quantize, top_k_search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_blockwise_search_returns_exact_ranking_with_ties_and_edge_cases(spark):
    rng = random.Random(0)
    vectors = {
        n: rng.choices([0, 0, 0, 1, -2], k=rng.randrange(9)) for n in range(-5, 60)
    }
    vectors |= dict.fromkeys(range(60, 90), [1, 1, 1]) | {
        90: [2**62, 2**62],
        91: [-(2**63)],
    }
    rows = [*vectors.items(), (3, vectors[3]), (None, [9]), (95, None), (96, [1, None])]
    df = frame(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'clash' AS score", "0 AS id"
    )

    def score(a, b):
        return max(
            min(sum(x * y for x, y in zip(vectors[a], vectors[b])), 2**63 - 1), -(2**63)
        )

    expected = []
    for query in (n for n in vectors if n % 3 == 0):
        top_k = sorted(
            (-score(query, candidate), candidate)
            for candidate in vectors
            if candidate != query
        )[:7]
        expected += [
            (query, rank, candidate, -neg_score)
            for rank, (neg_score, candidate) in enumerate(top_k, 1)
        ]
    actual = top_k_search(
        df.filter("vec_id % 3 = 0"), df, 7, query_block=9, candidate_block=20
    )
    assert collect_sorted_rows(actual) == expected


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = frame(spark, VECTORS_SCHEMA, [(0, [1]), (1, [0])])
    assert collect_sorted_rows(top_k_search(df, df, 5)) == [(0, 1, 1, 0), (1, 1, 0, 0)]
    assert top_k_search(df, df.limit(0), 5).collect() == []
    assert top_k_search(df.limit(0), df, 5).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.99, -0.001, 1e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = frame(spark, "n long, v array<float>", enumerate(vectors))
    actual = [
        vector for _, vector in collect_sorted_rows(df.select("n", quantize("v", 64)))
    ]
    assert actual == [[63, -1, 2**63 - 1], [], None, None, None, None]
