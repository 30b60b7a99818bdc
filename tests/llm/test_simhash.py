"""Test SimHash fingerprints, fuzzy keys and grouping against brute force. Texts are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    extract_lowercase_words,
    generate_text,
    read_sample_rows,
)
from tests.plans import recorded_plans
from tests.tables import frame, collect_sorted_rows
from vigilake.llm import golay, queries, simhash
from vigilake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprints_of,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    words = extract_lowercase_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_match_reference_for_edge_cases_and_long_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c a b c x",
        generate_text(random.Random(0), 70_000),
    ]
    actual = fingerprints_of(pa.array(texts), 3).to_numpy().view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))
    assert fingerprints_of(pa.array([None], pa.string()), 3).to_pylist() == [0]


def test_golay_code_is_perfect():
    codewords = golay.codewords()
    assert np.bitwise_count(codewords[1:]).min() == 7
    assert (
        np.bitwise_count(codewords[golay.home_indices()] ^ np.arange(1 << 23)).max()
        == 3
    )


def test_fingerprints_within_three_bit_flips_share_a_key():
    masks = [
        sum(1 << b for b in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    originals = np.random.default_rng(0).integers(-(2**63), 2**63, len(masks))
    indexed_keys = []
    for fingerprints in (
        originals,
        originals ^ np.array(masks, np.uint64).view(np.int64),
    ):
        keys, key_fingerprints = golay.fuzzy_keys(fingerprints)
        order = np.argsort(fingerprints)
        indexed_keys.append(
            keys << 16 | order[np.searchsorted(fingerprints[order], key_fingerprints)]
        )
    assert len(set(np.intersect1d(*indexed_keys, assume_unique=True) & 0xFFFF)) == len(
        masks
    )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 4096), (3, 3), (1, 3)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, max_distance, max_bucket
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0] * 6
    noise = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3)) for _ in range(360)
    )
    nodes = {(rng.choice(centres) ^ mask) - 2**63 for mask in noise}
    close_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints = frame(spark, "fingerprint long", [(node,) for node in nodes])
    edges = find_near_duplicate_edges(fingerprints, max_distance, max_bucket).collect()
    assert groups(nodes, edges) == groups(nodes, close_pairs)


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in groups(fingerprints, close_pairs).items()
    ]
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == sorted(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rng = random.Random(0)
    long_text, short_text, null_id_text = (
        generate_text(rng, num_words) for num_words in (20_000, 40, 40)
    )
    texts = [
        (5, long_text),
        (3, long_text + " edited"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
    ]
    texts += [(None, null_id_text), (9, None), (8, " "), (7, "same id as another text")]
    docs = frame(
        spark, "doc_id long, text string, leader long", [(*row, 1) for row in texts]
    )
    expected = {
        (3, long_text + " edited"),
        (7, short_text),
        (None, null_id_text),
        (8, " "),
        texts[-1],
    }
    actual = collect_sorted_rows(drop_near_duplicates(docs))
    assert (len(actual), set(actual)) == (5, {(*row, 1) for row in expected})


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, sample_dir, capsys):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    deduplicated = drop_near_duplicates(docs)
    deduplicated.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    component_ids = near_duplicate_groups(docs).select("component_id").distinct()
    assert collect_sorted_rows(deduplicated, "doc_id") == collect_sorted_rows(
        component_ids
    )


def test_duplicate_detection_does_not_broadcast(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "'text ' || id % 20 AS text")
    with recorded_plans() as plans:
        deduplicated = drop_near_duplicates(docs)
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert collect_sorted_rows(deduplicated, "doc_id") == [(n,) for n in range(20)]


def test_duplicates_above_row_limit_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(simhash, "_MAX_BROADCAST_ROWS", 10)
    docs = spark.range(70).selectExpr("id % 60 AS doc_id", "'text ' || id % 20 AS text")
    deduplicated = drop_near_duplicates(docs)
    deduplicated.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(deduplicated, "doc_id") == [(n,) for n in range(20)]


def test_assigning_component_ids_does_not_broadcast(spark, capsys):
    docs = spark.range(60).selectExpr("id AS doc_id", "'text ' || id % 20 AS text")
    grouped = near_duplicate_groups(docs)
    grouped.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(grouped, "doc_id", "component_id") == [
        (n, n % 20) for n in range(60)
    ]
