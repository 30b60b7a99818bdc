"""Test that packing assigns each token once, fills bins efficiently and respects constraints."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import extract_lowercase_words, generate_text, read_sample_rows
from tests.tables import frame, collect_sorted_rows
from vigilake.llm.packing import best_fit, fill_sequences, pack_documents
from vigilake.llm.queries import packed_sequences


def check_contiguous_lengths(chunks, group_col, offset_col):
    """Assert that each group's chunks are contiguous from offset 0 and return the group lengths."""
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == end_offsets[chunk[group_col]]
        end_offsets[chunk[group_col]] += chunk.n_tokens
    return end_offsets


def max_value_count_per_bin(chunks, column):
    return max(
        Counter((c.bin_id, c[column]) for c in chunks if c[column] is not None).values()
    )


@pytest.mark.parametrize("per_source", [1, 3])
def test_best_fit_selects_fullest_compatible_bin(per_source):
    rng = random.Random(0)
    items = [
        (rng.randint(1, 40), rng.choice([1, 1, 2, 4]), 1 << n % 70) for n in range(400)
    ]
    bins = defaultdict(list)
    for item, placement in zip(items, best_fit(items, 100, per_source), strict=True):
        loads = {
            bin_id: sum(size for size, _, _ in contents)
            for bin_id, contents in bins.items()
        }
        candidate_bins = [
            bin_id
            for bin_id, contents in bins.items()
            if loads[bin_id] + item[0] <= 100
            and [source for _, source, _ in contents].count(item[1]) < per_source
            and item[2] not in [cluster for _, _, cluster in contents]
        ]
        best_bin = max(candidate_bins, key=loads.get, default=len(bins))
        assert placement == (best_bin, loads.get(best_bin, 0))
        bins[best_bin].append(item)


def test_packing_handles_edge_cases_with_source_and_cluster_skew(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 60), rng.choice("aabcde"), n * (n % 3 > 0))
        for n in range(600)
    ]
    rows += [(None, 5, None, None), (700, 10_001, "a", 1), (701, 100, None, 2)]
    empty_docs = [(702, 0, "a", 1), (703, None, "a", 1)]
    docs = frame(
        spark,
        "doc_id long, n_tokens int, source string, cluster long",
        rows * 2 + empty_docs,
    )
    docs = docs.selectExpr("*", "'clash' AS pool", "1 AS bin_id")
    plans = [
        pack_documents(docs.repartition(n), 100, 2, pool_pieces=150) for n in (1, 5)
    ]
    chunks = plans[0].collect()
    assert check_contiguous_lengths(chunks, "doc_id", "doc_offset") == {
        row[0]: row[1] for row in rows
    }
    assert max(check_contiguous_lengths(chunks, "bin_id", "bin_offset").values()) == 100
    assert (
        max_value_count_per_bin(chunks, "source"),
        max_value_count_per_bin(chunks, "cluster"),
    ) == (2, 1)
    assert len(chunks) == len(rows) + 100
    assert max(Counter(chunk.bin_id >> 32 for chunk in chunks).values()) < 200
    assert set(map(tuple, chunks)) == set(collect_sorted_rows(plans[1]))


def test_packs_all_sample_tokens_with_high_utilization(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    lengths = {
        doc["doc_id"]: len(extract_lowercase_words(doc["text"])) + 1 for doc in docs
    }
    chunks = packed_sequences(spark, sample_dir).collect()
    assert check_contiguous_lengths(chunks, "doc_id", "doc_offset") == lengths
    assert sum(lengths.values()) >= 0.97 * 2048 * len(
        check_contiguous_lengths(chunks, "bin_id", "bin_offset")
    )


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    # Each synthetic text has a unique source, so only the cluster constraint can separate them.
    rng = random.Random(0)
    text = generate_text(rng, 900)
    reworded = f"{text.rsplit(' ', 1)[0]} other"
    duplicates = [
        text,
        text,
        text.upper(),
        text.replace(" ", "  "),
        f"{text} ka",
        reworded,
    ]
    texts = duplicates + [generate_text(rng, 800) for _ in duplicates]
    rows = [(n, text, f"source {n}") for n, text in enumerate(texts)]
    docs = frame(spark, "doc_id long, text string, source string", rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = packed_sequences(spark, str(tmp_path)).collect()
    assert len(
        {chunk.bin_id for chunk in chunks if chunk.doc_id < len(duplicates)}
    ) == len(duplicates)
    assert len({chunk.bin_id for chunk in chunks}) == len(duplicates)
    lengths = {n: len(text.split()) + 1 for n, text in enumerate(texts)}
    assert check_contiguous_lengths(chunks, "doc_id", "doc_offset") == lengths


def make_tokenized_docs(spark, rows):
    encoded_rows = [
        (n, len(ids), np.array(ids, "<u4").tobytes().hex()) for n, ids in rows
    ]
    return frame(
        spark, "doc_id long, n_tokens long, ids string", encoded_rows
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "unhex(ids) AS ids",
        "'web' AS source",
        "doc_id AS cluster",
    )


def test_filled_sequences_match_packing_plan(spark):
    rng = random.Random(0)
    lengths = {None: 5, 0: 1000, **{n: rng.randint(0, 40) for n in range(1, 60)}}
    tokens = {n: rng.choices(range(2**32), k=length) for n, length in lengths.items()}
    documents = make_tokenized_docs(spark, [*tokens.items()] * 2)
    plan = pack_documents(documents, capacity=64)
    expected = defaultdict(lambda: ([], [], []))
    for chunk in plan.orderBy("bin_offset").collect():
        ids, doc_ids, starts = expected[chunk.bin_id]
        ids += tokens[chunk.doc_id][chunk.doc_offset :][: chunk.n_tokens]
        doc_ids.append(chunk.doc_id)
        starts.append(chunk.bin_offset)
    sequences = fill_sequences(plan, documents).collect()
    assert sum(row.n_tokens for row in sequences) == sum(lengths.values())
    assert expected == {
        row.bin_id: (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.starts)
        for row in sequences
    }
    assert fill_sequences(plan.limit(0), documents.limit(0)).collect() == []


def test_fill_sequences_raises_on_conflicting_tokens_for_same_doc_id(spark):
    documents = make_tokenized_docs(spark, [(7, [1, 2]), (7, [3, 4])])
    with pytest.raises(SparkRuntimeException, match="document 7 has different tokens"):
        fill_sequences(pack_documents(documents), documents).collect()
