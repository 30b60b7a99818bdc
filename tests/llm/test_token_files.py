"""Check that token files store exactly the tokenizer's IDs. Test texts are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_sample_rows
from tests.tables import frame, collect_sorted_rows
from vigilake.llm import tokenizing
from vigilake.llm.arrays import lengths_to_offsets
from vigilake.llm.pfor import decode_blocks, encode_blocks
from vigilake.llm.queries import tokenized_documents
from vigilake.llm.token_files import TokenStore
from vigilake.session import session_settings


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = np.array(
        [rng.integers(1 << width, size=128) for width in range(33)] * 2, np.uint32
    )
    blocks[33:, ::17] = 2**32 - 1
    for values in (blocks.ravel(), blocks[0], blocks[33]):
        data, sizes = encode_blocks(values, percentile)
        assert (
            decode_blocks(data, lengths_to_offsets(sizes)[:-1]).tolist()
            == values.tolist()
        )


def test_outlier_does_not_increase_block_bit_width():
    values = 1000 + np.arange(128) % 8
    values[5] = 50_000
    header_bytes = 7
    plane_bytes = 3 * 16
    exception_bytes = 1 + 2
    assert encode_blocks(values, 90)[1].tolist() == [
        header_bytes + plane_bytes + exception_bytes
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 60_000)
    rng = random.Random(0)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0 \u2003\u3000sé1.,!'|ж字😀",
        "'ll",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(parts, k=n % 30)) for n in range(600)] for _ in range(6)
    ]
    batches += [[None], EDGE_CASE_TEXTS, [" "]]
    encoder = tokenizing.TextEncoder(Path(tokenizer_path(name)).read_text("utf-8"))
    actual = []
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual += [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(sum(batches, []), tokenizer_path(name))


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 150_000),
        *(generate_text(rng, n) for n in range(80)),
    ]
    rows = [
        (None, "unnamed"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *enumerate(texts),
    ]
    docs = frame(spark, "doc_id long, text string", rng.sample(rows, len(rows)))
    store = TokenStore(spark, str(tmp_path / "some"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(docs.selectExpr("*", "0 AS start"), tokenizer_path(), end_id=70_000)
    assert store.index().count() > 2
    (tmp_path / "some" / "tokens" / "00000000-lost.ids").write_bytes(
        b"left by a lost executor"
    )

    ids = [
        [*row, 70_000]
        for row in reference_token_ids([text for _, text in rows], tokenizer_path())
    ]
    actual = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, ids))
    )

    empty_store = TokenStore(spark, str(tmp_path / "none"))
    empty_store.write(docs.limit(0), tokenizer_path(), end_id=0)
    assert empty_store.documents().collect() == []


def test_duplicate_rows_are_split_across_tasks_and_size_limited_files(spark, tmp_path):
    docs = spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", "'the same' AS text"
    )
    store = TokenStore(spark, str(tmp_path))
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, small_batch_conf):
        store.write(docs, tokenizer_path(), end_id=0, file_tokens=600)
    assert store.index().groupBy().max("n_tokens").first()[0] == 600
    task_sizes = (
        store.index()
        .selectExpr("left(file, 8) AS task", "n_tokens")
        .groupBy("task")
        .sum()
    )
    assert max(size for _, size in task_sizes.collect()) < 3 * 1500
    actual = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [None] * 2000 + list(range(0, 3000, 3))
    assert [row.start for row in actual] == list(range(0, 9000, 3))


def test_sample_checksums_match_reference(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected, start = [], 0
    for doc, ids in zip(
        docs, reference_token_ids([doc["text"] for doc in docs], tokenizer_path())
    ):
        stored_ids = np.array([*ids, 0], "<u4")
        expected.append((doc["doc_id"], start, len(stored_ids), zlib.crc32(stored_ids)))
        start += len(stored_ids)
    assert collect_sorted_rows(tokenized_documents(spark, sample_dir)) == expected
