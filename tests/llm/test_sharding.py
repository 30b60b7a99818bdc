"""Test that histogram sort produces sorted, balanced shards with contiguous slots.

The query plan must contain a single exchange and no Python UDFs.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from tests.compare import sort_rows
from tests.llm.corpora import read_sample_rows
from tests.tables import frame, collect_sorted_rows
from vigilake.llm.queries import balanced_shards
from vigilake.llm.sharding import shard_by_bytes, write_shards


def assert_balanced(rows, num_shards, tolerance):
    """Assert that slots are contiguous and shard boundaries are close to their target offsets.

    A boundary may deviate by the relative tolerance or half the largest row, whichever is greater.
    """
    sizes, counts = [0] * num_shards, Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row.size
    target_size = sum(sizes) / num_shards
    max_error = max(tolerance * target_size, max(row.size for row in rows) / 2) + 1
    assert all(
        abs(end - n * target_size) <= max_error
        for n, end in enumerate(accumulate(sizes), 1)
    )


def test_hot_key_is_split_by_secondary_sort_key(spark, capsys):
    rng = random.Random(0)
    hosts = ["hot"] * 4 + [None, "", "h", "hot ", "é", "😀", "a,b"]
    rows = [
        (rng.choice(hosts), (n - 900) ** 5, rng.randint(1, 50)) for n in range(3000)
    ]
    df = frame(spark, "key string, place long, size long", rows).selectExpr(
        "*", "'x' AS slot"
    )
    sharded = shard_by_bytes(
        df, ["key", "place"], F.col("size"), shards=7, tolerance=0.01
    )
    sharded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)

    actual = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert [row[:3] for row in actual] == sort_rows(rows)
    assert actual == sorted(actual, key=lambda row: (row.shard, row.slot))
    assert_balanced(actual, 7, 0.01)
    assert max(Counter(row.task for row in actual).values()) < 0.4 * len(rows)


def test_sharding_handles_duplicates_null_sizes_and_empty_input(spark, tmp_path):
    df = frame(
        spark, "id long, size long", [(1, 10**9), (1, 10**9), (None, None), (2, -5)]
    )
    sharded = shard_by_bytes(df, ["id"], F.col("size"), shards=4)
    actual = collect_sorted_rows(
        write_shards(sharded, str(tmp_path / "few")), "id", "shard", "slot"
    )
    assert [row[0] for row in actual] == [None, 1, 1, 2]
    assert (actual[2][1], actual[2][2]) == (actual[1][1], actual[1][2] + 1)
    empty_df = shard_by_bytes(df.limit(0), ["id"], F.col("size"), shards=4)
    assert write_shards(empty_df, str(tmp_path / "none")).collect() == []


def test_sample_shards_are_complete_and_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    actual = balanced_shards(spark, sample_dir).collect()
    expected = [(n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert_balanced(actual, 16, 0.001)
