"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay fuzzy hashing.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are
bucketed by fuzzy key, and Hamming distances are verified within each bucket. A bucket emits only
the edges needed to preserve connectivity, rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigilake.llm import golay
from vigilake.llm.arrays import (
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    chunk_by_size,
)
from vigilake.llm.documents import dedup_key, unique_column_name
from vigilake.llm.texts import map_texts, split_words
from vigilake.operators.components import connected_components, min_reachable_nodes
from vigilake.operators.joins import count_by_key, large
from vigilake.session import materialize, ship_library

SHINGLE_SEED = 42

# All masks covering three of a fingerprint's 16 nibbles. Any three differing bits are covered by
# some mask, and at most 4,096 fingerprints can match on the remaining nibbles.
_NIBBLE_MASKS = np.array(
    [
        sum(15 << 4 * nibble for nibble in nibbles)
        for nibbles in combinations(range(16), 3)
    ],
    np.uint64,
).view(np.int64)

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_MEMBER_BATCH_SIZE = 1 << 14
# The duplicates table compresses so well that Spark would otherwise broadcast millions of rows.
_MAX_BROADCAST_ROWS = 250_000


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return all rows with the text column replaced by `fingerprint` and `component_id`.

    The fingerprint is 16 hex digits. Documents are connected when their fingerprints differ in at
    most `max_distance` bits, and `component_id` is the smallest id in the connected component. Null
    texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. `component_id` is null only if every id in the component is null. Existing
    `fingerprint` and `component_id` columns are overwritten.
    """
    fingerprint = _fingerprint(docs, text_column, shingle_words)
    fingerprinted_df = docs.withColumn("fingerprint", fingerprint).drop(
        text_column, "component_id"
    )
    fingerprinted_df = materialize(fingerprinted_df, "fingerprints")
    members_df = fingerprinted_df.select(
        "fingerprint", F.col(id_column).alias("member")
    )
    assignments_df = _assign_components(members_df, max_distance)
    representatives_df = _select_representatives(assignments_df).withColumnRenamed(
        "member", "component_id"
    )
    labels_df = assignments_df.join(large(representatives_df), "component").select(
        "fingerprint", "component_id"
    )
    labeled_df = fingerprinted_df.join(large(labels_df), "fingerprint")
    return labeled_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the full row with the smallest id from each `near_duplicate_groups` group.

    Null ids sort last. Rows with the same id and text are deduplicated. Rows to drop are identified
    by id and hash, so texts are shuffled at most once, and not at all when few rows are dropped.
    """
    member = dedup_key(id_column, text_column)
    key_column = unique_column_name(docs, "member")
    fingerprint = _fingerprint(docs, text_column, shingle_words).alias("fingerprint")
    members_df = materialize(
        docs.select(fingerprint, member.alias("member")), "fingerprints"
    )
    dfs_to_count = {
        "copies": members_df,
        "kept": _select_representatives(_assign_components(members_df, max_distance)),
    }
    duplicates_df = materialize(
        count_by_key(dfs_to_count, ["member"]).filter("copies > kept"), "surplus"
    )
    if duplicates_df.count() > _MAX_BROADCAST_ROWS:
        duplicates_df = large(duplicates_df)
    unique_df = docs.join(
        duplicates_df.select("member").toDF(key_column),
        member == F.col(key_column),
        "anti",
    )
    repeated_keys_df = (
        duplicates_df.filter("kept > 0").select("member").toDF(key_column)
    )
    if repeated_keys_df.isEmpty():
        return unique_df
    exact_duplicates_df = docs.withColumn(key_column, member).join(
        repeated_keys_df, key_column, "semi"
    )
    return unique_df.union(
        exact_duplicates_df.dropDuplicates([key_column]).drop(key_column)
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges (`src`, `dst`) spanning each near-duplicate group of distinct fingerprints.

    Buckets with more than `max_bucket_size` fingerprints are never collected. Their fingerprints
    are rebucketed under 560 finer keys, with at most 4,096 per bucket, which gives the same result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    ship_library(fingerprints_df.sparkSession)
    keyed_df = fingerprints_df.select("fingerprint").mapInArrow(
        _explode_fuzzy_keys, "key long, fingerprint long"
    )
    shared_keys_df = keyed_df.groupBy("key").count().filter("count > 1")
    # Spark estimates one key per fingerprint, but there are actually 37 times as many.
    members_df = materialize(
        keyed_df.join(large(shared_keys_df), "key"), "bucket_members"
    )

    def group_into_buckets(df: DataFrame, *keys: Column | str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.collect_list("fingerprint").alias("all"))
            .select("all")
        )

    is_oversized = F.col("count") > max_bucket_size
    oversized_df = members_df.filter(is_oversized).select("fingerprint").distinct()
    masked_df = oversized_df.withColumn("blank", F.explode(F.lit(_NIBBLE_MASKS)))
    rebucketed_df = group_into_buckets(
        masked_df, "blank", F.expr("fingerprint | blank")
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    candidates_df = group_into_buckets(members_df.filter(~is_oversized), "key").union(
        rebucketed_df
    )
    return candidates_df.mapInArrow(verify, "src long, dst long")


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    widths = widths.repeat(shingle_counts)
    shingle_tokens = words.values.take(
        concat_ranges(concat_ranges(words.offsets[:-1], shingle_counts), widths)
    )
    shingles = pc.binary_join(
        list_column(shingle_tokens, lengths_to_offsets(widths)), b" "
    )
    digests = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(SHINGLE_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(shingles))

    bin_offsets = 256 * offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _fingerprint(docs: DataFrame, text_column: str, shingle_words: int) -> Column:
    compute = partial(fingerprints_of, shingle_words=shingle_words)
    return map_texts(docs.sparkSession, text_column, compute, "long")


def _assign_components(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint`, with its minimum `member` and its `component`."""
    distinct_df = members_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    distinct_df = materialize(distinct_df, "distinct_fingerprints")
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    )
    assignments_df = distinct_df.join(
        large(components_df), F.expr("fingerprint = node"), "left"
    )
    return assignments_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _select_representatives(assignments_df: DataFrame) -> DataFrame:
    return assignments_df.groupBy("component").agg(F.min("member").alias("member"))


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances per bucket and link each member to the first in its component."""
    for batch in batches:
        bucket_sizes = batch["all"].value_lengths().to_numpy()
        for chunk in chunk_by_size(bucket_sizes, _MEMBER_BATCH_SIZE):
            members = batch["all"][chunk].flatten().to_numpy()
            bits = members.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(bucket_sizes[chunk]), bucket_sizes[chunk])
            left, src, dst = np.arange(len(members)), [], []
            for offset in range(1, bucket_sizes[chunk].max() + 1):
                left = left[left + offset < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                src.append(matches)
                dst.append(matches + offset)
            roots = members[
                min_reachable_nodes(len(members), np.hstack(src), np.hstack(dst))
            ]
            edges = np.unique(
                np.column_stack([members, roots])[members != roots], axis=0
            )
            yield pa.record_batch({"src": edges[:, 0], "dst": edges[:, 1]})
