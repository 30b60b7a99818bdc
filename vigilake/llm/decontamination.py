"""Detect corpus passages that overlap with benchmark items.

Both sides are winnowed and joined on their fingerprints. Each hit is then extended in both
directions by comparing the actual words, so hash collisions cannot affect the result. A bitmap of
bounded size filters out nearly all corpus fingerprints before the join, and the benchmark may be
of any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.arrays import struct_column
from vigilake.llm.documents import dedup_key, unique_column_name
from vigilake.llm.texts import map_texts
from vigilake.llm.winnowing import (
    SEEDS_SCHEMA,
    normalized_words,
    extract_seeds,
    winnowing_span,
)
from vigilake.session import materialize

# The bitmap has 32 words of 64 bits per benchmark fingerprint, up to 32 MiB.
_WORDS_PER_FINGERPRINT = 32
_MAX_BITMAP_WORDS = 1 << 22


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window: int = 13,
    min_percent: int = 5,
    max_contexts: int = 32,
) -> DataFrame:
    """Return every row of `docs` with its text replaced by metrics of its overlap with `items`.

    `items` has `item_id` and `text`. Words are runs of letters, digits and non-ASCII characters,
    with A to Z lowercased. A match is any `window` consecutive words of an item, or the whole of a
    shorter item. The new columns are `n_words`; `spans`, the maximal ranges `[start, stop)` of
    matched words; `n_hit`, their total length; `item_ids`, the sorted distinct ids of matched
    items; and `contaminated`, true if there is a match and at least `min_percent` percent of the
    words are matched.

    Null and empty texts have no words, on either side. Items with a null id are matched but omitted
    from `item_ids`. Duplicate rows are preserved, and existing columns with the same names as the
    new ones are overwritten.

    A phrase that the items use in more than `max_contexts` contexts, such as a question template,
    gets an additional join key. This reduces join skew and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    item_seeds = _item_seeds(items, window)
    span_counts = dict(item_seeds.groupBy("span").count().collect())
    bitmap = spark.sparkContext.broadcast(
        _build_bitmap(item_seeds, sum(span_counts.values()))
    )

    def extract_doc_seeds(texts: pa.Array) -> pa.Array:
        words = normalized_words(texts)
        seeds = extract_seeds(
            words,
            span_counts,
            window,
            lambda _, __, hashes: _bitmap_contains(bitmap.value, hashes),
        )
        return struct_column(n_words=np.diff(words.offsets), seeds=seeds)

    row_id_col, scan_col, match_col = (
        unique_column_name(docs, name) for name in ("row", "scanned", "matched")
    )
    scan_expr = map_texts(
        spark, text_column, extract_doc_seeds, f"n_words long, seeds {SEEDS_SCHEMA}"
    )
    # Row ids are non-deterministic, so materialize them before using them as a join key.
    df = docs.withColumns(
        {scan_col: scan_expr, row_id_col: F.monotonically_increasing_id()}
    )
    df = materialize(df.drop(text_column), "seeds")

    seeds = df.select(
        F.col(row_id_col).alias("row"), F.inline(F.col(scan_col)["seeds"])
    )
    df = df.join(
        _matches(_match_seeds(seeds, item_seeds, max_contexts)).toDF(
            row_id_col, match_col
        ),
        row_id_col,
        "left",
    )
    spans = F.coalesce(F.col(match_col)["spans"], F.array())
    n_words = F.col(scan_col)["n_words"]
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    metrics = {
        "n_words": n_words,
        "spans": spans,
        "n_hit": n_hit,
        "item_ids": F.coalesce(F.col(match_col)["item_ids"], F.array()),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words),
    }
    return df.withColumns(metrics).drop(row_id_col, scan_col, match_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, preserving all columns and duplicate rows."""
    doc_key = dedup_key(id_column, text_column)
    key_col = unique_column_name(docs, "document")
    texts = docs.select(doc_key.alias(key_col), F.col(text_column).alias("text"))
    metrics_df = find_contamination(texts, items, "text", window, min_percent)
    contaminated_df = materialize(
        metrics_df.filter("contaminated").select(key_col), "contaminated"
    )
    return docs.join(contaminated_df, doc_key == F.col(key_col), "anti")


def _item_seeds(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct seeds of the items, with the minimum match length in words."""

    def extract_item_seeds(texts: pa.Array) -> pa.Array:
        words = normalized_words(texts)
        lengths = np.diff(words.offsets)
        spans = winnowing_span(lengths, window)
        seeds = extract_seeds(
            words, set(spans.tolist()), window, lambda span, i, _: spans[i] == span
        )
        return struct_column(
            span=spans, needed=np.minimum(lengths, window), seeds=seeds
        )

    scan_expr = map_texts(
        items.sparkSession,
        "text",
        extract_item_seeds,
        f"span long, needed long, seeds {SEEDS_SCHEMA}",
    )
    seeds = (
        items.select("item_id", scan_expr.alias("found"))
        .select("item_id", "found.span", "found.needed", F.inline("found.seeds"))
        .withColumnsRenamed({"back": "item_back", "on": "item_on"})
    )
    return materialize(seeds.drop("position").distinct(), "item_seeds")


def _build_bitmap(item_seeds: DataFrame, num_fingerprints: int) -> np.ndarray:
    size = min(
        1 << (_WORDS_PER_FINGERPRINT * num_fingerprints).bit_length(), _MAX_BITMAP_WORDS
    )
    word_idx = F.shiftright("fingerprint", 6).bitwiseAND(size - 1)
    masks_df = item_seeds.groupBy(word_idx).agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))")
    )
    word_indices, masks = masks_df.toArrow().columns
    bitmap = np.zeros(size, np.int64)
    bitmap[word_indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bitmap[(fingerprints >> 6) & (len(bitmap) - 1)]
    return (words >> (fingerprints & 63)) & 1 == 1


def _match_seeds(
    seeds: DataFrame, item_seeds: DataFrame, max_contexts: int
) -> DataFrame:
    """Join document seeds to item seeds on their fingerprint.

    A boilerplate phrase is a hot key that would pair all its documents with all its items. Such
    fingerprints are also joined on the hash of a window around the seed, which every sufficiently
    long match shares.
    """
    num_contexts = F.count_distinct("item_back", "item_on").alias("contexts")
    key_stats = item_seeds.groupBy("fingerprint").agg(
        num_contexts, F.collect_set("needed").alias("widths")
    )
    hot_keys = key_stats.filter(F.col("contexts") > max_contexts).drop("contexts")
    hot_keys = materialize(hot_keys, "stock_phrases")
    if hot_keys.isEmpty():
        return seeds.join(item_seeds, "fingerprint")

    def add_subkey(df: DataFrame, back: str, on: str) -> DataFrame:
        hashes = F.flatten(
            F.transform("widths", lambda width: _window_hashes(back, on, width))
        )
        subkey = F.explode(F.coalesce(hashes, F.array(F.col("fingerprint"))))
        return (
            df.join(hot_keys, "fingerprint", "left")
            .withColumn("finer", subkey)
            .drop("widths")
        )

    return add_subkey(seeds, "back", "on").join(
        add_subkey(item_seeds, "item_back", "item_on"), ["fingerprint", "finer"]
    )


def _window_hashes(back: str, on: str, width: Column) -> Column:
    """Hash every window of `width` words that contains the first word of a seed."""
    offsets = F.filter(
        F.sequence(F.lit(0), width - 1),
        lambda offset: (offset <= F.size(back)) & (width - offset <= F.size(on)),
    )
    return F.transform(
        offsets,
        lambda offset: F.xxhash64(
            offset, F.slice(back, 1, offset), F.slice(on, 1, width - offset)
        ),
    )


def _matches(hits: DataFrame) -> DataFrame:
    """Extend hits in both directions and aggregate the sufficiently long matches per `row`."""
    extended_df = hits.withColumns(
        {
            "start": F.col("position") - _common_prefix_length("back", "item_back"),
            "stop": F.col("position") + _common_prefix_length("on", "item_on"),
        }
    )
    matches_df = (
        extended_df.filter("stop - start >= needed")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "stop")).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return matches_df.select(
        "row", F.struct(_merge_spans("hits").alias("spans"), "item_ids")
    )


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_spans(spans: str) -> Column:
    """Merge overlapping or adjacent spans by finding the boundaries of the covered positions."""

    def word_positions(span: Column, shift: int) -> Column:
        return F.sequence(span.start + shift, span.stop - 1 + shift)

    covered = F.flatten(F.transform(spans, lambda span: word_positions(span, 0)))
    shifted = F.flatten(F.transform(spans, lambda span: word_positions(span, 1)))
    return F.zip_with(
        F.sort_array(F.array_except(covered, shifted)),
        F.sort_array(F.array_except(shifted, covered)),
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
