"""Exact corpus token counts, and a bounded subset of them to broadcast to tasks.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
Tokens map to hidden Markov model symbols: the most frequent get dedicated symbols, and the rest
share symbols by suffix hash bucket while keeping their individual counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.texts import Words, hash_words, split_batches, split_words
from vigilake.session import materialize, ship_library

ENDING_BYTES, ENDING_SYMBOLS = 3, 2048


@dataclass(frozen=True)
class Lexicon:
    """The common tokens in descending count order, plus totals for the full vocabulary.

    The first `own_symbols` tokens have dedicated symbols, numbered after the suffix symbols.
    `ending_totals` sums count + 1 over each suffix bucket's remaining tokens and one unseen token.
    """

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    ending_totals: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def symbol_counts(self) -> np.ndarray:
        """Return a strictly positive frequency estimate for each symbol."""
        return np.concatenate([self.ending_totals, self.counts[: self.own_symbols]])

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count; the count is 0 unless the token is common."""
        encoded = tokens.dictionary_encode()
        ranks = (
            pc.index_in(encoded.dictionary, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        is_dedicated = ranks < self.own_symbols
        symbols = np.where(
            is_dedicated, ENDING_SYMBOLS + ranks, _suffix_symbols(encoded.dictionary)
        )
        indices = encoded.indices.to_numpy()
        return symbols.take(indices), np.append(self.counts, 0)[ranks].take(indices)


def tokenize_texts(texts: pa.Array) -> Words:
    """Tokenize texts and append an empty end-of-text token. Null text yields only that token."""
    return split_words(pc.ascii_lower(texts)).with_ends()


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct `token` in the `text` column with its `count` and suffix symbol (`ending`)."""

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokens, counts = (
                tokenize_texts(batch["text"]).values.value_counts().flatten()
            )
            yield pa.record_batch(
                {"token": tokens, "ending": _suffix_symbols(tokens), "count": counts}
            )

    ship_library(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        count_partition_tokens, "token binary, ending int, count long"
    )
    totals = partial_counts.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    )
    return materialize(totals, "vocabulary")


def build_lexicon(
    vocabulary: DataFrame, own_symbols: int, common_tokens: int
) -> Lexicon:
    """Collect up to `common_tokens` most frequent tokens and the suffix bucket totals to the driver.

    Tokens with tied counts are included or excluded together, so either limit may not be reached.
    """
    # A corpus of n tokens has fewer than sqrt(2n) distinct counts.
    count_histogram = vocabulary.groupBy("count").agg(F.count("*").alias("tokens"))
    count_histogram = (
        count_histogram.orderBy(F.desc("count")).limit(common_tokens + 1).toArrow()
    )

    def get_max_excluded_count(max_tokens: int) -> int:
        cutoff_index = np.searchsorted(
            np.cumsum(count_histogram["tokens"].to_numpy()), max_tokens, "right"
        )
        return int(np.append(count_histogram["count"].to_numpy(), 0)[cutoff_index])

    count = F.col("count")
    top_tokens = vocabulary.filter(
        count > get_max_excluded_count(common_tokens)
    ).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()
    num_dedicated = int(
        (counts > get_max_excluded_count(min(own_symbols, common_tokens))).sum()
    )

    suffix_stats = (
        vocabulary.groupBy("ending").agg(F.sum(count), F.count("*")).toArrow()
    )
    suffix_symbols, occurrences, distinct_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )
    suffix_totals = np.ones(ENDING_SYMBOLS, np.int64)
    suffix_totals[suffix_symbols] += occurrences + distinct_counts
    np.subtract.at(
        suffix_totals,
        top_tokens["ending"].to_numpy()[:num_dedicated],
        counts[:num_dedicated] + 1,
    )
    tokens = top_tokens["token"].combine_chunks()
    return Lexicon(
        tokens,
        counts,
        num_dedicated,
        suffix_totals,
        int(occurrences.sum()),
        int(distinct_counts.sum()),
    )


def _suffix_symbols(tokens: pa.Array) -> np.ndarray:
    suffix_bytes = pc.binary_slice(pc.binary_reverse(tokens), 0, ENDING_BYTES)
    return (hash_words(suffix_bytes) % ENDING_SYMBOLS).astype(np.int32)
