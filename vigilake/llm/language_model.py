"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

A state emits a symbol (see `lexicon`), and a shared symbol emits one of its tokens in proportion to
that token's add-one smoothed count. The model therefore covers the full vocabulary, which stays in
a DataFrame, while the matrices held by each task have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    row_sums,
    struct_column,
)
from vigilake.llm.documents import unique_column_name
from vigilake.llm.hmm import Hmm, expected_counts, log_likelihoods
from vigilake.llm.lexicon import (
    ENDING_SYMBOLS,
    Lexicon,
    build_lexicon,
    count_tokens,
    tokenize_texts,
)
from vigilake.llm.texts import LONG_SLICE_BYTES, map_texts, split_batches
from vigilake.session import materialize

_SYMBOL_DTYPE = np.dtype("<u2")

# A high initial self-transition probability makes states specialize early by language, topic or style.
_INITIAL_SELF_TRANSITION = 0.98
# Interpolation weight of the corpus frequencies in each state's emissions; avoids zero probabilities.
_BACKGROUND_WEIGHT = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `history` holds the mean log10 likelihood per symbol before each pass."""

    vocabulary: DataFrame
    lexicon: Lexicon
    hmm: Hmm
    history: tuple[float, ...]


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    states: int = 8,
    max_passes: int = 5,
    tolerance: float = 1e-4,
    own_symbols: int = 8192,
    common_tokens: int = 1 << 17,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on all tokens of all rows, including duplicates. Null text is treated as empty.

    Training stops when a pass improves the log10 likelihood per token by less than `tolerance`, or
    after `max_passes`. At most `own_symbols` tokens get dedicated emission probabilities. Counts for
    up to `common_tokens` tokens are broadcast and the rest are joined; this does not affect scores.
    """
    if not own_symbols <= min(
        common_tokens, np.iinfo(_SYMBOL_DTYPE).max - ENDING_SYMBOLS
    ):
        raise ValueError(
            "own_symbols exceeds common_tokens or the range of 16-bit symbols"
        )
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    vocabulary = count_tokens(texts)
    lexicon = build_lexicon(vocabulary, own_symbols, common_tokens)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def encode_symbols(column: pa.Array) -> pa.Array:
        tokens = tokenize_texts(column)
        return binary_column(
            broadcast_lexicon.value.look_up(tokens.values)[0].astype(_SYMBOL_DTYPE),
            tokens.offsets,
        )

    symbols = map_texts(spark, "text", encode_symbols, "binary", LONG_SLICE_BYTES)
    sequences = materialize(texts.select(symbols.alias("symbols")), "symbols")
    background = _normalize(lexicon.symbol_counts())
    hmm = _init_hmm(background, states, seed)
    history = []
    while lexicon.train_tokens and len(history) < max_passes:
        counts, log_likelihood = corpus_counts(sequences, hmm)
        hmm = _reestimate(counts, background)
        history.append(log_likelihood / lexicon.train_tokens)
        if len(history) > 1 and history[-1] - history[-2] < tolerance:
            break
    return LanguageModel(vocabulary, lexicon, hmm, tuple(history))


def score_texts(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Score each row, replacing the text column with four metric columns.

    `score` is the exact log10 probability of the full text under the model, `base_score` the same
    under an add-one smoothed unigram model, `n_tokens` the token count and `n_known` the number of
    in-vocabulary tokens. Null or empty text is a single end-of-text token. Duplicate rows are
    preserved, and existing columns with any of the four names are overwritten.

    Common token counts are broadcast. Only rare tokens are joined with the vocabulary, which
    avoids join skew from frequent words.
    """
    spark, lexicon = docs.sparkSession, model.lexicon
    broadcast_model = spark.sparkContext.broadcast((lexicon, model.hmm))
    row_id_column = unique_column_name(docs, "row")
    partial_column = unique_column_name(docs, "part")
    partial_scores = map_texts(
        spark,
        text_column,
        lambda texts: _score_common_tokens(texts, *broadcast_model.value),
        "n_tokens long, n_known long, log_counts double, score double, rare array<binary>",
        LONG_SLICE_BYTES,
    )
    # Generated row ids are nondeterministic, so materialize them before using them as a join key.
    scored_docs = docs.withColumns(
        {partial_column: partial_scores, row_id_column: F.monotonically_increasing_id()}
    )
    scored_docs = materialize(scored_docs.drop(text_column), "partial_scores")

    rare_column = unique_column_name(docs, "rest")
    rare_aggs = F.struct(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    rare_tokens = scored_docs.select(
        row_id_column, F.explode(F.col(partial_column)["rare"]).alias("token")
    )
    rare_stats = (
        rare_tokens.join(model.vocabulary, "token")
        .groupBy(row_id_column)
        .agg(rare_aggs.alias(rare_column))
    )
    common_stats = F.col(partial_column)
    rare_log_counts = F.zeroifnull(F.col(rare_column)["logs"])
    log_total = float(np.log10(lexicon.train_tokens + lexicon.distinct_tokens + 1))
    metrics = {
        "n_tokens": common_stats["n_tokens"],
        "n_known": common_stats["n_known"] + F.zeroifnull(F.col(rare_column)["known"]),
        "base_score": common_stats["log_counts"]
        + rare_log_counts
        - common_stats["n_tokens"] * log_total,
        "score": common_stats["score"] + rare_log_counts,
    }
    return (
        scored_docs.join(rare_stats, row_id_column, "left")
        .withColumns(metrics)
        .drop(row_id_column, partial_column, rare_column)
    )


def corpus_counts(sequences: DataFrame, hmm: Hmm) -> tuple[Hmm, float]:
    """Run the E-step: return the expected counts and total log10 likelihood of the `symbols` column.

    Each task pre-aggregates its counts into one matrix with a column per state. A shuffle then sums
    those matrices by row index.
    """
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(hmm)
    states, num_symbols = hmm.emission.shape
    state_columns = [f"state_{state}" for state in range(states)]
    num_stats = 2 + states + num_symbols

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((states, num_stats))
        for batch in split_batches(batches, "symbols"):
            data, offsets = to_byte_buffers(batch["symbols"])
            symbols = data.view(_SYMBOL_DTYPE)
            offsets = offsets // _SYMBOL_DTYPE.itemsize
            counts, log_likelihood = expected_counts(
                broadcast_hmm.value, symbols, offsets
            )
            sums[0, 0] += log_likelihood
            sums[:, 1:] += np.column_stack(counts)
        nonzero_indices = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *sums[:, nonzero_indices]], names=["line", *state_columns]
        )

    schema = ", ".join(["line long", *(f"{column} double" for column in state_columns)])
    totals = (
        sequences.mapInArrow(aggregate_partition, schema)
        .groupBy("line")
        .sum(*state_columns)
        .toArrow()
    )
    broadcast_hmm.unpersist()
    sums = np.zeros((states, num_stats))
    sums[:, totals["line"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return Hmm(sums[:, 1], sums[:, 2 : 2 + states], sums[:, 2 + states :]), float(
        sums[0, 0]
    )


def _score_common_tokens(texts: pa.Array, lexicon: Lexicon, hmm: Hmm) -> pa.Array:
    """Return partial scores that treat rare tokens as out-of-vocabulary, along with those tokens."""
    tokens, offsets = tokenize_texts(texts)
    symbols, counts = lexicon.look_up(tokens)
    log_counts = np.log10(counts + 1)
    rare_indices = np.flatnonzero(counts == 0)
    log_totals = np.log10(lexicon.ending_totals).take(symbols, mode="clip")
    conditional_log_probs = np.where(
        symbols < ENDING_SYMBOLS, log_counts - log_totals, 0
    )
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return struct_column(
        n_tokens=np.diff(offsets),
        n_known=np.diff(offsets - rare_offsets),
        log_counts=row_sums(log_counts, offsets),
        score=log_likelihoods(hmm, symbols, offsets)
        + row_sums(conditional_log_probs, offsets),
        rare=list_column(tokens.take(rare_indices), rare_offsets),
    )


def _init_hmm(background: np.ndarray, states: int, seed: int) -> Hmm:
    noise = np.random.default_rng(seed).lognormal(
        sigma=0.5, size=(states, len(background))
    )
    transition = (
        _INITIAL_SELF_TRANSITION * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION) / states
    )
    return Hmm(np.full(states, 1 / states), transition, _normalize(background * noise))


def _reestimate(counts: Hmm, background: np.ndarray) -> Hmm:
    emission = (1 - _BACKGROUND_WEIGHT) * _normalize(
        counts.emission + background
    ) + _BACKGROUND_WEIGHT * background
    return Hmm(
        _normalize(counts.initial + 1), _normalize(counts.transition + 1), emission
    )


def _normalize(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
