"""Test HMM inference and text scoring against naive implementations. Texts are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    extract_lowercase_words,
    generate_text,
    read_sample_rows,
)
from tests.tables import frame
from vigilake.llm import hmm
from vigilake.llm.arrays import lengths_to_offsets
from vigilake.llm.language_model import fit_language_model, score_texts
from vigilake.llm.lexicon import ENDING_SYMBOLS
from vigilake.llm.queries import document_likelihoods


def tokens(text):
    return [*extract_lowercase_words(text), ""]


def reference_unigram_metrics(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for token_counts in ([counts[token] for token in tokens(text)] for text in texts):
        base_score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield len(token_counts), np.count_nonzero(token_counts), pytest.approx(
            base_score, rel=1e-9
        )


@pytest.mark.parametrize("lane_length", [1, 2, 3, 1024])
def test_forward_backward_matches_path_enumeration(monkeypatch, lane_length):
    monkeypatch.setattr(hmm, "LANE_LENGTH", lane_length)
    rng = np.random.default_rng(0)
    model = hmm.Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [rng.integers(4, size=size) for size in (2, 7, 1, 6, 3)]
    expected = hmm.Hmm(*map(np.zeros_like, model))
    log_likelihoods = []
    for observations in sequences:
        paths = list(map(np.array, product(range(3), repeat=len(observations))))
        joint_probs = [
            model.initial[p[0]] * model.transition[p[:-1], p[1:]].prod() for p in paths
        ] * model.emission[paths, observations].prod(axis=1)
        log_likelihoods.append(math.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum()):
            expected.initial[path[0]] += posterior
            np.add.at(expected.transition, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emission, (path, observations), posterior)

    ragged = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert hmm.log_likelihoods(model, *ragged) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    counts, total = hmm.expected_counts(model, *ragged)
    assert total == pytest.approx(sum(log_likelihoods))
    assert np.column_stack(counts) == pytest.approx(np.column_stack(expected))


def test_edge_case_scores_match_reference_forward_pass(spark):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60, name) for name in ["north", "south"] * 30),
    ]
    examples = frame(spark, "text string", zip(train_texts)).repartition(3)
    model = fit_language_model(
        examples, states=3, max_passes=3, own_symbols=20, common_tokens=90
    )
    assert 0 < model.lexicon.own_symbols < len(model.lexicon.tokens) <= 90
    assert all(earlier < later for earlier, later in pairwise(model.history))

    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[-1],
        train_texts[-1],
        "never seen",
        generate_text(rng, 30_000),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    vocab = list({*counts, *(token for text in texts for token in tokens(text))})
    token_to_symbol = dict(
        zip(vocab, model.lexicon.look_up(pa.array(vocab, pa.binary()))[0])
    )
    symbol_totals = Counter()
    for token, count in counts.items():
        symbol_totals[token_to_symbol[token]] += count + 1

    def compute_reference_score(text):
        prior, score = model.hmm.initial, 0.0
        for token in tokens(text):
            alpha = prior * model.hmm.emission[:, token_to_symbol[token]]
            if token_to_symbol[token] < ENDING_SYMBOLS:
                alpha *= (counts[token] + 1) / (
                    symbol_totals[token_to_symbol[token]] + 1
                )
            score += math.log10(alpha.sum())
            prior = alpha / alpha.sum() @ model.hmm.transition
        return score

    docs = frame(spark, "row long, text string", enumerate(texts)).selectExpr(
        "*", "'x' AS score"
    )
    actual = score_texts(docs, model).orderBy("row").collect()
    metrics = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert metrics == list(reference_unigram_metrics(texts, train_texts))
    assert [row.score for row in actual] == pytest.approx(
        list(map(compute_reference_score, texts)), rel=1e-9
    )


def test_model_trained_on_empty_input_can_score(spark):
    docs = frame(spark, "text string", [("two words",)])
    model = fit_language_model(docs.limit(0))
    (row,) = score_texts(docs, model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0
    assert score_texts(docs.limit(0), model).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    train_texts = [text for n, text in texts.items() if zlib.crc32(b"%d" % n) % 7 != 2]
    actual = document_likelihoods(spark, sample_dir).orderBy("doc_id").collect()
    metrics = [(row.n_tokens, row.n_known, row.base_score) for row in actual]
    assert metrics == list(
        reference_unigram_metrics([texts[n] for n in sorted(texts)], train_texts)
    )
    assert {row.train_tokens for row in actual} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert (
        np.mean([row.score > row.base_score for row in actual if row.held_out]) >= 0.8
    )
