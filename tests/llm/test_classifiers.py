"""Test held-out accuracy, calibration and edge cases of the language and quality classifiers.

Texts are synthetic.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    read_sample_rows,
)
from tests.tables import frame, collect_sorted_rows
from vigilake.llm import language, quality, queries
from vigilake.llm.classifier import TrainingConfig, sample_examples, softmax

FAST_TRAINING_CONFIG = TrainingConfig(max_examples=200, steps=1500)


@pytest.mark.parametrize("subwords", [language.SUBWORDS, quality.SUBWORDS])
def test_training_and_inference_features_match(subwords):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 300)]
    embeddings = np.random.default_rng(0).random(
        (2, 2**subwords.slot_bits + 1), np.float32
    )
    embeddings[:, 0] = 0
    bags = [next(subwords.of(pa.array([text], pa.string())).bags()) for text in texts]
    expected = np.array([embeddings[:, slots] @ weights for slots, weights in bags])
    assert subwords.of(pa.array(texts)).average(embeddings) == pytest.approx(
        expected, rel=1e-5
    )


def test_features_include_word_and_ngrams_with_boundary_markers():
    (bag,) = language.SUBWORDS.of(pa.array(["añb"])).bags()
    num_word_features = 1 + 4 + 3 + 2
    num_end_features = 1 + 1
    assert len(bag.slots) == num_word_features + num_end_features


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((4000, 3))
    targets = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert language.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_sampling_is_bounded_and_independent_of_partitioning(spark):
    df = frame(
        spark, "text string, label int", [(f"text {n % 500:03}", 1) for n in range(900)]
    )
    samples = [
        sample_examples(df.repartition(n), F.lit(1.0), config)[0].to_pylist()
        for n, config in (
            (1, TrainingConfig(max_examples=40)),
            (5, TrainingConfig(max_bytes=80)),
        )
    ]
    assert len(set(samples[0])) == len(samples[0]) == 40
    assert samples[1] == samples[0][:10]


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = queries.document_languages(spark, sample_dir).collect()
    assert dict(row[:2] for row in actual) == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    held_out = [row for row in actual if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)
    assert np.mean([row.rejected for row in actual]) <= 0.005


def test_language_id_handles_edge_cases(spark):
    rng = random.Random(0)
    train_rows = [
        (generate_text(rng, 30, name), name)
        for name in [*SYLLABLES] * 20 + ["north"] * 900
    ]
    train_rows += [(None, "west"), ("unmarked", None)]
    examples = frame(spark, "text string, lang string", train_rows)
    identifier = language.fit_language_identifier(
        examples, min_score=0.6, training=FAST_TRAINING_CONFIG
    )
    assert identifier.languages == ("east", "north", "south")

    south = generate_text(rng, 20, "south")
    mostly_east = f"{generate_text(rng, 5000)} {generate_text(rng, 200_000, 'east')}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        "完全 未知 的 文字 在 这里",
        south,
        south,
        mostly_east,
    ]
    docs = frame(
        spark,
        "n long, text string, SCORE string",
        [(*r, "x") for r in enumerate(texts)],
    )
    actual = (
        language.identify_languages(docs, identifier)
        .drop("text")
        .orderBy("n")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in actual[:3]] == [("und", 0.0)] * 3
    assert [row.rejected for row in actual] == [True] * 4 + [False] * 3
    assert [row.lang_pred for row in actual[4:]] == ["south", "south", "east"]
    assert actual[4].score == actual[5].score


@pytest.mark.parametrize("names", [("north",), ("north", "south")])
def test_rejects_unknown_languages_by_default_with_few_classes(spark, names):
    rng = random.Random(0)
    train_rows = [(generate_text(rng, 30, name), name) for name in names * 60]
    identifier = language.fit_language_identifier(
        frame(spark, "text string, lang string", train_rows)
    )
    known = [generate_text(rng, 20, name) for name in names * 10]
    unknown = [
        "完全 未知 的 文字 在 这里",
        generate_text(rng, 200, "east"),
        "plain words that no one taught",
    ]
    docs = frame(spark, "n long, text string", list(enumerate(known + unknown)))
    actual = language.identify_languages(docs, identifier).orderBy("n").collect()
    assert [row.rejected for row in actual] == [False] * len(known) + [True] * len(
        unknown
    )
    assert tuple(row.lang_pred for row in actual[: len(known)]) == names * 10
    assert {row.lang_pred for row in actual} == set(identifier.languages) == set(names)


def test_binary_threshold_exceeds_chance_and_increases_with_scores():
    thresholds = [
        language.fit_min_score(np.full(9, score), 2) for score in (0, 0.5, 0.8, 1)
    ]
    assert 0.5 < thresholds[0] == thresholds[1] < thresholds[2] < thresholds[3] < 1
    assert language.fit_min_score(np.empty(0), 2) == thresholds[3]


@pytest.mark.parametrize("classes", [3, 4, 100])
def test_multiclass_threshold_accepts_even_mix_of_two_languages(classes):
    assert 1 / classes < language.fit_min_score(np.full(9, 0.99), classes) <= 0.5


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    actual = queries.document_quality(spark, sample_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in actual
    )
    for label in (0, 1):
        held_out = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_quality_classifier_handles_edge_cases_and_repeated_unseen_words(spark):
    rng = random.Random(0)

    def make_repetitive_text():
        return " ".join(
            word for word in generate_text(rng, 6).split() for _ in range(9)
        )

    train_rows = [(generate_text(rng, 50), 1) for _ in range(80)] + [
        (make_repetitive_text(), 0) for _ in range(40)
    ]
    train_rows += [(None, 0), *((" " * n, 0) for n in range(9)), ("a", None), ("b", 7)]
    examples = frame(spark, "text string, quality int", train_rows)
    classifier = quality.fit_quality_classifier(examples, training=FAST_TRAINING_CONFIG)
    texts = [
        None,
        "",
        make_repetitive_text(),
        generate_text(rng, 50),
        generate_text(rng, 300_000),
    ]
    docs = frame(
        spark,
        "n long, text string, predicted long",
        [(*r, 9) for r in enumerate(texts)],
    )
    actual = collect_sorted_rows(
        quality.score_quality(docs, classifier), "n", "predicted", "score"
    )
    assert [row[1] for row in actual] == [0, 0, 0, 1, 1]
    assert actual[0][2] == actual[1][2]


def test_text_with_letters_is_accepted_without_training_examples(spark):
    docs = frame(
        spark, "text string, lang string, quality int", [("some words", None, None)]
    )
    identified = language.identify_languages(
        docs, language.fit_language_identifier(docs)
    )
    assert collect_sorted_rows(identified, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False)
    ]
    scored = quality.score_quality(docs, quality.fit_quality_classifier(docs))
    assert collect_sorted_rows(scored, "score", "predicted") == [(0.5, 1)]
