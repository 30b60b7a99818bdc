"""Language identification from subword embeddings, with calibrated rejection."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.arrays import struct_column
from vigilake.llm.classifier import (
    Classifier,
    TrainingConfig,
    sample_examples,
    fit_classifier,
    softmax,
)
from vigilake.llm.subwords import SubwordFeaturizer
from vigilake.llm.texts import map_texts

log = logging.getLogger(__name__)

UNDETERMINED = "und"
SUBWORDS = SubwordFeaturizer(ngram_lengths=(2, 3, 4), word_pairs=False, lower_case=True)

# Hold out every fifth example of each language for score calibration.
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)
# Minimum margin between the rejection threshold and chance level, even for a weak classifier.
_MIN_MARGIN = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with its language labels, calibration temperature and rejection threshold."""

    classifier: Classifier
    languages: tuple[str, ...]
    temperature: float
    min_score: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text, its probability and a rejection flag."""
        probs = softmax(self.classifier.logits(texts) / self.temperature)
        probs = probs[:, : len(self.languages)]
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        language = np.where(
            has_letters, np.take(self.languages, probs.argmax(1)), UNDETERMINED
        )
        score = np.where(language == UNDETERMINED, 0.0, probs.max(1))
        rejected = ~has_letters | (score < self.min_score)
        return struct_column(lang_pred=language, score=score, rejected=rejected)


def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    min_score: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageIdentifier:
    """Train a language identifier on a class-balanced sample of `docs`, bounded by `training`.

    Rows with a null text or language are ignored. Scores are calibrated by temperature scaling on
    held-out examples, and unless `min_score` is given, `fit_min_score` derives it from their
    scores. A single language would score 1 for any text, so it is trained against a negative class
    of its own texts with shuffled characters. With no examples, every text is predicted as `und`
    and the rejection threshold is 0.
    """
    label = F.col(language_column).cast("string").alias("label")
    labelled_df = docs.select(F.col(text_column).alias("text"), label).dropna(
        subset="label"
    )
    rate = _balanced_sampling_rates(labelled_df, training.max_examples)
    texts, labels = sample_examples(labelled_df.dropna(), rate, training)
    if not len(texts):
        log.warning("no text has a language to learn from")
        untrained_model = fit_classifier(texts, [], 1, SUBWORDS, training)
        return LanguageIdentifier(untrained_model, (UNDETERMINED,), 1.0, 0.0)

    languages, targets = np.unique(labels, return_inverse=True)
    num_classes = max(len(languages), 2)
    if len(languages) == 1:
        texts = pa.concat_arrays([texts, _shuffle_characters(texts, training.seed)])
        targets = np.append(targets, targets + 1)
    holdout = np.zeros(len(targets), bool)
    for target in range(num_classes):
        holdout[
            np.flatnonzero(targets == target)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    model = fit_classifier(
        texts.filter(~holdout), targets[~holdout], num_classes, SUBWORDS, training
    )
    temperature, scores = 1.0, np.empty(0)
    if holdout.any():
        logits = model.logits(texts.filter(holdout))
        temperature = fit_temperature(logits, targets[holdout])
        is_language = targets[holdout] < len(languages)
        scores = softmax(logits / temperature)[is_language, : len(languages)].max(1)
    if min_score is None:
        min_score = fit_min_score(scores, num_classes)
    return LanguageIdentifier(model, tuple(languages), temperature, min_score)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected` to every row.

    Predictions use the full text and no other columns. A null text or one without letters is `und`,
    scores 0 and is rejected. Ties are broken by language name. Duplicate rows are preserved and get
    identical results, and existing columns with any of the three names are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(identifier)
    prediction = map_texts(
        spark,
        F.make_valid_utf8(text_column),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double, rejected boolean",
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of `logits` against `targets`.

    Targets are Laplace-smoothed to avoid overconfidence on a small sample with no errors.
    """
    num_examples, num_classes = logits.shape
    soft_targets = (num_examples * np.eye(num_classes)[targets] + 1) / (
        num_examples + num_classes
    )

    def cross_entropy(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (soft_targets * scaled_logits).sum()
        )

    return float(min(_TEMPERATURES, key=cross_entropy))


def fit_min_score(scores: np.ndarray, num_classes: int) -> float:
    """Return a rejection threshold above chance level, roughly the score of entirely unknown text.

    With three or more classes the threshold is 0.5, as a higher one would reject texts that mix two
    known languages. With two, it is halfway between chance and the median of the `scores` of
    known-language texts. The median defaults to 1 if `scores` is empty.
    """
    if num_classes > 2:
        return 0.5
    chance_level = 1 / num_classes
    median_score = float(np.median(scores)) if len(scores) else 1.0
    return max((chance_level + median_score) / 2, chance_level + _MIN_MARGIN)


def _shuffle_characters(texts: pa.Array, seed: int) -> pa.Array:
    """Return each text with its characters in random order."""
    rng = np.random.default_rng(seed)
    code_points = (
        np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts.to_pylist()
    )
    shuffled = [
        rng.permutation(codes).tobytes().decode("utf-32-le") for codes in code_points
    ]
    return pa.array(shuffled, texts.type)


def _balanced_sampling_rates(labelled_df: DataFrame, max_examples: int) -> Column:
    """Return a per-row sampling rate that gives each label the same expected sample size."""
    counts = (
        labelled_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_examples)
    )
    rates = F.map_from_arrays(
        F.lit([label for label, _ in counts]).cast("array<string>"),
        F.lit([max_examples / len(counts) / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    return F.try_element_at(rates, F.col("label"))
