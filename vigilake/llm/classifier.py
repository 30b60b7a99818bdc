"""A linear softmax over averaged subword embeddings, trained by stochastic gradient descent.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is
fitted on a bounded sample of labelled texts. Its size depends only on its configuration, so it is
safe to broadcast, and inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.arrays import lengths_to_offsets
from vigilake.llm.subwords import SubwordFeaturizer
from vigilake.llm.texts import slice_by_bytes
from vigilake.session import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training a classifier.

    The sample has at most `max_examples` untruncated texts, and ends with the text that reaches
    `max_bytes`. SGD runs for `steps` steps of one example each, reshuffling the sample every epoch,
    with a learning rate that decays linearly from `learning_rate` to 0.
    """

    max_examples: int = 3000
    max_bytes: int = 32 << 20
    dimensions: int = 8
    steps: int = 9000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Embeddings (dimensions by hash slots) and output weights (dimensions by classes)."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    weights: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits with one row per text and one column per class."""
        means = [
            self.subwords.of(texts[batch]).average(self.embeddings)
            for batch in slice_by_bytes(texts)
        ]
        return np.einsum("td,dc->tc", np.concatenate(means), self.weights)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sample_examples(
    labelled_df: DataFrame, rate: Column, training: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the `text` and `label` of a bounded sample, taken at approximately `rate`.

    Sampling uses a hash of the text, so it does not depend on the partitioning, and rows are
    deduplicated. The cutoff is computed from text sizes before any text is collected to the driver.
    """
    uniform_hash = F.pmod(F.xxhash64("text", F.lit(training.seed)), F.lit(1 << 53)) / (
        1 << 53
    )
    sampling_cols = {
        "turn": uniform_hash / rate,
        "size": F.zeroifnull(F.octet_length("text")),
    }
    sampled_df = materialize(
        labelled_df.filter(uniform_hash < rate).distinct().withColumns(sampling_cols),
        "examples",
    )
    rows = (
        sampled_df.orderBy("turn", "label")
        .select("turn", "size")
        .take(training.max_examples)
    )
    count = int(
        (lengths_to_offsets([row.size for row in rows])[:-1] < training.max_bytes).sum()
    )
    sample = (
        sampled_df.filter(
            F.col("turn") <= max((row.turn for row in rows[:count]), default=-1)
        )
        .select(F.make_valid_utf8("text").alias("text"), "label", "turn")
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])[:count]
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def fit_classifier(
    texts: pa.Array,
    targets: Sequence[int],
    num_classes: int,
    featurizer: SubwordFeaturizer,
    training: TrainingConfig,
) -> Classifier:
    """Train a classifier by minimising cross-entropy against the class indices in `targets`.

    Embeddings are initialised to zero, so features unseen in training do not favour any class.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros(
        (2**featurizer.slot_bits + 1, training.dimensions), np.float32
    )
    weights = rng.standard_normal((training.dimensions, num_classes), np.float32)
    weights /= training.dimensions**0.5
    bags = [
        bag
        for batch in slice_by_bytes(texts)
        for bag in featurizer.of(texts[batch]).bags()
    ]

    for step in range(training.steps if bags else 0):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        example_idx = order[step % len(bags)]
        slots, freqs = bags[example_idx]
        vectors = embeddings.take(slots, axis=0)
        mean = freqs @ vectors
        error = softmax(mean @ weights)
        error[targets[example_idx]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        # Divide by the squared norm so the update to the mean is independent of text length.
        vectors -= np.dot(freqs[:, None], (weights @ error / (freqs @ freqs))[None])
        embeddings[slots] = vectors
        weights -= np.outer(mean, error)

    # Project embeddings onto the span of the output weights; nothing else affects predictions.
    basis, weights = np.linalg.qr(weights)
    return Classifier(featurizer, basis.T @ embeddings.T, weights)
