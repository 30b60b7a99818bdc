"""Supervised quality scoring using embeddings of words, word bigrams and character n-grams."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.classifier import (
    Classifier,
    TrainingConfig,
    sample_examples,
    fit_classifier,
    softmax,
)
from vigilake.llm.subwords import SubwordFeaturizer
from vigilake.llm.texts import map_texts

# Keep case and character unigrams, since all-caps text and stray symbols indicate low quality.
SUBWORDS = SubwordFeaturizer(ngram_lengths=(1, 2, 3), word_pairs=True, lower_case=False)


def fit_quality_classifier(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit a binary classifier (1 = good, 0 = poor) on a sample of `docs` capped by `training`.

    Rows with a null or any other label are ignored. With no examples, every text scores 0.5.
    """
    labelled_docs = docs.filter(F.col(label_column).isin(0, 1)).select(
        F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")
    )
    sample_rate = training.max_examples / max(labelled_docs.count(), 1)
    texts, labels = sample_examples(labelled_docs, F.lit(sample_rate), training)
    return fit_classifier(texts, labels, 2, SUBWORDS, training)


def score_quality(
    docs: DataFrame,
    classifier: Classifier,
    text_column: str = "text",
    min_score: float = 0.3,
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score >= min_score`.

    Scores depend only on the full text, and null text is treated as empty. Duplicate rows are
    preserved and get identical results. Existing columns with either name are overwritten.
    """
    spark = docs.sparkSession
    broadcast_classifier = spark.sparkContext.broadcast(classifier)
    score = map_texts(
        spark,
        F.make_valid_utf8(text_column),
        lambda texts: pa.array(softmax(broadcast_classifier.value.logits(texts))[:, 1]),
        "double",
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= min_score).cast("int")}
    )
