"""Cluster vaccine reports into syndromes by their reported symptoms.

This is k-means on L2-normalised symptom vectors. MLlib initialises centroids from a sample that
depends on the partitioning, and on such sparse rows often picks outliers. Here centroids are
initialised from the most frequent symptoms and all sums use integers, so the result is
deterministic. Centroids are stored as a DataFrame with one row per symptom and one column per
cluster, so the symptom vocabulary is never truncated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.models.vaers import report_symptoms
from vigilake.operators.joins import large
from vigilake.operators.rows import create_small_df
from vigilake.schemas import BIGINT, STRING, schema_of
from vigilake.session import materialize

# Coordinates are stored as fixed-point integers with this scale factor.
_FIXED_POINT_SCALE = 1 << 24
# Small enough that a report with the centroid's symptom is closer to it than to the origin.
_INITIAL_CENTROID_NORM = int(0.3 * _FIXED_POINT_SCALE)


def cluster_reports(
    symptoms: DataFrame, clusters: int = 8, tolerance: float = 5e-4
) -> DataFrame:
    """Return each report's `symptom_count` and the index of its nearest centroid, as `syndrome`.

    Iteration stops once the mean squared distance to the centroids improves by at most `tolerance`.
    """
    symptoms_df = materialize(report_symptoms(symptoms), "report_symptoms")
    centroid_cols = [f"centre_{i}" for i in range(clusters)]
    # Centroid 0 starts at the origin and is assigned the reports with none of the top symptoms.
    top_symptoms = (
        symptoms_df.groupBy("symptom").count().orderBy(F.desc("count"), "symptom")
    )
    initial_centroids = [
        (
            row.symptom,
            *(_INITIAL_CENTROID_NORM * (i == cluster_id) for i in range(clusters)),
        )
        for cluster_id, row in enumerate(top_symptoms.take(clusters - 1), 1)
    ]
    schema = schema_of(symptom=STRING, **dict.fromkeys(centroid_cols, BIGINT))
    centroids = create_small_df(symptoms.sparkSession, initial_centroids, schema)

    sq_norms, prev_cost = _squared_norms(centroids, centroid_cols), math.inf
    while True:
        assignments = materialize(
            _assign_clusters(symptoms_df, centroids, sq_norms), "syndromes"
        )
        counts = assignments.groupBy("syndrome").count()
        sizes = {centroid_cols[i]: size for i, size in sorted(counts.collect())}
        if not sizes:
            return assignments
        centroids = materialize(
            _update_centroids(symptoms_df, assignments, centroid_cols, sizes), "centres"
        )
        sq_norms = _squared_norms(centroids, centroid_cols)
        explained = sum(size * sq_norms[col] for col, size in sizes.items()) / sum(
            sizes.values()
        )
        if prev_cost - (1 - explained) <= tolerance:
            return assignments
        prev_cost = 1 - explained


def _squared_norms(centroids: DataFrame, centroid_cols: list[str]) -> dict[str, float]:
    sq_norms = centroids.selectExpr(
        *(f"coalesce(sum({col} * {col}), 0)" for col in centroid_cols)
    ).first()
    return {
        col: sq_norm / _FIXED_POINT_SCALE**2
        for col, sq_norm in zip(centroid_cols, sq_norms)
    }


def _assign_clusters(
    symptoms_df: DataFrame, centroids: DataFrame, sq_norms: dict[str, float]
) -> DataFrame:
    """Assign reports to the nearest centroid. For unit x, |x - c|^2 is 1 + |c|^2 - 2 x.c."""
    distances = ", ".join(
        f"{sq_norm}D - 2 * coalesce(sum({col}), 0) / {_FIXED_POINT_SCALE} / sqrt(count(*))"
        for col, sq_norm in sq_norms.items()
    )
    nearest_expr = "array_position(distances, array_min(distances)) - 1 AS syndrome"
    return (
        symptoms_df.join(centroids, "symptom", "left")
        .groupBy("vaers_id")
        .agg(
            F.count("*").alias("symptom_count"),
            F.expr(f"array({distances}) AS distances"),
        )
        .selectExpr("vaers_id", "symptom_count", nearest_expr)
    )


def _update_centroids(
    symptoms_df: DataFrame,
    assignments: DataFrame,
    centroid_cols: list[str],
    sizes: dict[str, int],
) -> DataFrame:
    """Recompute each centroid as the mean of its cluster, or the origin if the cluster is empty."""
    coordinate = f"bigint({_FIXED_POINT_SCALE} / sqrt(symptom_count))"
    means = (
        F.expr(
            f"sum(if(syndrome = {i}, {coordinate}, 0)) DIV {sizes.get(col, 1)} AS {col}"
        )
        for i, col in enumerate(centroid_cols)
    )
    return (
        symptoms_df.join(large(assignments), "vaers_id").groupBy("symptom").agg(*means)
    )
