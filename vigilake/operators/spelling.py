"""Find names at edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import large
from vigilake.operators.rows import union_all

# Keys at least as long as a SHA-256 hex digest are hashed before the shuffle.
_DIGEST_LENGTH = 64


def count_one_edit_neighbours(names_df: DataFrame) -> DataFrame:
    """For each distinct `name` with a unique `rank`, count the names at edit distance 1.

    Returns `rank`, `neighbours` and `best_rank` (the minimum rank of the name and its neighbours),
    omitting names without neighbours. An edit inserts, deletes or substitutes one code point.

    Each name generates one key per position by deleting that code point. Names sharing a key and
    position differ by a substitution, so only that group's size and minimum rank are needed. A key
    that matches a full name indicates an insertion.
    """
    deletion_keys = names_df.selectExpr(
        "rank", "name", "explode(sequence(1, length(name))) AS position"
    ).select(
        "rank",
        "position",
        _hash_if_long(F.expr("overlay(name, '', position, 1)")).alias("key"),
    )

    groups = (
        deletion_keys.groupBy("key", "position")
        .agg((F.count("*") - 1).alias("neighbours"), F.min("rank").alias("best_rank"))
        .filter("neighbours > 0")
    )
    substitutions = deletion_keys.join(large(groups), ["key", "position"]).drop(
        "key", "position"
    )

    name_keys = names_df.select(
        _hash_if_long(F.col("name")).alias("key"), F.col("rank").alias("shorter")
    )
    # Deduplicate, since deleting either character of a double letter yields the same neighbour.
    insertions = (
        deletion_keys.join(large(name_keys), "key").select("rank", "shorter").distinct()
    )
    insertions_and_deletions = insertions.selectExpr(
        "1L AS neighbours",
        "least(rank, shorter) AS best_rank",
        "explode(array(rank, shorter)) AS end",
    ).withColumnRenamed("end", "rank")

    return (
        union_all([substitutions, insertions_and_deletions])
        .groupBy("rank")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.min("best_rank").alias("best_rank"),
        )
    )


def _hash_if_long(text: Column) -> Column:
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))
