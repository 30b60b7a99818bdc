"""Standardize drug name spellings so typos do not create duplicates in the drug dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.text import normalize_name
from vigilake.operators.keys import with_dense_key
from vigilake.operators.spelling import count_one_edit_neighbours


def find_preferred_spellings(drugs: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each normalized name to the most frequent name within edit distance 1, itself included.

    Names shorter than `min_length` get no neighbours, as a single edit often gives a different drug.
    """
    name_counts = (
        drugs.groupBy("drugname")
        .count()
        .groupBy(normalize_name("drugname").alias("name"))
        .agg(F.sum("count").alias("row_count"))
        .filter("name != ''")
    )
    # Rank names by preference so the neighbour search shuffles integers instead of strings.
    ranked = with_dense_key(
        name_counts.withColumn("rarity", -F.col("row_count")),
        "rank",
        ["rarity", "name"],
    )
    preferred = ranked.selectExpr("rank AS best_rank", "name AS preferred_name")
    neighbours = count_one_edit_neighbours(
        ranked.filter(F.length("name") >= min_length)
    )
    return ranked.join(
        neighbours.join(preferred, "best_rank"), "rank", "left"
    ).selectExpr(
        "name AS drug_name",
        "row_count",
        "coalesce(neighbours, 0) AS neighbours",
        "coalesce(preferred_name, name) AS preferred_name",
    )
