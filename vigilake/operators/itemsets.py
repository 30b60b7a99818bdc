"""Frequent itemset mining: count items that co-occur in a basket, such as a report's terms.

Both operators are exact. They use the Apriori property (an itemset is never more frequent than any
of its subsets) to prune infrequent items before generating candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import salted_join
from vigilake.operators.rows import union_all
from vigilake.session import materialize, materialize_concurrently


def frequent_pairs(
    left: DataFrame, right: DataFrame, basket_col: str, min_count: int
) -> DataFrame:
    """Count `baskets` per (left item, right item) pair, keeping counts of at least `min_count`.

    Each input must have distinct rows of `basket_col` and one item column, and is scanned more
    than once. `left_baskets` and `right_baskets` are the basket counts of the individual items.
    """
    (left_item,), (right_item,) = (
        left.drop(basket_col).columns,
        right.drop(basket_col).columns,
    )
    left_counts, right_counts = materialize_concurrently(
        left_items=_count_frequent(left, [left_item], min_count),
        right_items=_count_frequent(right, [right_item], min_count),
    )
    pairs = salted_join(
        left.join(left_counts, left_item, "left_semi"),
        right.join(right_counts, right_item, "left_semi"),
        [basket_col],
    )
    return (
        _count_frequent(pairs, [left_item, right_item], min_count)
        .join(left_counts.withColumnRenamed("baskets", "left_baskets"), left_item)
        .join(right_counts.withColumnRenamed("baskets", "right_baskets"), right_item)
    )


def frequent_itemsets(
    df: DataFrame, basket_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of 2 to `max_size` `items` found in at least `min_count` `baskets`.

    `df` must have distinct rows of `basket_col` and one item column. Candidates grow one item at a
    time, and only frequent ones are extended. Identical baskets are deduplicated and weighted.
    MLlib's FP-growth has no itemset size limit, so a few long, identical baskets would stall it.
    """
    (item_col,) = df.drop(basket_col).columns
    frequent_items = materialize(_count_frequent(df, [item_col], min_count), "items")
    # Basket size is bounded: only frequent items remain, and there are at most len(df) / min_count.
    weighted_baskets = materialize(
        df.join(frequent_items, item_col, "left_semi")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("content"))
        .filter("size(content) > 1")
        .groupBy("content")
        .agg(F.count("*").alias("weight")),
        "baskets",
    )
    candidates = weighted_baskets.selectExpr(
        "weight", "slice(content, 1, 0) AS items", "content AS rest"
    )
    itemsets = []
    for size in range(1, max_size + 1):
        candidates = candidates.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "weight",
            "concat(items, array(item)) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
        if size > 1:
            counts = candidates.groupBy("items").agg(F.sum("weight").alias("baskets"))
            itemsets.append(
                materialize(counts.filter(F.col("baskets") >= min_count), "itemsets")
            )
            candidates = candidates.join(itemsets[-1], "items", "left_semi")
    return union_all(itemsets)


def _count_frequent(df: DataFrame, item_cols: list[str], min_count: int) -> DataFrame:
    counts = df.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_count)
