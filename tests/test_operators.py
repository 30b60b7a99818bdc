"""Tests comparing the generic operators with brute-force results on small datasets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.compare import sort_rows
from tests.tables import frame, collect_sorted_rows
from vigilake.operators.components import connected_components
from vigilake.operators.itemsets import frequent_itemsets, frequent_pairs
from vigilake.operators.joins import count_by_key, salted_join
from vigilake.operators.rows import fingerprints, latest_per_key, top_with_multiplicity
from vigilake.operators.spelling import count_one_edit_neighbours
from vigilake.session import materialize, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def join_sides(spark):
    """Return join inputs with keys skewed on one or both sides, unmatched keys and null keys."""
    left_counts = {1: 30, 2: 30, 3: 1, 4: 30, 6: 1, 8: 1, None: 9}
    right_counts = {1: 20, 2: 1, 3: 30, 5: 30, 7: 1, 8: 2, None: 9}
    return [
        frame(
            spark,
            f"k long, {name} long",
            [(k, i % 7) for k in key_counts for i in range(key_counts[k])],
        )
        for name, key_counts in (("a", left_counts), ("b", right_counts))
    ]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_unsalted_join(join_sides, how):
    left_df, right_df = join_sides
    salted_df = salted_join(left_df, right_df, ["k"], how, slice_rows=2)
    unsalted_df = left_df.join(right_df, "k", how)
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(0, 400, numPartitions=1).selectExpr("1 AS k"), "one_file"
    )
    joined_df = salted_join(duplicates_df, duplicates_df, ["k"], slice_rows=20)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_count_by_key_includes_null_keys(join_sides):
    counts_df = count_by_key(dict(zip("lr", join_sides)), ["k"])
    assert collect_sorted_rows(counts_df)[:3] == [(None, 9, 9), (1, 30, 20), (2, 30, 1)]


def test_fingerprints_distinguish_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    hashed_df = fingerprints(frame(spark, "x string, y string", rows * 2))
    assert hashed_df.distinct().count() == len(rows)


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    rows = [
        (1, 1, "old", 2),
        (1, 2, None, 3),
        (2, None, "unversioned", 1),
        (2, -5, "new", 1),
    ]
    latest_df = latest_per_key(
        frame(spark, "k long, v long, t string, n long", rows), "k", ["v"], "n"
    )
    assert collect_sorted_rows(latest_df) == [(1, 2, None, 5), (2, -5, "new", 2)]


def test_top_with_multiplicity_does_not_fully_expand_large_counts(spark):
    df = frame(spark, "t string, n long", [("c", 1), ("b", 10**15), ("a", 2)])
    assert [
        row.t for row in top_with_multiplicity(df, "n", ["t"], 4).collect()
    ] == list("aabb")


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(range(400)))
    edges += [(-(2**63), leaf) for leaf in range(1000, 1300)] + [(2**63 - 1, 2**63 - 1)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ] * 2
    expected = {}
    for src, dst in edges:
        merged = expected.get(src, frozenset([src])) | expected.get(
            dst, frozenset([dst])
        )
        expected |= dict.fromkeys(merged, merged)

    with session_settings(spark, NO_COALESCE_CONF):
        labels_df = connected_components(
            frame(spark, "src long, dst long", edges).repartition(6)
        )
    actual = {}
    for node, component in labels_df.collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_connected_components_handles_empty_graph(spark):
    assert connected_components(frame(spark, "src long, dst long", [])).collect() == []


def make_baskets_df(spark, item_col, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return frame(spark, f"basket long, {item_col} string", rows)


def test_frequent_itemsets(spark):
    rng = random.Random(0)
    baskets = [
        set(rng.choices("aaabbcdeé😀fghijk", k=rng.randrange(8))) for _ in range(120)
    ]
    baskets += [set("uvwxyz")] * 6
    support_counts = Counter(
        c for b in baskets for k in (2, 3, 4) for c in combinations(sorted(b), k)
    )
    actual_df = frequent_itemsets(
        make_baskets_df(spark, "item", baskets), "basket", 6, max_size=4
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        [(list(c), n) for c, n in support_counts.items() if n >= 6]
    )


def test_frequent_pairs(spark):
    rng = random.Random(0)
    left, right = (
        [set(rng.choices("aaabbcdefg", k=k % 4)) for k in range(n)] for n in (90, 80)
    )
    pair_counts = Counter(
        pair for baskets in zip(left, right) for pair in product(*baskets)
    )
    expected = [
        (
            x,
            y,
            n,
            sum(x in basket for basket in left),
            sum(y in basket for basket in right),
        )
        for (x, y), n in pair_counts.items()
        if n >= 5
    ]
    actual_df = frequent_pairs(
        make_baskets_df(spark, "x", left),
        make_baskets_df(spark, "y", right),
        "basket",
        5,
    )
    assert collect_sorted_rows(
        actual_df, "x", "y", "baskets", "left_baskets", "right_baskets"
    ) == sorted(expected)


def test_one_edit_neighbours(spark):
    def has_edit_distance_one(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(0)
    suffixes = {"".join(rng.choices("ab😀", k=rng.randint(1, 6))) for _ in range(120)}
    # The long prefix yields names both below and above the length threshold for hashing keys.
    names = sorted(prefix + suffix for prefix in ("", "x" * 60) for suffix in suffixes)
    neighbours = [
        [j for j, other in enumerate(names) if has_edit_distance_one(name, other)]
        for name in names
    ]
    actual_df = count_one_edit_neighbours(
        frame(spark, "rank long, name string", enumerate(names))
    )
    assert collect_sorted_rows(actual_df) == [
        (i, len(ranks), min(i, *ranks)) for i, ranks in enumerate(neighbours) if ranks
    ]
