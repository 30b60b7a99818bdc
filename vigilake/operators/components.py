"""Connected components of a graph with 64-bit node IDs.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): each iteration draws a new random ranking and merges every node into its
lowest-ranked neighbor. The node count shrinks by a constant factor per iteration, so even a long
chain converges in O(log n) iterations. Each task first resolves its own partition's edges, like
a map-side combiner, so most iterations shrink the graph much further.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import large
from vigilake.session import materialize, ship_library

# Number of Arrow batches of edges that a task processes at a time, to bound memory usage.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`src`, `dst`) with its `component`.

    Each component is labeled with the ID of one of its nodes.
    """
    rng = random.Random(0)
    mappings = []
    while not mappings or not edges.isEmpty():
        roots = materialize(_local_roots(edges, rng.getrandbits(64) | 1), "roots")
        mapping = roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        mappings.append(materialize(mapping, "merges"))
        edges = materialize(_contract_edges(roots, mappings[-1]), "edges")

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined_df = prev_mapping.join(large(final_labels), "component", "left")
        labels = joined_df.selectExpr("node", "coalesce(final, component) AS component")
        labels = materialize(labels, "labels")
    return labels


def min_reachable_nodes(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(num_nodes)`, in memory."""
    root = np.arange(num_nodes)
    # Union-find: attach each root to its smallest neighboring root, then compress the paths.
    while (root[src] != root[dst]).any():
        src_roots, dst_roots = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(roots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between contracted nodes, excluding self-loops."""
    return (
        roots.join(large(mapping.selectExpr("node", "component AS a")), "node")
        .join(large(mapping.selectExpr("node AS root", "component AS b")), "root")
        .filter("a != b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        .distinct()
    )


def _local_roots(edges: DataFrame, multiplier: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within each chunk of a partition.

    A node's rank is its ID times the odd `multiplier`, modulo 2**64, so ranks are unique.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edge_table = pa.Table.from_batches(chunk)
            endpoints = np.concatenate(
                [edge_table["src"].to_numpy(), edge_table["dst"].to_numpy()]
            )
            endpoint_ranks = (endpoints.view(np.uint64) * np.uint64(multiplier)).view(
                np.int64
            )
            ranks, first_indices, inverse = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            root_indices = min_reachable_nodes(len(ranks), *np.split(inverse, 2))
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[root_indices],
                    "rank": ranks[root_indices],
                }
            )

    ship_library(edges.sparkSession)
    return edges.select("src", "dst").mapInArrow(
        find_roots, "node long, root long, rank long"
    )
