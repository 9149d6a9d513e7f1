"""Distributed union-find for connected components. No graph or component has to fit in one task."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit

from shelfspan.llm.arrays import coalesce_batches
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize

# Number of edges a task contracts at once. Larger batches only reduce the number of iterations.
EDGES_PER_BATCH = 1_000_000
EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest ID in its component (`root`).

    Component roots and nodes that have only self-loops are omitted.

    Each iteration partitions the edges by source node, and every task contracts its edges into
    stars. Pointer jumping then redirects any edge whose target has a parent to that parent.
    `contract_edges` always emits the centre of a star as the target, so this potentially skewed key
    is shuffled only in an aggregation with a map-side combine and in a join whose skewed partitions
    Spark can split.
    """
    edges = edges.toDF("node", "root").dropna()
    while True:
        star_edges = map_batches(
            edges.repartition("node"), _contract_edge_batches, EDGE_SCHEMA
        )
        forest = materialize(star_edges, "forest")
        unconverged = materialize(_find_unconverged_nodes(forest), "unsettled")
        if unconverged.isEmpty():
            return forest
        with_parents = forest.join(
            unconverged.withColumnRenamed("node", "root"), "root", "left"
        )
        edges = with_parents.select("node", coalesce("parent", "root").alias("root"))


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.append(left, right), return_inverse=True)
    roots = nodes[find_roots(len(nodes), *node_indices.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on zero-indexed nodes and return the smallest index in each node's component."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _contract_edge_batches(batches: Batches) -> Iterator[Columns]:
    for batch in coalesce_batches(batches, EDGES_PER_BATCH):
        yield contract_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and children, with their smallest parent."""
    endpoints = forest.union(forest.select("root", lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"),
        ((F.min("root") < F.max("root")) | bool_or(isnull("root"))).alias("unsettled"),
    )
    return nodes.filter(isnotnull("parent") & col("unsettled")).select("node", "parent")
