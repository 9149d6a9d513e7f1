"""Count edges within large groups of near-duplicate vectors without pairwise comparisons.

By the triangle inequality, two vectors share an edge if both lie within half the threshold angle of
the same centroid. The vectors around a centroid therefore form a clique, whose size determines its
edge count. The choice of centroids affects only performance: a good centroid avoids O(n^2) cosine
similarity computations for a group of n vectors.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfspan.llm.projection_forest import ProjectionForest, split_by_dimension
from shelfspan.llm.tasks import Batches, Columns, map_batches

NO_CLIQUE = -1

# Well above the rounding error of a cosine, so every pair in a clique safely meets the threshold.
_TOLERANCE = 1e-9


def compute_centroids(
    vectors: DataFrame, forest: ProjectionForest, leaves: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Return the normalised centroid of each given `(dimension, leaf)` in the first tree.

    Intended for a small number of leaves, since the sums are collected to the driver.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(float)
        for dimension, _, unit_vectors in split_by_dimension(batches):
            row_indices, leaf_ids = forest.leaves(unit_vectors, [0])
            for clique, (leaf_dimension, leaf) in enumerate(leaves):
                if leaf_dimension == dimension:
                    totals[clique] += unit_vectors[row_indices[leaf_ids == leaf]].sum(
                        axis=0
                    )
        for clique, total in totals.items():
            yield np.full(len(total), clique), np.arange(len(total)), total

    partial_sums = map_batches(
        vectors.select("embedding"),
        compute_partial_sums,
        "clique int, axis int, total double",
    )
    centroids = [np.zeros(dimension) for dimension, _ in leaves]
    for clique, axis, total in (
        partial_sums.groupBy("clique", "axis").sum("total").collect()
    ):
        centroids[clique][axis] = total
    return [centroid / (np.linalg.norm(centroid) or 1.0) for centroid in centroids]


def assign_cliques(
    vectors: DataFrame, centroids: list[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add `clique`: the index of the first centroid within half the threshold angle, or `NO_CLIQUE`."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _TOLERANCE

    def assign(batches: Batches) -> Iterator[Columns]:
        for dimension, batch, unit_vectors in split_by_dimension(batches):
            clique_ids = [
                i for i, centroid in enumerate(centroids) if len(centroid) == dimension
            ]
            directions = np.reshape([centroids[i] for i in clique_ids], (-1, dimension))
            is_near = np.column_stack(
                [
                    unit_vectors @ directions.T >= half_angle_cosine,
                    np.ones(len(unit_vectors), bool),
                ]
            )
            yield *batch.columns, np.array([*clique_ids, NO_CLIQUE])[
                is_near.argmax(axis=1)
            ]

    input_schema = "".join(f"{name} {dtype}, " for name, dtype in vectors.dtypes)
    return map_batches(vectors, assign, f"{input_schema}clique int")


def build_clique_edges(vectors: DataFrame) -> DataFrame:
    """Return an edge from each clique member (`node`) to the clique's smallest ID (`root`).

    `n_links` is the node's weighted degree within the clique.
    """
    members = vectors.filter(col("clique") != NO_CLIQUE)
    # One row per centroid, so this is small enough to broadcast.
    clique_stats = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("weight").alias("n")
    )
    joined = members.join(broadcast(clique_stats), "clique")
    return joined.select("node", "root", (col("n") - col("weight")).alias("n_links"))
