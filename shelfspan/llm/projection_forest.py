"""A forest of random-projection spill trees for unit vectors.

Each node splits on a random hyperplane through the origin, and vectors near it go to both children.
The hyperplanes depend only on a seed, so any task can route any vector without building or
broadcasting an index, and the collision probability of a similar pair is independent of the data.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfspan.llm.arrays import mix64

# The nodes of a level share a pool of this many hyperplanes, which bounds memory at any depth.
PLANES_PER_LEVEL = 16
# A leaf id stores its path in this many low bits and its tree index in the bits above.
PATH_BITS = 44


@dataclass(frozen=True)
class ProjectionForest:
    """`spill` is the half-width of the overlap, in standard deviations of a projection."""

    n_trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        leaf_size: int,
        spill: float,
        cosine: float,
        miss: float,
        seed: int,
    ) -> ProjectionForest:
        """Size a forest for leaves of about `leaf_size` and false negative rate `miss` at `cosine`."""
        shrink_factor = 2 / (1 + math.erf(spill / math.sqrt(2)))
        depth = min(
            PATH_BITS, math.ceil(math.log(max(n_vectors / leaf_size, 1), shrink_factor))
        )
        tree_miss_rate = 1 - (1 - separation_probability(cosine, spill)) ** depth
        n_trees = math.ceil(math.log(miss, tree_miss_rate)) if tree_miss_rate > 0 else 1
        return cls(n_trees, depth, spill, seed)

    def leaves(
        self, vectors: np.ndarray, trees: Iterable[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index and leaf id for every leaf that each vector reaches in `trees`."""
        row_indices, leaf_ids = [], []
        for tree in trees:
            rows = np.arange(len(vectors))
            paths = np.zeros(len(vectors), np.int64)
            for planes in _generate_hyperplanes(
                self.seed, tree, self.depth, vectors.shape[1]
            ):
                projections = np.vecdot(
                    vectors[rows], planes[mix64(paths) % PLANES_PER_LEVEL]
                )
                left = projections < self.spill
                right = projections >= -self.spill
                rows = np.append(rows[left], rows[right])
                paths = np.append(2 * paths[left], 2 * paths[right] + 1)
            row_indices.append(rows)
            leaf_ids.append(tree << PATH_BITS | paths)
        return np.concatenate(row_indices), np.concatenate(leaf_ids)


def separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that two unit vectors share no child after a random split.

    Their projections are m + d and m - d for independent normal m and d. They are separated if |d|
    exceeds the spill by more than |m|; the probability of that is integrated over d.
    """
    std_m = math.sqrt((1 + cosine) / 2)
    std_d = math.sqrt((1 - cosine) / 2)
    z = np.linspace(0, 8, 2001)
    conditional_probs = [
        math.erf(max(z_score * std_d - spill, 0) / std_m / math.sqrt(2))
        for z_score in z
    ]
    return float(
        np.trapezoid(conditional_probs * np.exp(-(z**2) / 2), z)
        * math.sqrt(2 / math.pi)
    )


def to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize embeddings into float64 rows. They must be finite, nonzero and equal in length."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Split batches by `embedding` dimension, yielding the dimension, rows and unit vectors."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            sub_batch = batch.filter(dimensions == dimension)
            yield dimension, sub_batch, to_unit_vectors(sub_batch["embedding"])


@functools.lru_cache(maxsize=64)
def _generate_hyperplanes(
    seed: int, tree: int, depth: int, dimension: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, tree])
    return rng.standard_normal((depth, PLANES_PER_LEVEL, dimension), np.float32).astype(
        float
    )
