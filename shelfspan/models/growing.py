"""Grow regression trees on the residuals of a logistic model, using one Spark job per tree level.

The binned rows and their log-odds stay cached on the executors. Each job builds residual histograms
for the active nodes, and only these are collected to the driver. Only the smaller of two siblings
is aggregated; the other's histogram is derived by subtraction from the parent's. Models trained on
the same rows share each job.

Residuals are quantised just enough to make every sum exact, so the trees do not depend on how the
rows are partitioned.
"""

from __future__ import annotations

import contextlib
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from shelfspan.models.binning import BinnedRows, Block

# Limits the number of updates that must be recomputed to recover a lost partition.
_CHECKPOINT_INTERVAL = 20


class Node(NamedTuple):
    """A tree node with its row count, mean residual and, for internal nodes, its split.

    Rows whose bin for feature `input` is at most `bin` go to node `left`, and the rest to node
    `left + 1`. `gain` is the variance reduction from the split.
    """

    n_rows: int
    value: float
    left: int | None = None
    input: int = -1
    bin: int = -1
    threshold: float = 0.0
    gain: float = 0.0


type Tree = list[Node]


class ScoredBlock(NamedTuple):
    """A block and its log-odds by model and row. The log-odds include the per-run `intercepts`."""

    block: Block
    log_odds: np.ndarray
    intercepts: np.ndarray | float = 0.0

    def residuals(
        self, model: int = 0, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the label minus the predicted probability."""
        return (
            self.block.labels[rows]
            - 0.5
            - 0.5 * np.tanh(self.log_odds[model][rows] / 2)
        )


class TreeGrower:
    """Distributed training state. Create instances with the `growing` context manager."""

    def __init__(self, binned: BinnedRows, n_models: int) -> None:
        def init_scored_block(fields: tuple) -> ScoredBlock:
            block = Block(*fields)
            return ScoredBlock(block, np.zeros((n_models, len(block.labels))))

        self._thresholds = binned.thresholds
        self._unit = 2.0 ** (binned.n_rows.bit_length() - 53)
        self._cuts = [
            (i, j)
            for i, cut_points in enumerate(binned.thresholds)
            for j in range(len(cut_points))
        ]
        bounds = pairwise(accumulate(map(len, binned.thresholds), initial=0))
        self._several_cuts = [
            slice(start, end) for start, end in bounds if end - start > 1
        ]
        self._cached: list[RDD] = []
        self._rows = self._keep(binned.blocks.map(init_scored_block))
        self._n_updates = 0

    def update(self, update_fn: Callable[[ScoredBlock], ScoredBlock]) -> None:
        """Lazily apply `update_fn` to every block. It runs as part of the next job."""
        self._rows = self._keep(self._rows.map(update_fn))
        self._n_updates += 1
        if self._n_updates % _CHECKPOINT_INTERVAL == 0:
            self._rows.checkpoint()

    def total(self, map_fn: Callable[[ScoredBlock], np.ndarray]) -> np.ndarray:
        """Apply `map_fn` to every block and sum the resulting arrays."""
        depth = 1 if self._rows.getNumPartitions() <= 128 else 2
        total = self._rows.map(map_fn).treeReduce(operator.add, depth)
        self.release(but=1)
        return total

    def grow(self, depths: Sequence[int], min_leaf_rows: Sequence[int]) -> list[Tree]:
        """Fit one tree to each model's residuals, subject to its depth and leaf size limits."""
        trees: list[Tree] = [[Node(0, 0.0)] for _ in depths]
        level_histograms = self._node_sums(
            trees, [(model, 0) for model in range(len(depths))]
        )
        for (model, _), histogram in level_histograms.items():
            trees[model][0] = _make_leaf(histogram[:, -1])
        for depth in range(max(depths)):
            pending = {}
            for (model, node_id), histogram in level_histograms.items():
                tree = trees[model]
                children = depths[model] and self._split(
                    tree, node_id, histogram, min_leaf_rows[model]
                )
                if children and depth + 1 < depths[model]:
                    smaller, larger = sorted(
                        children, key=lambda child: tree[child].n_rows
                    )
                    pending[model, smaller] = larger, histogram
            level_histograms = self._node_sums(trees, list(pending)) if pending else {}
            for (model, smaller), (larger, histogram) in pending.items():
                level_histograms[model, larger] = (
                    histogram - level_histograms[model, smaller]
                )
        return trees

    def release(self, but: int = 0) -> None:
        """Unpersist the cached RDDs. `but` is the number of most recent ones to retain."""
        while len(self._cached) > but:
            self._cached.pop(0).unpersist()

    def _keep(self, rdd: RDD) -> RDD:
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return rdd

    def _node_sums(self, trees: list[Tree], nodes: list[tuple[int, int]]) -> dict:
        histograms = self.total(
            partial(_build_bin_histograms, trees, nodes, len(self._cuts), self._unit)
        )
        return dict(zip(nodes, histograms, strict=True))

    def _split(
        self, tree: Tree, node_id: int, histogram: np.ndarray, min_leaf_rows: int
    ) -> list[int]:
        """Split a leaf at the highest-gain cut (the first on ties) and return any child IDs."""
        n_rows, residual_sum = histogram[:, -1]
        right = histogram[:, :-1].copy()
        for feature_slice in self._several_cuts:
            right[:, feature_slice] = right[:, feature_slice][:, ::-1].cumsum(axis=1)[
                :, ::-1
            ]
        left = histogram[:, -1:] - right
        valid_cuts = np.flatnonzero(np.minimum(left[0], right[0]) >= min_leaf_rows)
        left = left[:, valid_cuts]
        right = right[:, valid_cuts]
        gains = (
            left[0]
            * right[0]
            / n_rows**2
            * (left[1] / left[0] - right[1] / right[0]) ** 2
        )
        if not gains.any():
            return []
        best = gains.argmax()
        feature_idx, bin_idx = self._cuts[valid_cuts[best]]
        split = (
            len(tree),
            feature_idx,
            bin_idx,
            float(self._thresholds[feature_idx][bin_idx]),
            float(gains[best]),
        )
        tree[node_id] = Node(int(n_rows), float(residual_sum / n_rows), *split)
        tree += [_make_leaf(left[:, best]), _make_leaf(right[:, best])]
        return [len(tree) - 2, len(tree) - 1]


@contextlib.contextmanager
def growing(binned: BinnedRows, n_models: int = 1) -> Iterator[TreeGrower]:
    """Yield a `TreeGrower` with log-odds initialised to 0, and unpersist its cached rows on exit."""
    grower = TreeGrower(binned, n_models)
    try:
        yield grower
    finally:
        grower.release()


def predict_tree(tree: Tree, block: Block) -> np.ndarray:
    """Return the leaf value for each row in the block."""
    node_ids = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
    return np.array([node.value for node in tree]).take(
        _find_leaf_indices(tree, block, node_ids)
    )


def add_trees(
    trees: Sequence[Tree], weights: Sequence[float], scored: ScoredBlock
) -> ScoredBlock:
    """Add one tree's weighted predictions to the log-odds of each model."""
    contributions = [
        weight * predict_tree(tree, scored.block)
        for tree, weight in zip(trees, weights)
    ]
    return scored._replace(log_odds=scored.log_odds + contributions)


def _make_leaf(sums: np.ndarray) -> Node:
    return Node(int(sums[0]), float(sums[1] / sums[0]))


def _find_leaf_indices(
    tree: Tree, block: Block, node_ids: np.ndarray, root_id: int = 0
) -> np.ndarray:
    """Return each row's leaf index within the subtree rooted at `root_id`."""
    node = tree[root_id]
    if node.left is None:
        return np.full(len(block.labels), node_ids[root_id])
    left, right = (
        _find_leaf_indices(tree, block, node_ids, node.left + side) for side in (0, 1)
    )
    right -= left
    right *= block.above(node.input, node.bin).view(np.uint8)
    return np.add(left, right, out=left)


def _iter_leaf_rows(
    tree: Tree, block: Block, leaves: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node ID and row indices of each requested non-root leaf.

    Evaluating every split on all rows is cheaper than filtering to the node's rows first.
    """
    stack = [(tree[0], np.ones(len(block.labels), bool))]
    while stack:
        node, node_mask = stack.pop()
        right_mask = node_mask & block.above(node.input, node.bin)
        for child, child_mask in (
            (node.left, node_mask ^ right_mask),
            (node.left + 1, right_mask),
        ):
            if child in leaves:
                yield child, np.flatnonzero(child_mask)
            elif tree[child].left is not None:
                stack.append((tree[child], child_mask))


def _build_bundle_histograms(
    tree: Tree, model: int, leaves: Sequence[int], unit: float, scored: ScoredBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested leaf's ID and its histogram by feature bundle and code.

    Entries are complex: the real part is the row count and the imaginary part is the residual sum.
    """
    block = scored.block
    if len(tree) == 1:
        # The root always contains all rows, so reuse the precomputed counts and only sum residuals.
        residuals = np.rint(scored.residuals(model) / unit) * unit
        residual_sums = [
            np.bincount(codes, residuals, block.counts.shape[1])
            for codes in block.codes
        ]
        yield 0, block.counts + 1j * np.array(residual_sums)
        return
    for node_id, row_indices in _iter_leaf_rows(tree, block, leaves):
        # Pack count and residual into a complex number to accumulate both in one operation.
        increments = np.ones(len(row_indices), complex)
        histograms = np.zeros(block.counts.shape, complex)
        increments.imag = np.rint(scored.residuals(model, row_indices) / unit) * unit
        for histogram, codes in zip(histograms, block.codes):
            np.add.at(histogram, codes.take(row_indices).astype(np.intp), increments)
        yield node_id, histograms


def _build_bin_histograms(
    trees: list[Tree],
    nodes: list[tuple[int, int]],
    n_cuts: int,
    unit: float,
    scored: ScoredBlock,
) -> np.ndarray:
    """Return row counts and residual sums for each (model, node) pair.

    The last axis has one entry for the bin above each cut, followed by the node total.
    """
    block = scored.block
    histograms = np.zeros((len(nodes), n_cuts + 1), complex)
    for model in {model for model, _ in nodes}:
        positions = {
            node_id: i
            for i, (node_model, node_id) in enumerate(nodes)
            if node_model == model
        }
        for node_id, bundle_histograms in _build_bundle_histograms(
            trees[model], model, list(positions), unit, scored
        ):
            node_histogram = histograms[positions[node_id]]
            node_histogram[block.cuts] = np.add.reduceat(
                bundle_histograms.take(block.members), block.starts
            )
            node_histogram[-1] = bundle_histograms[0].sum()
    return np.stack([histograms.real, histograms.imag], axis=1)
