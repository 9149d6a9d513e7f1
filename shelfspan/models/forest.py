"""Batch scoring of tree ensembles without building a feature vector for each row."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfspan.models.cuts import unpack_bins

_TREE_PATTERN = re.compile(r"Tree \d+ \(weight (\S+)\):")
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Forest(NamedTuple):
    """A tree ensemble stored as per-feature split thresholds and each tree's nodes in pre-order.

    A split is a feature index and the highest bin routed to the left child, or None for a leaf.
    `values` holds each leaf's contribution to the log-odds.
    """

    thresholds: list[np.ndarray]
    splits: list[list[tuple[int, int] | None]]
    values: list[np.ndarray]

    @classmethod
    def from_description(cls, description: str, n_inputs: int, scale: float) -> Forest:
        """Parse the trees from MLlib's `toDebugString`, which prints numbers at full precision."""
        _, *parts = _TREE_PATTERN.split(description)
        weights = parts[::2]
        trees = [_NODE_PATTERN.findall(tree) for tree in parts[1::2]]
        distinct_splits = {
            (int(i), float(threshold))
            for tree in trees
            for i, threshold, _ in tree
            if i
        }
        thresholds = [[] for _ in range(n_inputs)]
        split_lookup = {}
        for feature_idx, threshold in sorted(distinct_splits):
            split_lookup[feature_idx, threshold] = feature_idx, len(
                thresholds[feature_idx]
            )
            thresholds[feature_idx].append(threshold)
        splits, values = [], []
        for weight, tree in zip(weights, trees, strict=True):
            splits.append(
                [
                    split_lookup[int(i), float(threshold)] if i else None
                    for i, threshold, _ in tree
                ]
            )
            values.append(
                scale * float(weight) * np.array([float(node[2] or 0) for node in tree])
            )
        return cls([np.array(cut_points) for cut_points in thresholds], splits, values)

    def margins(self, packed_rows: pa.ListArray) -> np.ndarray:
        """Return the log-odds for a batch of rows produced by `pack_inputs`."""
        return sum(self._steps(packed_rows), np.zeros(len(packed_rows)))

    def losses(self, packed_rows: pa.ListArray, labels: np.ndarray) -> list[float]:
        """Return the total log-loss after each tree for a batch of rows produced by `pack_inputs`."""
        signs = np.where(labels, -1.0, 1.0)
        neg_margins = np.zeros(len(packed_rows))
        losses = []
        for contribution in self._steps(packed_rows):
            neg_margins += signs * contribution
            log_term = np.log1p(np.exp(-np.abs(neg_margins)))
            losses.append(log_term.sum() + np.maximum(neg_margins, 0).sum())
        return losses

    def _steps(self, packed_rows: pa.ListArray) -> Iterator[np.ndarray]:
        bins = unpack_bins(self.thresholds, packed_rows)
        for splits, values in zip(self.splits, self.values, strict=True):
            node_ids = np.arange(len(splits), dtype=np.min_scalar_type(len(splits)))
            yield values.take(_find_leaf_indices(zip(node_ids, splits), bins))


def _find_leaf_indices(nodes: Iterator[tuple], bins: np.ndarray) -> np.ndarray:
    """Consume the next subtree from the (id, split) pairs in `nodes` and return each row's leaf."""
    node_id, split = next(nodes)
    if split is None:
        return node_id
    left = _find_leaf_indices(nodes, bins)
    right = _find_leaf_indices(nodes, bins)
    return left + (bins[split[0]] > split[1]).view(np.uint8) * (right - left)
