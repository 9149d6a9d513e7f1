"""Split texts into short segments so that identical byte windows can be grouped by key.

A window's anchor is its minimizer, the minimum hash of its k-grams, so identical windows have the
same anchor. A segment is a run of consecutive windows with the same anchor. Every window of a text
belongs to exactly one segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfspan.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    read_integers,
    find_run_offsets,
)

# Number of windows hashed at a time, chosen so that the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15


class Segments(NamedTuple):
    """Segments in columnar form. `contents` holds their bytes, padded to a fixed width."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    contents: np.ndarray

    def take(self, indexer: np.ndarray) -> Segments:
        return Segments(*(column[indexer] for column in self))

    def texts(self) -> pa.Array:
        """Return the contents without padding."""
        padded = self.contents.view(np.uint8).reshape(-1, self.contents.itemsize)
        content_mask = (
            np.arange(self.contents.itemsize, dtype=np.int32) < self.lengths[:, None]
        )
        return to_binary_array(padded[content_mask], lengths_to_offsets(self.lengths))


@dataclass(frozen=True)
class WindowGeometry:
    """Anchor sizing and segmentation for sliding windows of `width` bytes."""

    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window must have at least one byte")

    @property
    def anchor_bytes(self) -> int:
        """The k-gram length, a power of two near two thirds of the window width.

        This makes chance matches rare while keeping the number of segments low.
        """
        return 2 ** (max(1, 2 * self.width // 3).bit_length() - 1)

    @property
    def per_segment(self) -> int:
        """The maximum windows per segment, which is how many windows contain a given k-gram."""
        return self.width - self.anchor_bytes + 1

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Segment texts and return each segment's anchor, text index, start in text and length."""
        change_points, anchors = self._anchor_changes(data)
        # Windows must start before their text's limit, or they would extend into the next text.
        limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        boundaries = np.sort(
            np.concatenate([change_points, offsets, limits]), kind="stable"
        )
        starts = boundaries[:-1]
        n_windows = np.diff(boundaries)
        text_indices = np.searchsorted(offsets[1:-1], starts, "right")
        n_windows[starts >= limits[text_indices]] = 0

        # Split runs longer than `per_segment` windows, which only occur in periodic text.
        n_parts = -(-n_windows // self.per_segment)
        run_indices = np.repeat(np.arange(len(starts)), n_parts)
        part_offsets = concat_ranges(0, n_parts)
        part_offsets *= self.per_segment
        starts = starts[run_indices] + part_offsets
        text_indices = text_indices[run_indices]
        lengths = (
            np.minimum(n_windows[run_indices] - part_offsets, self.per_segment)
            + self.width
            - 1
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        starts -= offsets[text_indices]
        return [
            anchors,
            text_indices,
            starts.astype(np.int32),
            lengths.astype(np.int32),
        ]

    def copy(
        self, data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the zero-padded contents of the segments starting at `positions`."""
        max_length = self.width + self.per_segment - 1
        rows = sliding_window_view(
            np.append(data, np.zeros(max_length, np.uint8)), max_length
        )[positions]
        rows *= np.arange(max_length, dtype=np.int32) < lengths[:, None]
        return rows.view(f"V{max_length}").ravel()

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the new anchor at each."""
        positions = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.width + 1, _CHUNK_SIZE):
            chunk_anchors = self._anchors(
                data[start : start + _CHUNK_SIZE + self.width - 1]
            )
            change_points = find_run_offsets(chunk_anchors)[:-1]
            positions.append(start + change_points)
            anchors.append(chunk_anchors[change_points])
        positions = np.concatenate(positions)
        anchors = np.concatenate(anchors)
        change_points = find_run_offsets(anchors)[:-1]
        return positions[change_points], anchors[change_points]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return every window's anchor, computing k-gram hashes and sliding minima by doubling."""
        span = min(8, self.anchor_bytes)
        hashes = mix64(
            read_integers(data, slice(len(data) - span + 1), span) + GOLDEN_GAMMA
        )
        while span < self.anchor_bytes:
            hashes = (
                hashes[:-span] * (GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[span:]
            )
            span *= 2
        span = 1
        while step := min(span, self.per_segment - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes
