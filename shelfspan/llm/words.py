"""Compute 64-bit hashes of words and word n-grams for batches of texts.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage
return). All separators are ASCII, so texts can be split as UTF-8 bytes without decoding.
"""

from typing import NamedTuple

import numpy as np

from shelfspan.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)

SHINGLE_WORDS = 5
NUM_LSH_KEYS = 4


class Hashes(NamedTuple):
    """Hashes for a batch of texts, stored as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20))


def find_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True in `mask`, within each text."""
    prev_mask = np.append(False, mask)
    next_mask = np.append(mask, False)
    is_start = next_mask > prev_mask
    is_end = prev_mask > next_mask
    is_start[offsets], is_end[offsets] = next_mask[offsets], prev_mask[offsets]
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Hashes:
    """Split each text on ASCII whitespace and hash its words."""
    starts, ends = find_spans(~is_space(data), offsets)
    return Hashes(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_windows(words: Hashes, width: int) -> Hashes:
    """Hash each sliding window of `width` words, in order. Shorter non-empty texts get one hash."""
    n_words = words.lengths
    # Zero-pad each text so that windows do not cross into the next one.
    padded_starts = words.offsets[:-1] + np.arange(len(n_words)) * width
    padded = np.zeros(len(words.values) + (len(n_words) + 1) * width, np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = words.values
    window_hashes = padded[:-width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift - width]
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return Hashes(
        mix64(window_hashes[concat_ranges(padded_starts, n_windows)]),
        lengths_to_offsets(n_windows),
    )


def compute_lsh_keys(words: Hashes) -> Hashes:
    """Return MinHash LSH keys per text. With high probability, only near-duplicates share a key."""
    shingles = hash_windows(words, SHINGLE_WORDS)
    multipliers = mix64(np.arange(1, 2 * NUM_LSH_KEYS + 1)) | np.uint64(1)
    min_hashes = np.column_stack(
        [
            reduce_lists(np.minimum, shingles.values * multiplier, shingles.offsets)
            for multiplier in multipliers
        ]
    )
    keys = mix64(min_hashes[:, ::2]) + min_hashes[:, 1::2] + multipliers[::2]
    return Hashes(keys.ravel().view(np.int64), np.arange(len(keys) + 1) * NUM_LSH_KEYS)
