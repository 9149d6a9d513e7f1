"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import itertools

import numpy as np
import pyarrow as pa

from shelfspan.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from shelfspan.llm.words import Hashes, hash_windows, hash_words, lower_ascii

# A signature value stores a rank in its high bits and a random fraction in its low bits.
FRACTION_BITS = 48

_ELEMENTS_PER_CHUNK = 2**15


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing."""
    data, offsets = to_byte_buffer(texts)
    values, offsets = hash_windows(
        hash_words(lower_ascii(data), offsets), shingle_words
    )
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_indices = find_run_offsets(values, offsets_to_parent_indices(offsets))[:-1]
    return Hashes(values[distinct_indices], np.searchsorted(distinct_indices, offsets))


def compute_signatures(shingle_sets: Hashes, size: int) -> np.ndarray:
    """Return a signature of `size` values for each set.

    Two signatures match at a position with probability equal to the sets' Jaccard similarity.

    Each element draws a random permutation of the signature positions and generates, for the j-th
    of them, the candidate value j plus a random fraction. Each position keeps its minimum. An
    element uses each rank only once, so it rarely supplies two minima, which lowers the variance.
    It stops early once its next rank exceeds all values of the signature, so in a large set an
    element needs only one iteration.
    """
    signatures = np.full(
        (len(shingle_sets.lengths), size), size << FRACTION_BITS, np.uint64
    )
    set_indices = offsets_to_parent_indices(shingle_sets.offsets)
    for start in range(0, len(set_indices), _ELEMENTS_PER_CHUNK):
        chunk = slice(start, start + _ELEMENTS_PER_CHUNK)
        first, last = set_indices[chunk][[0, -1]]
        _update_signatures(
            signatures[first : last + 1],
            set_indices[chunk] - first,
            shingle_sets.values[chunk],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` contiguous bands and return one LSH key per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _update_signatures(
    signatures: np.ndarray, set_indices: np.ndarray, rng_states: np.ndarray
) -> None:
    """Update the minima in `signatures` in place for a chunk of elements, one rank at a time."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(set_indices)
    )
    perm_offsets = np.arange(len(set_indices)) * size
    for rank in range(size):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        swap_indices = (
            perm_offsets
            + rank
            + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        )
        positions = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        candidates = mix64(random_bits) >> (64 - FRACTION_BITS) | np.uint64(
            rank << FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * size + positions, candidates
        )

        is_active = (signatures.max(axis=1) >> FRACTION_BITS > rank)[set_indices]
        if not is_active.any():
            return
        set_indices = set_indices[is_active]
        rng_states = rng_states[is_active]
        perm_offsets = perm_offsets[is_active]
