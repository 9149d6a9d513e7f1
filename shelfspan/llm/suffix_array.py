"""Suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase processes suffix groups in descending order and appends each group's prefix to the
prefixes of its members' previous smaller suffixes. This leaves the suffixes grouped and ordered by
their longest Lyndon prefixes. The second phase sorts each group by following the previous smaller
suffix pointers from every suffix that is already placed. No lexicographic renaming or recursion is
needed.

Both phases are sequential within a text, so they are vectorized across texts: each array operation
advances every text by one step.
"""

import numpy as np

from shelfspan.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text in a byte buffer, as positions into that buffer."""
    # Insert a sentinel, smaller than any byte, after each text and before the first one.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    text_indices = offsets_to_parent_indices(np.append(0, sentinels + 1))
    group_starts, prev_smaller = _group_by_lyndon_prefix(
        text_indices * 257 + symbols, sentinels
    )
    order = _emit_groups(group_starts, prev_smaller, sentinels)
    return (order - text_indices)[symbols[order] > 0]


def _group_by_lyndon_prefix(
    keys: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first slot of each position's final group, and its previous smaller suffix."""
    groups = _Groups(keys)
    prev_smaller = np.zeros(len(keys), np.int64)
    # Positions in unprocessed groups form a doubly linked list. Each prefix extends to the next
    # node, so the left neighbour is either in the same group or the previous smaller suffix.
    prev_pos = np.arange(-1, len(keys) - 1)
    next_pos = np.arange(1, len(keys) + 1)
    is_sentinel = np.zeros(len(keys), bool)
    is_sentinel[sentinels] = True

    low, high = sentinels[:-1] + 1, sentinels[1:]
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        group_starts = groups.first_slot[groups.order[high]]
        members = np.sort(
            groups.order[concat_ranges(group_starts, high - group_starts + 1)]
        )
        high = group_starts - 1

        # A run of adjacent members repeats the same prefix and shares one parent.
        is_run_boundary = np.ones(len(members) + 1, bool)
        is_run_boundary[1:-1] = prev_pos[members[1:]] != members[:-1]
        run_offsets = np.flatnonzero(is_run_boundary)
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        parents = prev_pos[members[run_offsets[:-1]]]
        successors = next_pos[members[run_offsets[1:] - 1]]
        prev_smaller[members] = np.repeat(parents, run_lengths)
        next_pos[parents], prev_pos[successors] = successors, parents

        in_text = ~is_sentinel[parents]
        groups.promote(parents[in_text], run_lengths[in_text])
    return groups.first_slot, prev_smaller


def _emit_groups(
    group_starts: np.ndarray, prev_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Induce the final order, filling each group as the scan reaches the suffixes after its prefix."""
    order = np.zeros(len(group_starts), np.int64)
    next_free_slot = np.arange(len(group_starts))
    order[group_starts[sentinels]] = sentinels
    is_pending = np.ones(len(group_starts), bool)
    is_pending[sentinels] = False

    # Each text needs two steps per byte: one to place a suffix and one to advance to the next slot.
    n_steps = 2 * (np.diff(sentinels) - 1)
    longest_first = np.argsort(-n_steps)
    slots = sentinels[:-1][longest_first] + 1
    candidates = sentinels[1:][longest_first] - 1
    n_active = np.searchsorted(
        -n_steps[longest_first], -np.arange(n_steps.max(initial=0))
    )
    for count in n_active.tolist():
        slots = slots[:count]
        candidates = candidates[:count]
        should_place = is_pending[candidates]
        placed = candidates[should_place]
        placed_groups = group_starts[placed]
        order[next_free_slot[placed_groups]] = placed
        next_free_slot[placed_groups] += 1
        is_pending[placed] = False
        slots += ~should_place
        candidates = np.where(should_place, prev_smaller[candidates], order[slots] - 1)
    return order


class _Groups:
    """An ordered partition of positions. Each group is a slot range identified by its first slot."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.slot, self.first_slot, self.size = np.zeros((3, len(keys)), np.int64)
        offsets = find_run_offsets(keys[self.order])
        self.slot[self.order] = np.arange(len(keys))
        self.first_slot[self.order] = np.repeat(offsets[:-1], np.diff(offsets))
        self.size[offsets[:-1]] = np.diff(offsets)

    def promote(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Split positions into new groups, one per rank, directly after their current groups."""
        keys = self.first_slot[positions] << 32 | ranks
        sort_indices = np.argsort(keys, kind="stable")
        positions = positions[sort_indices]
        keys = keys[sort_indices]
        group_offsets = find_run_offsets(keys >> 32)
        old_groups = keys[group_offsets[:-1]] >> 32
        n_moved = group_offsets[1:] - group_offsets[:-1]
        self.size[old_groups] -= n_moved
        boundary = old_groups + self.size[old_groups]
        target_slots = concat_ranges(boundary, n_moved)

        rank_offsets = find_run_offsets(keys)
        new_groups = target_slots[rank_offsets[:-1]]
        new_sizes = rank_offsets[1:] - rank_offsets[:-1]
        self.first_slot[positions] = np.repeat(new_groups, new_sizes)
        self.size[new_groups] = new_sizes

        # Positions that stay in the old group but occupy a target slot move to the vacated slots.
        boundary = np.repeat(boundary, n_moved)
        occupants = self.order[target_slots]
        source_slots = self.slot[positions]
        displaced = occupants[self.first_slot[occupants] < boundary]
        vacated_slots = source_slots[source_slots < boundary]
        self.order[vacated_slots], self.slot[displaced] = displaced, vacated_slots
        self.order[target_slots], self.slot[positions] = positions, target_slots
