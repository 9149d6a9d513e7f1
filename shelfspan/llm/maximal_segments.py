"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """A segment's first and last item indices, and the cumulative scores before and after it."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def find_maximal_segments(
    positive_items: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, in order.

    Only items with a positive score can start or end a segment, so `positive_items` contains just
    those, each as its index and the cumulative sum of all scores before and after it.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative score.
    prev_lower: list[int] = []
    for index, low, high in positive_items:
        first, candidate = index, len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].low >= low:
                candidate = prev_lower[candidate]
            if candidate < 0 or segments[candidate].high >= high:
                break
            first = segments[candidate].first
            low = segments[candidate].low
            merge_start = candidate
            candidate = prev_lower[merge_start]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(Segment(first, index, low, high))
        prev_lower.append(candidate)
    return segments
