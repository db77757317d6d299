"""Shortest-pack-first histogram packing (Krell et al., 2021).

The algorithm operates on counts rather than individual pieces: packs that contain the same lengths
share one pattern. Each length adds at most three patterns, regardless of corpus size.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A group of `packs` identical packs, each holding `used` tokens as `(length, copies)` pairs."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def with_piece(self, length: int, num_packs: int) -> "Pattern":
        """Return `num_packs` of these packs with one piece appended. Add pieces longest first."""
        *head, (last_length, copies) = self.contents
        tail = (
            [(last_length, copies + 1)]
            if last_length == length
            else [(last_length, copies), (length, 1)]
        )
        return Pattern(self.used + length, (*head, *tail), num_packs)


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns holding exactly `histogram[length]` pieces of each length, fullest first.

    Lengths are placed in descending order, each into the shortest packs. When a length does not fit
    in those, new packs are opened and filled with as many pieces of that length as fit.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.with_piece(length, num_placed))
            if num_placed < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_placed)
                )
            remaining -= num_placed
        max_copies = capacity // length
        for copies, num_packs in (
            (max_copies, remaining // max_copies),
            (remaining % max_copies, 1),
        ):
            if copies and num_packs:
                heapq.heappush(
                    patterns, Pattern(length * copies, ((length, copies),), num_packs)
                )
    return sorted(patterns, reverse=True)
