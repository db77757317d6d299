"""Locally consistent parsing by deterministic coin tossing (Mehlhorn, Sundar and Uhrig, 1997).

A text is split into blocks, each block is hashed, and the hashes are parsed recursively until one
remains. Whether a block starts at a symbol depends only on the five preceding symbols and the next
one. Identical substrings are therefore split and hashed identically regardless of their position,
except near their boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pumpcast.llm.support.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    segment_start_mask,
    run_offsets,
)

# Successive rounds reduce 64-bit hashes to labels below 128, then 14, then 8, then 6.
COIN_TOSS_ROUNDS = 4


@dataclass
class ParseLevel:
    """The phrases covering a batch of texts at one level of the parse tree.

    Phrase `i` has the hash `names[i]` and spans the characters `bounds[i]:bounds[i + 1]`.
    `offsets` groups phrases by text.
    """

    names: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def parse(code_points: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield each parse level above the character level until every text is a single phrase."""
    level = ParseLevel(
        code_points.astype(np.uint64), np.arange(len(code_points) + 1), offsets
    )
    while True:
        level = _collapse_blocks(_collapse_runs(level))
        yield level
        if np.diff(level.offsets).max(initial=0) <= 1:
            return


def deterministic_coin_toss(labels: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Reduce labels to at most six values while keeping adjacent labels distinct.

    Each new label encodes the index and value of the lowest bit in which the old label differs
    from its predecessor. Adjacent input labels must be distinct.
    """
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[is_first] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _merge_phrases(
    level: ParseLevel, boundaries: np.ndarray, hashes: np.ndarray
) -> ParseLevel:
    return ParseLevel(
        hashes, level.bounds[boundaries], np.searchsorted(boundaries, level.offsets)
    )


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal symbols into one, since coin tossing requires distinct neighbours."""
    boundaries = run_offsets(level.names, segment_start_mask(level.offsets))
    repeat_counts = (np.diff(boundaries) - 1).view(np.uint64)
    return _merge_phrases(
        level,
        boundaries,
        level.names[boundaries[:-1]] ^ repeat_counts * np.uint64(GOLDEN_GAMMA >> 1),
    )


def _collapse_blocks(level: ParseLevel) -> ParseLevel:
    """Merge symbols into blocks starting at local label maxima. Single-symbol blocks keep their hash."""
    is_block_start = np.append(segment_start_mask(level.offsets), True)
    labels = deterministic_coin_toss(level.names, is_block_start[:-1])
    is_block_start[:-1] |= (
        (labels > np.roll(labels, 1))
        & (labels > np.roll(labels, -1))
        & ~is_block_start[1:]
    )
    boundaries = np.flatnonzero(is_block_start)
    hashes = SpanHasher(level.names)(boundaries[:-1], boundaries[1:])
    singleton_blocks = np.flatnonzero(np.diff(boundaries) == 1)
    hashes[singleton_blocks] = level.names[boundaries[singleton_blocks]]
    return _merge_phrases(level, boundaries, hashes)
