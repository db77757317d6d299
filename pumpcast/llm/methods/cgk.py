"""Locality-sensitive hashing for edit distance using the CGK embedding (Chakraborty, Goldenberg and
Koucký, 2016), with exact edit distance for verifying candidate matches.

At each step, a random walk emits the symbol at its pointer, and a random bit derived from the step
and that symbol decides whether the pointer advances. Two walks misaligned by an edit tend to
realign, so a small edit distance maps to a small Hamming distance. Sampling a few coordinates of
the embedding gives a hash key on which similar sequences often collide.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pumpcast.llm.support.arrays import splitmix64

# Each coordinate is a whole word, so a few are enough to make a selective key.
SAMPLED_COORDINATES = 3

# Number of edited copies used to estimate recall, and number of repetitions added per round.
TRIALS = 600
REPETITIONS_PER_ROUND = 8


@dataclass
class WalkHashes:
    """Independent random walks over windows of `size` symbols, each with its own sampled coordinates.

    `coins` and `weights` have shape (steps, repetitions). Unsampled coordinates have weight 0.
    """

    size: int
    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, size: int, repetitions: int, rng: np.random.Generator
    ) -> "WalkHashes":
        """Generate random walks with the expected number of steps needed to traverse a window."""
        shape = (2 * size, repetitions)
        coins, weights = rng.integers(
            2**64, size=(2, *shape), dtype=np.uint64
        ) | np.uint64(1)
        # Sample one coordinate per equal-width stratum, since adjacent steps often emit the same symbol.
        bounds = np.linspace(0, 2 * size, min(SAMPLED_COORDINATES, size) + 1).astype(
            int
        )[:, None]
        sampled_steps = rng.integers(
            bounds[:-1], bounds[1:], (len(bounds) - 1, repetitions)
        )
        is_sampled = np.zeros(shape, bool)
        is_sampled[sampled_steps, np.arange(repetitions)] = True
        return cls(size, coins, weights * is_sampled)

    @classmethod
    def reaching(cls, size: int, num_edits: int, target_recall: float) -> "WalkHashes":
        """Generate enough repetitions to reach `target_recall` on copies with `num_edits` random edits."""
        rng = np.random.default_rng([size, num_edits])
        originals = splitmix64(np.arange(TRIALS * (size + num_edits))).reshape(
            TRIALS, -1
        )
        edited_copies = np.stack(
            [_apply_random_edits(row, size, num_edits, rng) for row in originals]
        )
        unmatched_pairs = np.stack([originals[:, :size], edited_copies])
        walk_batches = []
        while (
            not walk_batches or unmatched_pairs.shape[1] > (1 - target_recall) * TRIALS
        ):
            walk_batches.append(cls.draw(size, REPETITIONS_PER_ROUND, rng))
            keys = walk_batches[-1].keys(
                unmatched_pairs.ravel(), np.arange(0, unmatched_pairs.size, size)
            )
            unmatched_pairs = unmatched_pairs[
                :, np.not_equal(*np.hsplit(keys, 2)).all(axis=0)
            ]
        coins, weights = zip(*((walks.coins, walks.weights) for walks in walk_batches))
        return cls(size, np.hstack(coins), np.hstack(weights))

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute `keys[repetition, window]` for the windows at `starts`. Symbols must be non-zero."""
        # Each window ends with a 0 sentinel, which the pointer never advances past.
        windows = np.zeros((len(starts), self.size + 1), np.uint64)
        windows[:, :-1] = symbols[starts[:, None] + np.arange(self.size)]
        pointers = np.tile(
            np.arange(len(starts)) * (self.size + 1), (self.coins.shape[1], 1)
        )
        keys = np.zeros(pointers.shape, np.uint64)
        for coins, weights in zip(self.coins[:, :, None], self.weights[:, :, None]):
            emitted = windows.take(pointers)
            sampled = np.flatnonzero(weights)
            keys[sampled] += emitted[sampled] * weights[sampled]
            emitted *= coins
            pointers -= emitted.view(np.int64) >> 63
        return keys


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a substring of `text` and its earliest end.

    Uses the bit-parallel algorithm of Myers (1999), with Python integers as the column bit vectors.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            best_match = min(best_match, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best_match


def _apply_random_edits(
    symbols: np.ndarray, size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly substitute, insert or delete within the first `size` symbols, then truncate to `size`."""
    edited = symbols.tolist()
    for position in sorted(rng.choice(size, num_edits, replace=False), reverse=True):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        edited[position : position + num_removed] = [
            int(rng.integers(1, 2**64, dtype=np.uint64))
        ] * num_added
    return np.array(edited[:size], np.uint64)
