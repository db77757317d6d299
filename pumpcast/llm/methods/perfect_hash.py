"""A minimal perfect hash function using about three bits per key (Limasset et al., 2017).

Each level is a bit array. A key that hashes to a position without a collision sets that bit, and
colliding keys move to the next level. A key's slot is its bit's rank: the number of set bits
before it.
"""

from dataclasses import dataclass

import numpy as np

from pumpcast.llm.support.arrays import splitmix64, lengths_to_offsets

# Bits allocated per remaining key at each level. Higher values build faster but use more memory.
BITS_PER_KEY = 2


@dataclass
class PerfectHash:
    """Maps the `n` distinct 128-bit keys that it was built from one-to-one onto `range(n)`."""

    bits: np.ndarray
    level_sizes: list[int]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function from the high and low 64 bits of each key. Keys must be unique."""
        levels = []
        while len(high):
            size = -(-BITS_PER_KEY * len(high) // 64) * 64
            positions = _bit_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(bits.view("<u8"), [len(level) for level in levels])

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key gets -1 or another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (size, start) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            positions = start + _bit_positions(high[pending], low[pending], level, size)
            word_indices, bit_offsets = np.divmod(positions, 64)
            masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = self.bits[word_indices] & masks != 0
            ranks = word_ranks[word_indices] + np.bitwise_count(
                self.bits[word_indices] & (masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    hashes = splitmix64(
        splitmix64(high.view(np.uint64) ^ splitmix64(level)) ^ low.view(np.uint64)
    )
    return (hashes % np.uint64(size)).view(np.int64)
