"""Ragged arrays and 64-bit hashing in NumPy.

A ragged array is a flat array plus `offsets`: segment `i` is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1))
    non_empty = offsets[:-1] < offsets[1:]
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=np.float64
    )
    return sums


def segment_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first element of each segment."""
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    return mask[:-1]


def run_offsets(values: np.ndarray, breaks: np.ndarray | bool = False) -> np.ndarray:
    """Return the offsets of runs of equal values. A run also starts wherever `breaks` is true."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[:-1] |= breaks
    return np.flatnonzero(is_start)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each total less than `budget`, excluding their first item."""
    return starmap(
        slice, pairwise(run_offsets(np.cumsum(sizes, dtype=np.int64) // budget))
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values. Return each element's code and one input index per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = np.atleast_1d(values).astype(np.uint64)
    mixed += np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of each hash, as an index into a table of `2**num_bits` entries."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


class SpanHasher:
    """Polynomial rolling hash of any span in constant time, independent of the span's position."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols + np.uint64(1)) * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(GOLDEN_GAMMA, -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return splitmix64(shifted * self._unshift)


def to_struct_array(struct_type: pa.StructType, *columns) -> pa.StructArray:
    """Combine columns into an Arrow struct array of the given type."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
