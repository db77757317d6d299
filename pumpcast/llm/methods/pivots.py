"""Near-duplicate fingerprint search using a pivot distance table (Micó et al., 1994).

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on the distance between them. The largest such bound prunes most candidate pairs.
"""

import numpy as np

from pumpcast.llm.support.arrays import splitmix64

PIVOT_COUNT = 32

# Number of pivots compared per batch. Each batch only checks the remaining candidate pairs.
COLUMN_BATCH_SIZE = 4


def build_pivot_table(
    fingerprints: np.ndarray, pivot_count: int = PIVOT_COUNT
) -> np.ndarray:
    """Return `table[pivot, fingerprint]`, the Hamming distances to fixed pseudorandom pivots."""
    pivots = splitmix64(np.arange(pivot_count))
    return np.stack([np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]).view(
        np.int8
    )


def find_cluster_roots(
    fingerprints: np.ndarray, cell_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest fingerprint in each fingerprint's connected component.

    Two fingerprints are connected if they share a cell and their Hamming distance is at most
    `radius`. `cell_ids` are zero-based. Pairs are merged as they are found, so the full edge list
    is never materialized.
    """
    table = build_pivot_table(fingerprints)
    # Sorting by cell and first-pivot distance puts each fingerprint's candidates directly after it.
    sort_keys = cell_ids * (65 + radius) + table[0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    table = table[:, order]
    sorted_fingerprints = fingerprints[order]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + radius, side="right"
    ) - np.arange(len(order))

    roots = np.arange(len(order))
    active = np.arange(len(order))
    for gap in range(1, window_sizes.max(initial=0)):
        left = active = active[window_sizes[active] > gap]
        for start in range(1, len(table), COLUMN_BATCH_SIZE):
            distances = table[start : start + COLUMN_BATCH_SIZE]
            differences = distances.take(left, axis=1) - distances.take(
                left + gap, axis=1
            )
            left = left[np.abs(differences).max(axis=0) <= radius]
        left = left[
            np.bitwise_count(
                sorted_fingerprints[left] ^ sorted_fingerprints[left + gap]
            )
            <= radius
        ]
        roots = _union_pairs(roots, left, left + gap)

    cluster_min = sorted_fingerprints.copy()
    np.minimum.at(cluster_min, roots, sorted_fingerprints)
    representatives = np.empty_like(cluster_min)
    representatives[order] = cluster_min[roots]
    return representatives


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find. Paths are fully compressed on input and output."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
