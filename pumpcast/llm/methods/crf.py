"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Decoding is vectorised across chains: one NumPy call advances all of them by one token. Arrays have
shape (labels, tokens).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pumpcast.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    top_bits,
)

# Long chains are decoded in windows of this many tokens, with a context margin on both sides.
WINDOW_SIZE = 448
WINDOW_MARGIN = 32


@dataclass
class Features:
    """Hashed token features, stored once per token type. Tokens with the same features share a type.

    `types` holds each token's type ID. `owners` and `hashes` are parallel arrays that pair a type ID
    with one of its feature hashes.
    """

    types: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray


class Lattice:
    """Time-major token order: the first token of every window, then the second, and so on."""

    def __init__(
        self,
        offsets: np.ndarray,
        window: int = WINDOW_SIZE,
        margin: int = WINDOW_MARGIN,
    ):
        window_counts = -(-np.diff(offsets) // window)
        chain_ids = lengths_to_segment_ids(window_counts)
        core_starts = offsets[chain_ids] + window * concat_ranges(0, window_counts)
        starts = np.maximum(core_starts - margin, offsets[chain_ids])
        lengths = (
            np.minimum(core_starts + window + margin, offsets[chain_ids + 1]) - starts
        )

        # Sort windows by descending length so that the active ones at each step form a prefix.
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        window_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, batch_sizes)]
        self.tokens = starts[window_ids] + lengths_to_segment_ids(batch_sizes)
        core_positions = self.tokens - core_starts[window_ids]
        core_indices = np.flatnonzero((core_positions >= 0) & (core_positions < window))
        self.visits = np.empty(offsets[-1], np.int64)
        self.visits[self.tokens[core_indices]] = core_indices

        bounds = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
        self.first = slice(*bounds[0]) if bounds else slice(0)
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(bounds)
        ]


@dataclass
class ChainCrf:
    """CRF parameters: `weights[label, slot]` for hashed features and `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: Features, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        lattice = Lattice(offsets)
        type_ids = features.types[lattice.tokens]
        probabilities, _, _ = forward_backward(
            self._scores(features), type_ids, lattice, self.transitions
        )
        return probabilities.take(lattice.visits, axis=1)

    def best_labels(self, features: Features, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely label sequence for each chain using Viterbi decoding."""
        lattice = Lattice(offsets)
        type_scores = self._scores(features).astype(np.float32)
        lattice_scores = type_scores.take(features.types[lattice.tokens], axis=1)
        return viterbi(lattice_scores, lattice, self.transitions.astype(np.float32))[
            lattice.visits
        ]

    def _scores(self, features: Features) -> np.ndarray:
        slots = top_bits(features.hashes, self.weights.shape[1].bit_length() - 1)
        return _grouped_sums(self.weights, slots, features.owners)


def forward_backward(
    scores: np.ndarray, type_ids: np.ndarray, lattice: Lattice, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return label marginals, expected transition counts and the total log partition over all windows.

    `scores` has one column per token type, and `type_ids` gives the type at each lattice position.
    """
    max_scores = scores.max(axis=0)
    potentials = np.exp(scores - max_scores).take(type_ids, axis=1)
    transition_potentials = np.exp(transitions)

    forward = potentials.copy()
    scale = np.empty(len(type_ids))
    scale[lattice.first] = forward[:, lattice.first].sum(axis=0)
    forward[:, lattice.first] /= scale[lattice.first]
    for prev, curr in lattice.steps:
        unscaled_forward = potentials[:, curr] * (
            transition_potentials.T @ forward[:, prev]
        )
        scale[curr] = unscaled_forward.sum(axis=0)
        forward[:, curr] = unscaled_forward / scale[curr]

    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(transition_potentials)
    potentials /= scale
    for prev, curr in reversed(lattice.steps):
        weighted_backward = potentials[:, curr] * backward[:, curr]
        backward[:, prev] = transition_potentials @ weighted_backward
        pair_sums += forward[:, prev] @ weighted_backward.T
    return (
        forward * backward,
        pair_sums * transition_potentials,
        np.log(scale).sum() + max_scores[type_ids].sum(),
    )


def viterbi(
    scores: np.ndarray, lattice: Lattice, transitions: np.ndarray
) -> np.ndarray:
    """Return the label at each lattice position on its window's highest-scoring path.

    `scores` has one column per lattice position and is modified in place.
    """
    for prev, curr in lattice.steps:
        scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    labels = scores.argmax(axis=0)
    for prev, curr in reversed(lattice.steps):
        labels[prev] = (scores[:, prev] + transitions[:, labels[curr]]).argmax(axis=0)
    return labels


def fit_crf(
    features: Features,
    labels: np.ndarray,
    offsets: np.ndarray,
    label_count: int,
    slot_bits: int,
    penalty: float,
    iterations: int,
) -> ChainCrf:
    """Fit a CRF to labelled chains by maximum likelihood, with an L2 `penalty` on all parameters."""
    used_slots, slot_indices = np.unique(
        top_bits(features.hashes, slot_bits), return_inverse=True
    )
    lattice = Lattice(offsets, window=max(1, len(labels)))
    type_ids = features.types[lattice.tokens]
    gold_labels = labels[lattice.tokens]
    gold_counts = np.zeros((label_count, label_count))
    for prev, curr in lattice.steps:
        np.add.at(gold_counts, (gold_labels[prev], gold_labels[curr]), 1)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = parameters[:, :label_count]
        weights = parameters[:, label_count:]
        scores = _grouped_sums(weights, slot_indices, features.owners)
        residuals, expected_counts, log_partition = forward_backward(
            scores, type_ids, lattice, transitions
        )
        residuals[gold_labels, np.arange(len(gold_labels))] -= 1
        type_residuals = _grouped_sums(residuals, slice(None), type_ids)
        gradient = np.hstack(
            [
                expected_counts - gold_counts,
                _grouped_sums(type_residuals, features.owners, slot_indices),
            ]
        )
        loss = (
            log_partition
            - scores[gold_labels, type_ids].sum()
            - (gold_counts * transitions).sum()
        )
        return (
            loss + penalty / 2 * (parameters**2).sum(),
            gradient + penalty * parameters,
        )

    initial_parameters = np.zeros((label_count, label_count + len(used_slots)))
    fitted_parameters = _minimise(loss_and_gradient, initial_parameters, iterations)
    weights = np.zeros((label_count, 1 << slot_bits), np.float32)
    weights[:, used_slots] = fitted_parameters[:, label_count:]
    return ChainCrf(weights, fitted_parameters[:, :label_count].copy())


def _grouped_sums(
    matrix: np.ndarray, column_indices: np.ndarray | slice, group_ids: np.ndarray
) -> np.ndarray:
    """Sum the selected columns of each matrix row by group ID."""
    return np.stack(
        [np.bincount(group_ids, row[column_indices]) for row in matrix]
    ).astype(float, copy=False)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=6)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append((step * direction).sum() / curvature)
            direction -= alphas[-1] * gradient_delta
        if history:
            _, gradient_delta, curvature = history[-1]
            direction *= curvature / (gradient_delta**2).sum()
        else:
            direction /= np.sqrt((gradient**2).sum())
        for step, gradient_delta, curvature in history:
            direction += (
                alphas.pop() - (gradient_delta * direction).sum() / curvature
            ) * step

        for num_backtracks in range(30):
            step = direction / 2**num_backtracks
            new_loss, new_gradient = objective(parameters + step)
            if new_loss < loss + 1e-4 * (gradient * step).sum():
                break
        else:
            break
        gradient_delta = new_gradient - gradient
        history.append((step, gradient_delta, (step * gradient_delta).sum()))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
    return parameters
