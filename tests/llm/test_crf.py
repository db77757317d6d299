"""Tests for CRF inference, checked against brute-force enumeration of all label sequences."""

from itertools import pairwise, product

import numpy as np
import pytest

from pumpcast.llm.methods.crf import (
    Features,
    Lattice,
    fit_crf,
    forward_backward,
    viterbi,
)
from pumpcast.llm.support.arrays import splitmix64, lengths_to_offsets

NUM_LABELS = 3


def test_marginals_and_viterbi_paths_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([3, 0, 1, 6, 2, 6, 0])
    scores = rng.normal(size=(NUM_LABELS, offsets[-1]))
    transitions = rng.normal(size=(NUM_LABELS, NUM_LABELS))
    expected_marginals = np.zeros_like(scores)
    expected_labels = []
    expected_log_z = 0
    for start, end in pairwise(offsets):
        tokens, paths = np.arange(start, end), list(
            product(range(NUM_LABELS), repeat=end - start)
        )
        paths = np.array(paths, int)
        weights = np.exp(
            [scores[p, tokens].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, weight in zip(paths, weights):
            expected_marginals[path, tokens] += weight / weights.sum()
        expected_labels += paths[weights.argmax()].tolist()
        expected_log_z += np.log(weights.sum())

    lattice = Lattice(offsets)
    marginals, _, log_z = forward_backward(scores, lattice.tokens, lattice, transitions)
    assert marginals[:, lattice.visits] == pytest.approx(expected_marginals)
    assert log_z == pytest.approx(expected_log_z)
    assert (
        viterbi(scores[:, lattice.tokens], lattice, transitions)[
            lattice.visits
        ].tolist()
        == expected_labels
    )


def test_windowed_marginals_match_single_pass_on_long_sequences():
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([1_500, 448, 449])
    scores = rng.normal(size=(NUM_LABELS, offsets[-1]))
    transitions = 2 * np.eye(NUM_LABELS)

    def compute_marginals(lattice):
        return forward_backward(scores, lattice.tokens, lattice, transitions)[0][
            :, lattice.visits
        ]

    expected = compute_marginals(Lattice(offsets, window=10_000))
    assert compute_marginals(Lattice(offsets)) == pytest.approx(expected, abs=1e-4)


def test_learns_transitions_when_features_are_uninformative():
    labels = np.tile([0, 1, 2, 1, 2], 30)
    token_types = np.tile([0, 1, 1, 1, 1], 30)
    features = Features(token_types, np.arange(2), splitmix64(np.arange(2)))
    offsets = lengths_to_offsets([5] * 30)
    model = fit_crf(
        features, labels, offsets, NUM_LABELS, slot_bits=8, penalty=0.1, iterations=40
    )
    assert model.best_labels(features, offsets).tolist() == labels.tolist()
