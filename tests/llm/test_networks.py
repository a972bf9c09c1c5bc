"""Tests for the recurrent networks: numerical gradient checks and probability invariants."""

from itertools import product

import numpy as np
import pytest

from roadflow.functions.segments import lengths_to_offsets
from roadflow.llm import word_network
from roadflow.llm.language_id import ByteNetwork
from roadflow.llm.recurrent import Adam
from roadflow.llm.word_network import WordNetwork

END_TOKEN_ID = 2


def to_double_precision(network):
    network.weights.flat = np.random.default_rng(1).normal(
        0, 0.5, len(network.weights.flat)
    )
    return network


def make_small_word_network() -> WordNetwork:
    return WordNetwork(
        np.array([90.0, 9, 8, 7, 5, 4, 1]), END_TOKEN_ID, size=3, classes=3, seed=0
    )


def score_documents(network: WordNetwork, documents: list[list[int]]) -> np.ndarray:
    return network.log10_probabilities(
        np.concatenate(documents), lengths_to_offsets([*map(len, documents)])
    )


def compute_numerical_gradient(weights: np.ndarray, loss_fn) -> np.ndarray:
    gradient = np.zeros(len(weights))
    for idx, value in enumerate(weights):
        for sign in (1, -1):
            weights[idx] = value + sign * 1e-6
            gradient[idx] += sign * loss_fn() / 2e-6
        weights[idx] = value
    return gradient


def test_bidirectional_backpropagation_matches_numerical_gradient():
    network = to_double_precision(ByteNetwork(3, 2, np.random.default_rng(0)))
    windows = np.array([[1, 2], [2, 3], [1, 256], [4, 256]])
    languages = np.array([0, 2])

    def compute_loss() -> float:
        probs = network.probabilities(windows)[languages, :, [0, 1]].T
        return -np.log(probs[windows != 256]).mean()

    expected = compute_numerical_gradient(network.weights.flat, compute_loss)
    assert network.gradients(windows, languages).flat == pytest.approx(
        expected, abs=1e-7
    )


def test_padding_does_not_affect_probabilities():
    network = to_double_precision(ByteNetwork(3, 4, np.random.default_rng(0)))
    padded_probs = network.probabilities(np.array([[5], [6], [256], [256]]))
    assert padded_probs[:, :2] == pytest.approx(
        network.probabilities(np.array([[5], [6]]))
    )


def test_factored_softmax_matches_numerical_gradient_across_document_boundary():
    network = to_double_precision(make_small_word_network())
    documents = [[0, 5, 6, 1, END_TOKEN_ID], [3, 4, END_TOKEN_ID]]
    targets = np.concatenate(documents)[:, None]

    def compute_loss() -> float:
        return -score_documents(network, documents).sum() * np.log(10) / len(targets)

    gradients, _ = network.gradients(np.roll(targets, 1), targets, 0.0)
    assert gradients.flat == pytest.approx(
        compute_numerical_gradient(network.weights.flat, compute_loss), abs=1e-7
    )


def test_token_probabilities_sum_to_one():
    network = to_double_precision(make_small_word_network())
    probs = 10 ** network._log10_chances(
        np.tile([0.3, -0.9, 0.1], (7, 1)), np.arange(7)
    )
    assert probs.sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_other_documents(monkeypatch):
    network = to_double_precision(make_small_word_network())
    rng = np.random.default_rng(2)
    documents = [
        [*rng.choice([0, 1, 3, 4, 5, 6], size), END_TOKEN_ID]
        for size in (0, 1, 700, 33, 0, 64)
    ]
    unbatched_scores = [
        score_documents(network, [document])[0] for document in documents
    ]
    monkeypatch.setattr(word_network, "_SCORED_AT_ONCE", 10)
    assert score_documents(network, documents) == pytest.approx(unbatched_scores)


def test_word_network_learns_long_range_dependency():
    """Each document's last word repeats its first, so predicting it requires the hidden state."""
    network = WordNetwork(np.ones(7), END_TOKEN_ID, size=8, classes=3, seed=0)
    first_tokens = np.random.default_rng(3).choice([3, 6], 20_000)
    token_stream = np.concatenate(
        [[token, 0, 0, 0, token, END_TOKEN_ID] for token in first_tokens]
    )
    network.learn(token_stream, Adam(network.weights), lanes=16, rate=0.02)
    probs = 10 ** score_documents(
        network, [[a, 0, 0, 0, b, END_TOKEN_ID] for a, b in product([3, 6], repeat=2)]
    )
    assert probs == pytest.approx([0.5, 0, 0, 0.5], abs=0.15)
