"""A GRU language model with a class-factored softmax (Mikolov et al., 2011)."""

from collections.abc import Iterator

import numpy as np

from roadflow.functions.segments import lengths_to_offsets, reduce_segments
from roadflow.llm.recurrent import Adam, GRULayer, Weights, softmax, softmax_gradients

TRUNCATION = 16

_SCORED_AT_ONCE = 16_384
_SMALLEST_CHANCE = np.finfo(np.float32).tiny


class WordNetwork:
    """Predicts the next symbol in a document: first its class, then the symbol within that class.

    Symbol ids are ordered by descending ``counts``. Classes are contiguous id ranges with equal
    sums of square-root counts, so frequent symbols fall in small classes and are cheap to predict.
    ``end`` is the end-of-document symbol. An untrained model approximates the unigram distribution.
    """

    def __init__(
        self, counts: np.ndarray, end: int, size: int, classes: int, seed: int
    ):
        self.end = end
        cumulative_mass = np.cumsum(np.sqrt(counts)) - np.sqrt(counts)
        bins = (classes * cumulative_mass / np.sqrt(counts).sum()).astype(int)
        self._class_of = np.unique(bins, return_inverse=True)[1].astype(np.int16)
        self._class_offsets = lengths_to_offsets(np.bincount(self._class_of))
        class_counts = reduce_segments(counts, self._class_offsets)
        shapes = GRULayer.shapes("layer", len(counts), size) | {
            "class.weight": (len(class_counts), size),
            "class.bias": (len(class_counts),),
            "symbol.weight": (len(counts), size),
            "symbol.bias": (len(counts),),
        }
        self.weights = Weights.random(shapes, np.random.default_rng(seed))
        self.weights["class.bias"] = np.log(class_counts / counts.sum())
        self.weights["symbol.bias"] = np.log(counts / class_counts[self._class_of])

    def learn(
        self, symbols: np.ndarray, optimiser: Adam, lanes: int, rate: float
    ) -> None:
        """Train for one pass over concatenated documents using truncated backpropagation.

        The stream is split into ``lanes`` parallel sequences. Gradients are truncated every
        ``TRUNCATION`` steps, but the hidden state carries over to the next window.
        """
        lanes = min(lanes, -(-len(symbols) // TRUNCATION))
        steps = -(-len(symbols) // lanes)
        # The last sequence wraps around to the first document, which follows ``end`` like any other.
        targets = np.resize(symbols, (lanes, steps)).T
        inputs = np.resize(np.roll(symbols, 1), (lanes, steps)).T
        state = 0.0
        for start in range(0, steps, TRUNCATION):
            window = slice(start, start + TRUNCATION)
            gradients, state = self.gradients(
                inputs[window].copy(), targets[window], state
            )
            optimiser.step(gradients, rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | float
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's mean cross-entropy, and its final hidden state."""
        weights = self.weights
        gradients = self.weights.zeros()
        layer = GRULayer(weights, "layer", restart=self.end)
        trace = layer.run(inputs, state, learn=True)
        states = trace.states.reshape(inputs.size, -1)
        targets = targets.ravel()
        d_states, gradients["class.weight"], gradients["class.bias"] = (
            softmax_gradients(
                states,
                weights["class.weight"],
                weights["class.bias"],
                self._class_of[targets],
            )
        )
        weight = weights["symbol.weight"]
        bias = weights["symbol.bias"]
        d_weight = gradients["symbol.weight"]
        d_bias = gradients["symbol.bias"]
        for class_slice, rows in self._by_class(targets):
            d_rows, d_weight[class_slice], d_bias[class_slice] = softmax_gradients(
                states.take(rows, axis=0),
                weight[class_slice],
                bias[class_slice],
                targets[rows] - class_slice.start,
            )
            d_states[rows] = d_states.take(rows, axis=0) + d_rows
        layer.backpropagate(trace, d_states.reshape(trace.states.shape), gradients)
        gradients.flat /= inputs.size
        return gradients, trace.states[-1]

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each document.

        Documents are scored as a batch, with hidden states carried across windows. Finished
        documents leave the batch and the windows grow accordingly, keeping memory use constant.
        """
        layer = GRULayer(self.weights, "layer", restart=self.end)
        inputs = np.roll(symbols, 1)
        scores = np.zeros(len(symbols))
        starts = offsets[:-1]
        ends = offsets[1:]
        state = 0.0
        while len(starts):
            steps = min(
                max(_SCORED_AT_ONCE // len(starts), 1), int(np.median(ends - starts))
            )
            positions = starts + np.arange(steps)[:, None]
            states = layer.run(inputs.take(positions, mode="clip"), state).states
            valid_indices = np.flatnonzero(positions < ends)
            valid_positions = positions.ravel()[valid_indices]
            flat_states = states.reshape(positions.size, -1).take(valid_indices, axis=0)
            scores[valid_positions] = self._log10_chances(
                flat_states, symbols[valid_positions]
            )
            is_active = starts + steps < ends
            starts = starts[is_active] + steps
            ends = ends[is_active]
            state = states[-1][is_active]
        return reduce_segments(scores, offsets)

    def _log10_chances(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        class_probs = softmax(
            states, self.weights["class.weight"], self.weights["class.bias"]
        )
        target_probs = class_probs[self._class_of[targets], np.arange(len(targets))]
        weight = self.weights["symbol.weight"]
        bias = self.weights["symbol.bias"]
        for class_slice, rows in self._by_class(targets):
            conditional_probs = softmax(
                states.take(rows, axis=0), weight[class_slice], bias[class_slice]
            )
            target_probs[rows] *= conditional_probs[
                targets[rows] - class_slice.start, np.arange(len(rows))
            ]
        return np.log10(np.maximum(target_probs, _SMALLEST_CHANCE))

    def _by_class(self, targets: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the symbol slice and target indices for each multi-symbol class in ``targets``."""
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        target_offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        class_offsets = self._class_offsets.tolist()
        for start, end, low, high in zip(
            target_offsets, target_offsets[1:], class_offsets, class_offsets[1:]
        ):
            if end > start and high - low > 1:
                yield slice(low, high), order[start:end]
