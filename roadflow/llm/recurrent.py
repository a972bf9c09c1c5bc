"""NumPy building blocks for small gated recurrent unit (GRU) networks (Cho et al., 2014).

Inputs are time-major symbol arrays of shape ``(steps, batch_size)``, vectorised over the batch.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_RESET, _UPDATE, _CANDIDATE = range(3)
_GATE_SATURATION = 1e4


class Weights:
    """Named views into one flat parameter vector. Updates and averaging operate on the vector."""

    def __init__(self, shapes: dict[str, tuple[int, ...]], flat: np.ndarray):
        self.shapes = shapes
        self.flat = flat
        sizes = [math.prod(shape) for shape in shapes.values()]
        ends = np.cumsum(sizes)
        self._places = {
            name: slice(end - n, end) for name, n, end in zip(shapes, sizes, ends)
        }

    @classmethod
    def random(
        cls, shapes: dict[str, tuple[int, ...]], rng: np.random.Generator
    ) -> Self:
        size = sum(map(math.prod, shapes.values()))
        return cls(shapes, rng.normal(0, 0.1, size).astype(np.float32))

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._places[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self[name][...] = values

    def zeros(self) -> Self:
        return Weights(self.shapes, np.zeros_like(self.flat))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with gradients clipped to unit norm."""

    def __init__(self, weights: Weights):
        self._flat = weights.flat
        self._mean, self._square = np.zeros((2, len(weights.flat)), weights.flat.dtype)
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        gradient = gradients.flat / max(1.0, float(np.linalg.norm(gradients.flat)))
        # Add an epsilon so that moments of unused weights don't decay into slow subnormal floats.
        gradient += 1e-12
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._flat -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )


@dataclass(frozen=True)
class ForwardCache:
    """Activations from a layer's forward pass over a window, cached for backpropagation."""

    symbols: np.ndarray
    path: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]

    @property
    def states(self) -> np.ndarray:
        """The hidden state after each symbol, with shape ``(steps, batch_size, hidden_size)``."""
        return self.path[1:]


class GRULayer:
    """An embedding followed by a GRU. Only valid for the weight values at construction time.

    The ``hold`` symbol leaves the hidden state unchanged, so it can serve as padding. The
    ``restart`` symbol makes the state independent of all earlier input, so documents can be
    concatenated in one sequence. Both saturate gates, which also masks the corresponding gradients.
    """

    def __init__(
        self,
        weights: Weights,
        name: str,
        hold: int | None = None,
        restart: int | None = None,
    ):
        self._name = name
        self._embedding = weights[f"{name}.embedding"]
        self._input = weights[f"{name}.input"]
        self._recurrent = weights[f"{name}.recurrent"]
        self._gate_inputs = self._embedding @ self._input + weights[f"{name}.bias"]
        if hold is not None:
            self._gate_inputs[_UPDATE, hold] = _GATE_SATURATION
        if restart is not None:
            self._gate_inputs[:_CANDIDATE, restart] = -_GATE_SATURATION

    @staticmethod
    def shapes(
        name: str, vocab_size: int, hidden_size: int
    ) -> dict[str, tuple[int, ...]]:
        return {
            f"{name}.embedding": (vocab_size, hidden_size),
            f"{name}.input": (3, hidden_size, hidden_size),
            f"{name}.recurrent": (3, hidden_size, hidden_size),
            f"{name}.bias": (3, 1, hidden_size),
        }

    def run(
        self, symbols: np.ndarray, initial_state: np.ndarray | float = 0.0, learn=False
    ) -> ForwardCache:
        """Run the forward pass over a window of symbols, starting from ``initial_state``."""
        shape = (len(symbols) + 1, symbols.shape[1], self._embedding.shape[1])
        states = np.empty(shape, self._embedding.dtype)
        step_cache = []
        states[0] = initial_state
        for prev_state, next_state, symbol in zip(states, states[1:], symbols):
            activations = self._gate_inputs.take(symbol, axis=1)
            hidden_proj = prev_state @ self._recurrent
            gates = activations[:_CANDIDATE]
            candidate = activations[_CANDIDATE]
            # Compute the sigmoid gates with tanh to avoid overflow.
            gates += hidden_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += np.multiply(
                gates[_RESET], hidden_proj[_CANDIDATE], out=next_state
            )
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            if learn:
                step_cache.append((activations, hidden_proj[_CANDIDATE]))
        return ForwardCache(symbols, states, step_cache)

    def backpropagate(
        self, cache: ForwardCache, d_states: np.ndarray, gradients: Weights
    ) -> None:
        """Backpropagate the hidden state gradients through time, accumulating in ``gradients``."""
        w_input_t = np.ascontiguousarray(self._input.transpose(0, 2, 1))
        w_recurrent_t = np.ascontiguousarray(self._recurrent.transpose(0, 2, 1))
        d_embedded = np.empty_like(d_states)
        d_input, d_recurrent, d_bias = (
            gradients[f"{self._name}.{param}"]
            for param in ("input", "recurrent", "bias")
        )
        ones = np.ones((1, d_states.shape[1]), d_states.dtype)
        d_state = 0.0
        for step in reversed(range(len(cache.steps))):
            activations, hidden_proj = cache.steps[step]
            reset, update, candidate = activations
            d_state = d_state + d_states[step]
            d_carry = d_state * update
            d_preact = np.empty_like(activations)
            np.multiply(
                d_state - d_carry, 1 - candidate * candidate, out=d_preact[_CANDIDATE]
            )
            np.multiply(d_preact[_CANDIDATE], hidden_proj, out=d_preact[_RESET])
            np.multiply(d_state, cache.path[step] - candidate, out=d_preact[_UPDATE])
            d_preact[:_CANDIDATE] *= (
                2 * activations[:_CANDIDATE] * (1 - activations[:_CANDIDATE])
            )
            d_bias += ones @ d_preact
            d_input += self._embedding.take(cache.symbols[step], axis=0).T @ d_preact
            np.sum(d_preact @ w_input_t, axis=0, out=d_embedded[step])
            d_preact[_CANDIDATE] *= reset
            d_recurrent += cache.path[step].T @ d_preact
            d_state = d_carry + (d_preact @ w_recurrent_t).sum(axis=0)
        hidden_size = self._embedding.shape[1]
        flat_indices = cache.symbols.reshape(-1, 1).astype(
            np.intp
        ) * hidden_size + np.arange(hidden_size)
        d_embedding = np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), self._embedding.size
        )
        gradients[f"{self._name}.embedding"] += d_embedding.reshape(-1, hidden_size)


def softmax(states: np.ndarray, weight: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each state, with shape ``(num_classes, num_states)``."""
    scores = weight @ states.T
    scores += bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores


def softmax_gradients(
    states: np.ndarray, weight: np.ndarray, bias: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return gradients of the summed cross-entropy w.r.t. ``states``, ``weight`` and ``bias``."""
    d_logits = softmax(states, weight, bias)
    d_logits[targets, np.arange(len(targets))] -= 1
    return d_logits.T @ weight, d_logits @ states, d_logits.sum(axis=1)
