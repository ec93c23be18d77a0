"""A NumPy implementation of a bidirectional GRU that labels each byte of a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Array axes are ordered as gate (reset, update, candidate), direction, window and hidden unit, so
each time step is vectorized over both directions and a batch of windows.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from tunelens.llm.batches import sigmoid

PADDING = 256

_NUM_SYMBOLS = 257
_UPDATE_GATE = 1
_CLOSED_GATE_LOGIT = 50.0


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    before: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class BidirectionalGru(NamedTuple):
    """GRU weights. ``inputs`` is a lookup table of each symbol's input projection for each gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        """Initialize a network with small random weights.

        Padding saturates the update gate, so it leaves the hidden state unchanged.
        """
        inputs = rng.normal(0, 0.3, (3, 2 * _NUM_SYMBOLS, hidden_size))
        inputs[_UPDATE_GATE] += np.linspace(-1, 3, hidden_size)
        inputs[_UPDATE_GATE, PADDING::_NUM_SYMBOLS] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros(num_classes)
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map symbols shaped (position, window) to probabilities shaped (class, position, window)."""
        return self._classify(self._states(_bidirectional_indices(windows)))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> tuple[float, Self]:
        """Return the mean cross-entropy loss over non-padding positions, and its gradients.

        Gradients are computed by backpropagation through time.
        """
        symbols = _bidirectional_indices(windows)
        cache = []
        states = self._states(symbols, cache)
        probabilities = self._classify(states)
        is_target = np.arange(len(self.bias))[:, None, None] == targets
        loss_weights = ((windows != PADDING) / (windows != PADDING).sum()).astype(
            states.dtype
        )
        loss = -(np.log(probabilities + 1e-30) * is_target * loss_weights).sum()

        d_logits = (probabilities - is_target) * loss_weights
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_states = (d_logits.mT @ self.outputs).reshape(states.shape)
        d_input_proj = np.empty((3, *symbols.shape, states.shape[-1]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[:, 0])
        for position, step in reversed(list(enumerate(cache))):
            d_state += d_states[:, position]
            d_candidate = d_state * (1 - step.keep) * (1 - step.candidate**2)
            d_update = (
                d_state * (step.before - step.candidate) * step.keep * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj[:, position] = d_gates = np.stack(
                [d_reset, d_update, d_candidate]
            )
            d_gates[2] *= step.reset
            d_recurrent += step.before.mT @ d_gates
            d_state = d_state * step.keep + (d_gates @ self.recurrent.mT).sum(axis=0)

        d_outputs = d_logits @ states.reshape(2, -1, states.shape[-1])
        d_inputs = _sum_by_symbol(
            symbols.ravel(), d_input_proj.reshape(3, symbols.size, -1)
        )
        return float(loss), self._make(
            [d_inputs, d_recurrent, d_outputs, d_logits[0].sum(1)]
        )

    def _states(
        self, symbols: np.ndarray, cache: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Run the forward pass and return hidden states shaped (direction, step, window, unit)."""
        num_steps, _, batch_size = symbols.shape
        states = np.empty(
            (2, num_steps, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(num_steps):
            input_proj = self.inputs.take(symbols[step], axis=1)
            hidden_proj = state @ self.recurrent
            reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if cache is not None:
                cache.append(
                    _StepCache(state, reset, update, hidden_proj[2], candidate)
                )
            states[:, step] = state = candidate + update * (state - candidate)
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, num_steps, batch_size, hidden_size = states.shape
        direction_logits = self.outputs @ states.reshape(2, -1, hidden_size).mT
        forward, backward = direction_logits.reshape(2, -1, num_steps, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    network: BidirectionalGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.03,
) -> BidirectionalGru:
    """Train with Adam for ``num_steps``, using gradient clipping and linear learning rate decay."""
    network = network._make(weights.copy() for weights in network)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        gradients = network.gradients(*batch)[1]
        norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = learning_rate * (1 - (step - 1) / num_steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient /= max(norm, 1)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                step_size * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``BidirectionalGru.inputs``, shaped (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _NUM_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _sum_by_symbol(symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.argsort(symbols, kind="stable")
    unique_symbols, group_starts = np.unique(symbols[order], return_index=True)
    sums = np.zeros((3, 2 * _NUM_SYMBOLS, values.shape[-1]), values.dtype)
    sums[:, unique_symbols] = np.add.reduceat(
        values.take(order, axis=1), group_starts, axis=1
    )
    return sums
