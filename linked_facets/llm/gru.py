"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

In each direction, where x is the byte's input embedding and h is the previous hidden state:

    update    z = gate(x_z + h U_z)
    reset     r = gate(x_r + h U_r)
    candidate n = tanh(x_n + r * (h U_n))
    state     h = h + z * (n - h)

The gate activation is a hard sigmoid (linear, clipped to [0, 1]), which costs a tenth as much as
the logistic sigmoid. Its slope and offset are folded into the weights. A softmax over the hidden
states of both directions classifies each byte.

Windows are batched as the columns of a (position, window) array of symbols. Initial hidden states
have shape (direction, window, unit) and default to zero.
"""

from collections.abc import Iterator

import numpy as np

from linked_facets.llm.optimizer import softmax

# Pads short windows. It forces the update gate to 0, so the hidden state is unchanged.
PADDING_SYMBOL = 256
VOCAB_SIZE = 257
UPDATE, RESET, CANDIDATE = range(3)


class ByteGru:
    """A byte-level bidirectional GRU, with its weights and its forward and backward passes."""

    def __init__(
        self, hidden_size: int, classes: int, rng: np.random.Generator, dtype=np.float32
    ):
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(dtype)

        # Leading axes: gate, symbol (the forward vocabulary followed by the backward one).
        self.inputs = sample_normal(0.5, 3, 2 * VOCAB_SIZE, hidden_size)
        # Leading axes: gate, direction.
        self.recurrent = sample_normal(
            hidden_size**-0.5, 3, 2, hidden_size, hidden_size
        )
        self.output = sample_normal(hidden_size**-0.5, 2, classes, hidden_size)
        self.bias = np.zeros((classes, 1), dtype)

        self.inputs[:CANDIDATE] *= 0.02
        self.recurrent[:CANDIDATE] *= 0.02
        # Initialize units with different timescales, so some capture local spelling patterns and
        # others accumulate long-range context.
        self.inputs[UPDATE] += np.geomspace(0.06, 0.9, hidden_size).astype(dtype)
        self.inputs[RESET] += 0.5
        self.inputs[UPDATE, PADDING_SYMBOL::VOCAB_SIZE] = -1e4

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable weights, in the order used by `gradients`."""
        return [self.inputs, self.recurrent, self.output, self.bias]

    def probabilities(
        self, symbols: np.ndarray, initial_states: np.ndarray | None = None
    ) -> np.ndarray:
        """Return per-byte class probabilities as (class, position, window), with 0 for padding."""
        states = self._empty_states(symbols)
        for step, (*_, state) in enumerate(
            self._steps(_input_table_indices(symbols), initial_states)
        ):
            states[0, step], states[1, -1 - step] = state
        return self._label(states, symbols)

    def final_states(
        self,
        forward: np.ndarray,
        backward: np.ndarray,
        initial_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run each direction on its own windows and return only the final hidden states."""
        for *_, state in self._steps(
            _input_table_indices(forward, backward), initial_states
        ):
            pass
        return state

    def zero_states(self, n_windows: int) -> np.ndarray:
        """Return the all-zero hidden states used at text boundaries."""
        return np.zeros((2, n_windows, self.inputs.shape[-1]), self.inputs.dtype)

    def gradients(
        self,
        symbols: np.ndarray,
        labels: np.ndarray,
        initial_states: np.ndarray | None = None,
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean per-byte cross-entropy and its gradients (backpropagation through time).

        `labels` holds the target class for each position of each window.
        """
        indices = _input_table_indices(symbols)
        valid_mask = symbols != PADDING_SYMBOL
        cache = list(self._steps(indices, initial_states))
        states = self._empty_states(symbols)
        for step, (*_, state) in enumerate(cache):
            states[0, step], states[1, -1 - step] = state
        probs = self._label(states, symbols)
        targets = (np.arange(len(self.bias))[:, None, None] == labels) & valid_mask
        loss = -np.log(probs[targets] + 1e-30).mean()

        d_logits = ((probs - targets) / int(valid_mask.sum())).reshape(
            len(self.bias), -1
        )
        d_output = d_logits @ states.reshape(2, symbols.size, -1)
        d_states = (d_logits.T @ self.output).reshape(states.shape)

        d_recurrent = np.zeros_like(self.recurrent)
        d_embeddings = np.empty((3, *indices.shape, states.shape[-1]), states.dtype)
        d_hidden = np.zeros_like(d_states[:, 0])
        for step in reversed(range(len(cache))):
            prev_state, gates, hidden_proj, candidate, _ = cache[step]
            d_hidden[0] += d_states[0, step]
            d_hidden[1] += d_states[1, -1 - step]
            d_candidate = d_hidden * gates[UPDATE] * (1 - candidate * candidate)
            d_gates = np.stack(
                [
                    d_hidden * (candidate - prev_state),
                    d_candidate * hidden_proj,
                    d_candidate,
                ]
            )
            d_gates[:CANDIDATE] *= (gates > 0) & (gates < 1)
            d_embeddings[:, step] = d_gates
            d_gates[CANDIDATE] *= gates[RESET]
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_hidden = d_hidden * (1 - gates[UPDATE]) + (
                d_gates @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        hidden_size = states.shape[-1]
        flat_idx = (indices[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_idx, d.ravel(), self.inputs[0].size)
                for d in d_embeddings
            ]
        )
        d_inputs = d_inputs.reshape(self.inputs.shape).astype(states.dtype)
        return float(loss), [
            d_inputs,
            d_recurrent,
            d_output,
            d_logits.sum(1, keepdims=True),
        ]

    def _steps(
        self, indices: np.ndarray, initial_states: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield (previous state, gates, h U_n, candidate, state) per step, for both directions."""
        state = (
            self.zero_states(indices.shape[-1])
            if initial_states is None
            else initial_states
        )
        for step_indices in indices:
            embeddings = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = embeddings[:CANDIDATE]
            candidate = embeddings[CANDIDATE]
            gates += hidden_proj[:CANDIDATE]
            gates.clip(0, 1, out=gates)
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, candidate - state
            state *= gates[UPDATE]
            state += prev_state
            yield prev_state, gates, hidden_proj[CANDIDATE], candidate, state

    def _empty_states(self, symbols: np.ndarray) -> np.ndarray:
        return np.empty((2, *symbols.shape, self.inputs.shape[-1]), self.inputs.dtype)

    def _label(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        logits, backward_logits = self.output @ states.reshape(
            2, symbols.size, -1
        ).swapaxes(1, 2)
        logits += backward_logits
        logits += self.bias
        probabilities = softmax(logits, axis=0).reshape(-1, *symbols.shape)
        probabilities *= (symbols != PADDING_SYMBOL).astype(probabilities.dtype)
        return probabilities


def _input_table_indices(
    symbols: np.ndarray, backward: np.ndarray | None = None
) -> np.ndarray:
    """Return the embedding table indices for each step, with shape (step, direction, window)."""
    backward = symbols if backward is None else backward
    return np.stack([symbols, backward[::-1] + VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
