"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated row-wise in one matrix. Each time step processes all active sequences
in both directions, and a sequence leaves the batch when it ends, so no padding is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


class BiLstm:
    def __init__(self, input_size: int, width: int, rng: np.random.Generator):
        def init_weights(*shape: int, std: float) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        self.width = width
        self.weights = {
            "embedding": init_weights(input_size, width, std=0.1),
            "input": init_weights(2, width, 4 * width, std=width**-0.5),
            "recurrent": init_weights(2, width, 4 * width, std=0.5 * width**-0.5),
            "gate_bias": init_weights(2, 1, 4 * width, std=0),
            "output": init_weights(3 * width, std=width**-0.5),
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["embedding"])

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._read(embedded, lengths) @ self.weights["output"]

    def train(
        self, batches: Iterable[Batch], steps: int, learning_rate: float = 0.015
    ) -> None:
        """Take one Adam step for each batch of features, lengths and binary labels."""
        moment1, moment2 = ({name: 0.0 for name in self.weights} for _ in range(2))
        for step, batch in zip(range(1, steps + 1), batches):
            decay = min(1, 2.02 - 2 * step / steps)
            step_size = (
                learning_rate * decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-7)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        weights = self.weights
        embedded = self.embed(features)
        cache = []
        states = self._read(embedded, lengths, cache)
        d_logits = (_sigmoid(states @ weights["output"]) - labels) / len(labels)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        d_forward, d_backward, d_embedded = np.hsplit(
            np.outer(d_logits, weights["output"]), 3
        )

        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.width), embedded.dtype
        )
        for (
            rows,
            hidden,
            cell,
            (in_gate, forget_gate, out_gate, candidate),
            cell_tanh,
        ) in reversed(cache):
            n_active = rows.shape[1]
            d_hidden = d_hidden_next[:, :n_active] + [
                d_forward[rows[0]],
                d_backward[rows[1]],
            ]
            d_cell = d_cell_next[:, :n_active] + d_hidden * out_gate * (
                1 - cell_tanh**2
            )
            d_gates = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * cell * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_gates = np.concatenate(d_gates, axis=2)
            grads["input"] += embedded[rows].mT @ d_gates
            grads["recurrent"] += hidden.mT @ d_gates
            grads["gate_bias"] += d_gates.sum(axis=1, keepdims=True)
            for direction_rows, d_input in zip(rows, d_gates @ weights["input"].mT):
                d_embedded[direction_rows] += d_input
            d_hidden_next[:, :n_active] = d_gates @ weights["recurrent"].mT
            d_cell_next[:, :n_active] = d_cell * forget_gate
        grads["embedding"] = features.T @ (d_embedded * (1 - embedded**2))
        grads["output"] = d_logits @ states
        return grads

    def _read(
        self, embedded: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ):
        """Return each element's forward state, backward state and embedding, concatenated."""
        weights, width = self.weights, self.width
        forward, backward = np.empty((2, *embedded.shape), embedded.dtype)
        hidden = cell = np.zeros((2, len(lengths), width), embedded.dtype)
        for rows in _iter_time_steps(lengths):
            hidden = hidden[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preacts = embedded[rows] @ weights["input"] + hidden @ weights["recurrent"]
            preacts += weights["gate_bias"]
            gates, candidate = _sigmoid(preacts[..., : 3 * width]), np.tanh(
                preacts[..., 3 * width :]
            )
            in_gate, forget_gate, out_gate = (
                gates[..., i : i + width] for i in range(0, 3 * width, width)
            )
            new_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if cache is not None:
                cache.append(
                    (
                        rows,
                        hidden,
                        cell,
                        (in_gate, forget_gate, out_gate, candidate),
                        cell_tanh,
                    )
                )
            hidden, cell = out_gate * cell_tanh, new_cell
            forward[rows[0]], backward[rows[1]] = hidden
        return np.hstack([forward, backward, embedded])


def _iter_time_steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each step's forward and backward row indices for active sequences, longest first."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    start_rows = np.stack([ends - lengths, ends - 1])
    for step in range(lengths.max(initial=0)):
        yield start_rows[:, lengths > step] + [[step], [-step]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
