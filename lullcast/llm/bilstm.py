"""A bidirectional LSTM in NumPy for batched binary sequence labelling."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from lullcast.llm.arrays import sizes_to_offsets
from lullcast.llm.training import Adam, sigmoid

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class Sequences:
    """Concatenated sequences of `lengths` items. Each item is a sparse vector of `sizes` entries.

    The entries' `features` and `values` are also concatenated. Every item has at least one entry.
    """

    lengths: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Sequences"]) -> "Sequences":
        """Concatenate one or more batches."""
        return cls(
            *map(np.concatenate, zip(*(vars(batch).values() for batch in batches)))
        )

    def steps(self, direction: str) -> Iterator[np.ndarray]:
        """Yield the item indices for each time step, longest sequence first to avoid padding."""
        order = np.argsort(-self.lengths, kind="stable")
        offsets = sizes_to_offsets(self.lengths)
        stride = 1 if direction == "forward" else -1
        starts = offsets[order] if stride > 0 else offsets[order + 1] - 1
        active_counts = np.searchsorted(
            -self.lengths[order], -np.arange(self.lengths.max())
        )
        return (
            starts[:count] + stride * step for step, count in enumerate(active_counts)
        )


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer for sparse vectors, one LSTM per direction, and a sigmoid output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, n_features: int, dim: int, rng: np.random.Generator) -> "BiLstm":
        """Initialize a model with zero embeddings, so features unseen in training have no effect."""
        weights = {"embedding": np.zeros((n_features, dim)), "bias": np.zeros(1)}
        for direction in _DIRECTIONS:
            weights[f"{direction} gates"] = rng.normal(0, dim**-0.5, (2 * dim, 4 * dim))
            weights[f"{direction} gate bias"] = np.zeros(4 * dim)
            weights[f"{direction} output"] = rng.normal(0, dim**-0.5, dim)
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def probabilities(self, batch: Sequences) -> np.ndarray:
        """Predict each item's probability of label 1, given its whole sequence."""
        return self._read(batch, None)

    def fit(
        self,
        examples: Sequence[tuple[Sequences, np.ndarray]],
        steps: int,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize log loss with Adam on mini-batches of sequences with per-item labels."""
        optimizer = Adam(list(self.weights.values()), rate=0.02, steps=steps)
        for _ in range(steps):
            inputs, labels = zip(
                *(examples[i] for i in rng.choice(len(examples), batch_size))
            )
            grads = self.gradients(Sequences.joined(inputs), np.concatenate(labels))
            optimizer.step(list(grads.values()))

    def gradients(self, batch: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss by backpropagation through time."""
        tapes = {direction: [] for direction in _DIRECTIONS}
        embedding = self.weights["embedding"]
        d_logits = ((self._read(batch, tapes) - labels) / len(labels)).astype(
            embedding.dtype
        )
        grads = {name: np.zeros_like(value) for name, value in self.weights.items()}
        grads["bias"] += d_logits.sum()
        dim = embedding.shape[1]
        d_inputs = np.zeros((len(labels), dim), embedding.dtype)

        for direction, tape in tapes.items():
            w_gates, w_out = (
                self.weights[f"{direction} {name}"] for name in ("gates", "output")
            )
            d_hidden_next, d_cell_next = np.zeros(
                (2, len(batch.lengths), dim), embedding.dtype
            )
            for idx, concat, gates, candidate, prev_cell, tanh_cell in reversed(tape):
                input_gate, forget_gate, output_gate = gates.reshape(
                    -1, 3, dim
                ).swapaxes(0, 1)
                grads[f"{direction} output"] += d_logits[idx] @ (
                    output_gate * tanh_cell
                )
                d_hidden = d_hidden_next[: len(idx)] + d_logits[idx, None] * w_out
                d_cell = d_cell_next[: len(idx)] + d_hidden * output_gate * (
                    1 - tanh_cell**2
                )
                d_gates = np.hstack(
                    [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
                )
                d_candidate = d_cell * input_gate * (1 - candidate**2)
                d_preact = np.hstack([d_gates * gates * (1 - gates), d_candidate])
                grads[f"{direction} gates"] += concat.T @ d_preact
                grads[f"{direction} gate bias"] += d_preact.sum(axis=0)
                d_concat = d_preact @ w_gates.T
                d_inputs[idx] += d_concat[:, :dim]
                d_hidden_next[: len(idx)] = d_concat[:, dim:]
                d_cell_next[: len(idx)] = d_cell * forget_gate

        d_entries = np.repeat(d_inputs.T, batch.sizes, axis=1) * batch.values
        for column, values in enumerate(d_entries):
            grads["embedding"][:, column] = np.bincount(
                batch.features, values, len(embedding)
            )
        return grads

    def _read(self, batch: Sequences, tapes: dict[str, list] | None) -> np.ndarray:
        entries = self.weights["embedding"][batch.features] * batch.values[:, None]
        inputs = np.add.reduceat(entries, sizes_to_offsets(batch.sizes)[:-1])
        logits = np.repeat(self.weights["bias"], len(inputs))
        dim = inputs.shape[1]
        for direction in _DIRECTIONS:
            w_gates, b_gates, w_out = (
                self.weights[f"{direction} {name}"]
                for name in ("gates", "gate bias", "output")
            )
            hidden = cell = np.zeros((len(batch.lengths), dim), inputs.dtype)
            for idx in batch.steps(direction):
                concat = np.hstack([inputs[idx], hidden[: len(idx)]])
                prev_cell = cell[: len(idx)]
                preact = concat @ w_gates + b_gates
                gates = sigmoid(preact[:, :-dim])
                candidate = np.tanh(preact[:, -dim:])
                input_gate, forget_gate, output_gate = gates.reshape(
                    -1, 3, dim
                ).swapaxes(0, 1)
                cell = forget_gate * prev_cell + input_gate * candidate
                tanh_cell = np.tanh(cell)
                hidden = output_gate * tanh_cell
                logits[idx] += hidden @ w_out
                if tapes:
                    tapes[direction].append(
                        (idx, concat, gates, candidate, prev_cell, tanh_cell)
                    )
        return sigmoid(logits)
