"""A small neural network that predicts a masked token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.support.batches import concat_ranges, runs, segment_offsets


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embeddings: np.ndarray
    group_weights: np.ndarray
    group_biases: np.ndarray
    unit_weights: np.ndarray
    unit_biases: np.ndarray


class SparseGradient(NamedTuple):
    """Gradients for a set of distinct embedding ``rows`` and for all softmax parameters."""

    rows: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Parameters are a flat vector so that tasks can average them.

    Each of the ``radius`` context tokens on either side is embedded by token ID and position. The
    summed embeddings pass through tanh into a two-level hierarchical softmax with ``groups`` groups
    of ``groups`` tokens each. Prediction cost scales with the square root of the vocabulary size.
    """

    radius: int = 2
    hidden: int = 32
    groups: int = 64

    @property
    def units(self) -> int:
        """The vocabulary size, which is also the ID of the padding token at text boundaries."""
        return self.groups**2

    def initial_parameters(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialise parameters to predict the unigram distribution regardless of context."""
        size = sum(map(math.prod, self._shapes()))
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(parameters)
        counts = np.maximum(token_counts, 1e-12).reshape(self.groups, self.groups, 1)
        layers.embeddings[:] = 0
        layers.group_biases[:] = np.log(counts.sum(axis=1))
        layers.unit_biases[:] = np.log(counts)
        return parameters

    def padded(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad around each text and return the padded stream and each token's position in it."""
        positions = concat_ranges(
            segment_offsets(lengths + self.radius) + self.radius, lengths
        )
        stream = np.full(
            len(tokens) + (len(lengths) + 1) * self.radius, self.units, np.uint16
        )
        stream[positions] = tokens
        return stream, positions

    def log_probabilities(
        self, parameters: np.ndarray, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given its context."""
        order = np.argsort(stream[positions], kind="stable")
        group_ids, local_ids = np.divmod(stream[positions[order]], self.groups)
        *_, group_logits, token_logits = self._forward(
            self._layers(parameters), stream, positions[order]
        )
        result = np.empty(len(positions))
        result[order] = _log_softmax_at(group_logits, group_ids) + _log_softmax_at(
            token_logits, local_ids
        )
        return result

    def gradient(
        self, parameters: np.ndarray, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the dense gradient of the summed ``log_probabilities``."""
        sparse_grad = self.sparse_gradient(parameters, stream, positions)
        gradient = np.zeros_like(parameters)
        embeddings, softmax = self.split(gradient)
        embeddings[sparse_grad.rows], softmax[:] = (
            sparse_grad.embeddings,
            sparse_grad.softmax,
        )
        return gradient

    def sparse_gradient(
        self, parameters: np.ndarray, stream: np.ndarray, positions: np.ndarray
    ) -> SparseGradient:
        """Compute ``gradient``, omitting the embedding rows that these positions do not use."""
        positions = positions[np.argsort(stream[positions], kind="stable")]
        group_ids, local_ids = np.divmod(stream[positions], self.groups)
        layers = self._layers(parameters)
        context_rows, spans, hidden, group_logits, token_logits = self._forward(
            layers, stream, positions
        )
        group_errors = _log_softmax_gradient(group_logits, group_ids)
        token_errors = _log_softmax_gradient(token_logits, local_ids)

        softmax_grad = np.zeros_like(parameters[layers.embeddings.size :])
        group_weight_grad, group_bias_grad, token_weight_grad, token_bias_grad = (
            _split_into_views(softmax_grad, self._shapes()[1:])
        )
        np.matmul(group_errors, hidden, out=group_weight_grad)
        np.add.reduce(group_errors, axis=1, out=group_bias_grad[:, 0])
        hidden_grad = np.empty_like(hidden)
        for group_id, span in spans:
            errors = token_errors[:, span]
            np.matmul(errors, hidden[span], out=token_weight_grad[group_id])
            np.add.reduce(errors, axis=1, out=token_bias_grad[group_id, :, 0])
            np.matmul(errors.T, layers.unit_weights[group_id], out=hidden_grad[span])
        hidden_grad += group_errors.T @ layers.group_weights
        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        return SparseGradient(
            *_sum_embedding_gradients(context_rows, hidden_grad), softmax_grad
        )

    def split(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a flat vector into views of the embedding matrix and flat softmax parameters."""
        embeddings = self._layers(vector).embeddings
        return embeddings, vector[embeddings.size :]

    def _forward(
        self, layers: Layers, stream: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Return embedding rows, per-group slices, hidden activations, and group and token logits.

        ``positions`` must be sorted by token ID. Logits are shifted to a maximum of 0 per position.
        """
        offsets = [offset for offset in range(-self.radius, self.radius + 1) if offset]
        context_rows = [
            stream[positions + offset].astype(np.intp) + i * (self.units + 1)
            for i, offset in enumerate(offsets)
        ]
        hidden = layers.embeddings.take(context_rows[0], axis=0)
        for rows in context_rows[1:]:
            hidden += layers.embeddings.take(rows, axis=0)
        np.tanh(hidden, out=hidden)
        group_logits = layers.group_weights @ hidden.T
        group_logits += layers.group_biases
        group_logits -= group_logits.max(axis=0)
        token_logits = np.empty_like(group_logits)
        group_ids = stream[positions] // self.groups
        spans = [
            (group_ids.item(start), slice(start, stop))
            for start, stop in runs(group_ids)
        ]
        for group_id, span in spans:
            np.matmul(
                layers.unit_weights[group_id], hidden[span].T, out=token_logits[:, span]
            )
        group_sizes = np.bincount(group_ids, minlength=self.groups)
        token_logits += np.repeat(layers.unit_biases[:, :, 0].T, group_sizes, axis=1)
        token_logits -= token_logits.max(axis=0)
        return context_rows, spans, hidden, group_logits, token_logits

    def _shapes(self) -> list[tuple[int, ...]]:
        groups, hidden = self.groups, self.hidden
        embeddings = (2 * self.radius * (self.units + 1), hidden)
        softmax = [(groups, hidden), (groups, 1)]
        return [embeddings, *softmax, *((groups, *shape) for shape in softmax)]

    def _layers(self, vector: np.ndarray) -> Layers:
        return Layers(*_split_into_views(vector, self._shapes()))


def _split_into_views(
    vector: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat vector into consecutive views with the given shapes."""
    bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
    return [
        vector[start:stop].reshape(shape)
        for (start, stop), shape in zip(bounds, shapes)
    ]


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Convert one row index per column into indices of the flattened matrix."""
    return rows.astype(np.intp) * len(rows) + np.arange(len(rows))


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of each column's target. Overwrites ``logits``."""
    target_logits = logits.take(_flat_indices(targets))
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _log_softmax_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the gradient of ``_log_softmax_at`` with respect to ``logits``, in place."""
    logits -= np.log(np.exp(logits).sum(axis=0))
    np.negative(np.exp(logits, out=logits), out=logits)
    logits.reshape(-1)[_flat_indices(targets)] += 1
    return logits


def _sum_embedding_gradients(
    context_rows: list[np.ndarray], grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding rows and each row's gradient, summed over its occurrences."""
    rows = np.concatenate(context_rows)
    # NumPy sorts narrow integers in linear time.
    order = np.argsort(
        rows.astype(np.min_scalar_type(rows.max(initial=0))), kind="stable"
    )
    rows = rows[order]
    positions = np.tile(np.arange(len(grads)), len(context_rows))[order]
    is_first = np.diff(rows, prepend=-1) > 0
    first_idx = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(~is_first)
    sums = grads.take(positions[first_idx], axis=0)
    terms = grads.take(positions[duplicate_idx], axis=0)
    # Viewing column pairs as complex numbers halves the number of indices in the scatter-add.
    view_dtype = (
        grads.dtype if grads.shape[1] % 2 else np.result_type(grads, np.complex64)
    )
    totals = sums.view(view_dtype)
    target_rows = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    flat_idx = np.arange(totals.size).reshape(totals.shape).take(target_rows, axis=0)
    np.add.at(totals.reshape(-1), flat_idx.ravel(), terms.view(view_dtype).ravel())
    return rows[first_idx], sums
