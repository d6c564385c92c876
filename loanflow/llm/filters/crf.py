"""A linear-chain conditional random field (CRF) with sparse token features.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). Each timestep is
vectorized with NumPy across all sequences in a batch.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from loanflow.llm.core.arrays import lengths_to_offsets

_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
# Prevents AdaGrad from taking a full step on a near-zero gradient.
_INITIAL_ACCUMULATOR = 0.1


class SequenceBatch(NamedTuple):
    """Token sequences delimited by the offsets in ``bounds``. Token ``i`` has type ``kinds[i]``.

    Features are stored once for each of the ``n_kinds`` token types: type ``owners[j]`` has feature
    ``features[j]``.
    """

    kinds: np.ndarray
    bounds: np.ndarray
    n_kinds: int
    owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF with float32 ``weights[label, feature]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        num_labels: int,
        num_features: int,
        batches: Iterable[tuple[SequenceBatch, np.ndarray]],
    ) -> "Crf":
        """Maximize the log-likelihood with one AdaGrad step per batch of sequences and labels."""
        model = cls(
            *(
                np.zeros((num_labels, width), np.float32)
                for width in (num_features, num_labels)
            )
        )
        weight_accumulator = np.full_like(model.weights, _INITIAL_ACCUMULATOR)
        transition_accumulator = np.full_like(model.transitions, _INITIAL_ACCUMULATOR)
        for batch, labels in batches:
            active_features, weight_grad, transition_grad = model.gradient(
                batch, labels
            )
            weight_accumulator[:, active_features] += weight_grad**2
            model.weights[:, active_features] += (
                _LEARNING_RATE
                * weight_grad
                / np.sqrt(weight_accumulator[:, active_features])
            )
            transition_accumulator += transition_grad**2
            model.transitions[:] += (
                _TRANSITION_LEARNING_RATE
                * transition_grad
                / np.sqrt(transition_accumulator)
            )
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the probability of each label (rows) per token (columns), given its sequence."""
        return self._forward_backward(batch)[0]

    def gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active features and the log-likelihood's weight and transition gradients.

        The weight gradient covers only the active features.
        """
        marginals, expected_counts = self._forward_backward(batch)
        num_labels = len(self.transitions)
        residuals = (labels == np.arange(num_labels)[:, None]) - marginals
        type_residuals = np.array(
            [np.bincount(batch.kinds, row, batch.n_kinds) for row in residuals]
        )
        active_features, feature_idx = np.unique(batch.features, return_inverse=True)
        weight_grad = np.array(
            [np.bincount(feature_idx, row[batch.owners]) for row in type_residuals]
        )

        non_initial_idx = np.delete(np.arange(len(labels)), batch.bounds[:-1])
        observed_counts = np.bincount(
            labels[non_initial_idx - 1] * num_labels + labels[non_initial_idx],
            minlength=num_labels**2,
        )
        return (
            active_features,
            weight_grad,
            observed_counts.reshape(num_labels, num_labels) - expected_counts,
        )

    def _forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute the marginals and expected transition counts."""
        order, timesteps = _pack_by_timestep(batch.bounds)
        weights_by_label = (row[batch.features] for row in self.weights)
        type_scores = [
            np.bincount(batch.owners, weights, batch.n_kinds)
            for weights in weights_by_label
        ]
        scores = np.array(type_scores, np.float32)
        emissions = np.exp(scores - scores.max(axis=0)).take(batch.kinds[order], axis=1)
        transition_potentials = np.exp(self.transitions - self.transitions.max())

        forward = emissions.copy()
        for prev, curr in timesteps:
            if prev:
                forward[:, curr] *= transition_potentials.T @ forward[:, prev]
            forward[:, curr] /= forward[:, curr].sum(axis=0)

        backward = np.ones_like(emissions)
        pairwise_sums = np.zeros(transition_potentials.shape)
        for prev, curr in timesteps[:0:-1]:
            weighted_backward = emissions[:, curr] * backward[:, curr]
            message = transition_potentials @ weighted_backward
            normalizer = (forward[:, prev] * message).sum(axis=0)
            backward[:, prev] = message / normalizer
            pairwise_sums += forward[:, prev] @ (weighted_backward / normalizer).T

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (forward * backward).take(
            inverse_order, axis=1
        ), pairwise_sums * transition_potentials


def _pack_by_timestep(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice | None, slice]]]:
    """Return token indices in time-major order, longest sequences first, and per-timestep slices.

    Each timestep has a (previous, current) pair of slices into that order, selecting its tokens'
    predecessors and the tokens themselves. The previous slice is None at the first timestep.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
    order = [starts[:count] + t for t, count in enumerate(batch_sizes)]
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    timesteps = [
        (
            slice(step_offsets[t - 1], step_offsets[t - 1] + count) if t else None,
            slice(step_offsets[t], step_offsets[t + 1]),
        )
        for t, count in enumerate(batch_sizes)
    ]
    return np.concatenate([np.empty(0, np.int64), *order]), timesteps
