"""Linear-chain conditional random field (CRF) with batched forward-backward inference and training."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from seatledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Approximate probability mass that a fitted model assigns to incorrect labels.
_DOUBT = 0.01


class Posterior(NamedTuple):
    """Per-position label marginals, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class SparseFeatures(NamedTuple):
    """Sparse count matrix in COO format: distinct observation ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute scores of shape (observations, labels) from weights of shape (labels, features)."""
        return np.stack(
            [
                np.bincount(self.rows, label_weights[self.columns], self.n_rows)
                for label_weights in weights
            ],
            axis=1,
        )


class SequenceBatch:
    """Sequences packed in time-major order, longest first, so each time step is one vectorised operation."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        self._laid_at = (
            step_offsets[time_steps] + length_ranks[offsets_to_row_indices(offsets)]
        )
        starts = step_offsets.tolist()
        self._first = slice(0, np.count_nonzero(lengths))
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(starts, starts[1:], starts[2:])
        ]

    def posterior(self, scores: np.ndarray, transitions: np.ndarray) -> Posterior:
        """Run forward-backward, rescaling at each step to avoid underflow and overflow on long sequences."""
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.empty_like(scores)
        exp_transitions = np.exp(transitions)
        emissions[self._laid_at] = np.exp(scores - max_scores)
        forward = emissions.copy()
        scale = np.empty((len(emissions), 1))
        ones = np.ones((len(exp_transitions), 1))
        scale[self._first] = forward[self._first] @ ones
        forward[self._first] /= scale[self._first]
        for prev_step, step in self._steps:
            unnormalised = (forward[prev_step] @ exp_transitions) * emissions[step]
            scale[step] = total = unnormalised @ ones
            forward[step] = unnormalised / total
        emissions /= scale
        backward = np.ones_like(emissions)
        pair_sums = np.zeros_like(exp_transitions)
        for prev_step, step in reversed(self._steps):
            weighted_backward = emissions[step] * backward[step]
            backward[prev_step] = weighted_backward @ exp_transitions.T
            pair_sums += forward[prev_step].T @ weighted_backward
        forward *= backward
        return Posterior(
            forward[self._laid_at],
            pair_sums * exp_transitions,
            np.log(scale).sum() + max_scores.sum(),
        )


def fit(
    features: SparseFeatures,
    observation_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_labels: int,
    penalty: float = 3.0,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximise the log-likelihood of labelled sequences, with L2 regularisation ``penalty / 2 * ||w||^2``.

    ``observation_ids[i]`` is the row of ``features`` for position ``i``. Returns the ids of the features that
    occur, their weights with shape (labels, features), and the transition weights.
    """
    feature_ids, columns = np.unique(features.columns, return_inverse=True)
    features, batch, positions = (
        features._replace(columns=columns),
        SequenceBatch(offsets),
        np.arange(len(labels)),
    )
    non_initial = np.setdiff1d(positions, offsets)
    transition_counts = np.bincount(
        labels[non_initial - 1] * n_labels + labels[non_initial], minlength=n_labels**2
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[n_labels**2 :].reshape(n_labels, -1), params[
            : n_labels**2
        ].reshape(n_labels, n_labels)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        scores = features.scores(weights)[observation_ids]
        residuals, expected_counts, log_partition = batch.posterior(scores, transitions)
        loss = (
            log_partition
            - scores[positions, labels].sum()
            - transition_counts @ transitions.ravel()
        )
        residuals[positions, labels] -= 1
        row_grads = (
            np.bincount(observation_ids, residual, features.n_rows)
            for residual in residuals.T
        )
        feature_grads = [
            np.bincount(columns, row_grad[features.rows], len(feature_ids))
            for row_grad in row_grads
        ]
        gradient = np.concatenate(
            [expected_counts.ravel() - transition_counts, *feature_grads]
        )
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    feature_counts = np.bincount(
        columns, np.bincount(observation_ids, minlength=features.n_rows)[features.rows]
    )
    hessian_diag = penalty + _DOUBT * np.concatenate(
        [transition_counts, np.tile(feature_counts, n_labels)]
    )
    return feature_ids, *unpack_params(
        _minimise(loss_and_gradient, hessian_diag, tolerance)
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS from zero until the mean relative improvement over five iterations is within ``tolerance``.

    ``hessian_diag`` approximates the Hessian diagonal for preconditioning. It affects only convergence speed.
    """
    params = np.zeros_like(hessian_diag)
    loss, gradient = objective(params)
    history = deque(maxlen=8)
    recent_losses = deque([np.inf] * 5, maxlen=5)
    while (
        recent_losses[0] - loss > len(recent_losses) * tolerance * abs(loss)
        and np.linalg.norm(gradient) > 1e-6
    ):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= (
            step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag)) / hessian_diag
        )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        recent_losses.append(loss)
        params, (loss, gradient) = params + direction, trial
    return params
