"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels: bad (0) and good (1)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


class SequenceBatch:
    """A batch of concatenated sequences; sequence ``i`` covers the indices ``bounds[i]:bounds[i + 1]``.

    ``steps[t]`` indexes position ``t + 1`` of every sequence that has one, so each time step can be vectorized.
    """

    def __init__(self, bounds: np.ndarray):
        self.bounds = bounds
        positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]
        self.followers = np.flatnonzero(positions)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights`` for each good item and ``transitions[a, b]`` for each transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole sequence."""
        forward, backward, _ = self._messages(features @ self.weights, batch)
        return _sigmoid(forward + backward)

    def loss(
        self, features: np.ndarray, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions = features @ self.weights
        next_idx = batch.followers
        forward, backward, log_partition = self._messages(emissions, batch)
        observed_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        left = forward[next_idx - 1]
        right = (emissions + backward)[next_idx]
        scores = np.stack(
            [np.zeros(len(next_idx)), right, left, left + right]
        ) + self.transitions.reshape(4, 1)
        scores = np.exp(scores - scores.max(axis=0))
        expected_counts = (scores / scores.sum(axis=0)).sum(axis=1)
        gradient = np.concatenate(
            [
                (_sigmoid(forward + backward) - labels) @ features,
                expected_counts - observed_counts,
            ]
        )
        return (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts,
            gradient,
        )

    def _messages(
        self, emissions: np.ndarray, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the forward and backward messages as log-odds of good, and the summed log partition functions."""
        (bad_bad, bad_good), (good_bad, good_good) = self.transitions
        forward = emissions.astype(float)
        backward = np.zeros(len(emissions))
        log_partition = 0.0
        for idx in batch.steps:
            prev_msg = forward[idx - 1]
            bad_score = np.logaddexp(bad_bad, prev_msg + good_bad)
            forward[idx] += np.logaddexp(bad_good, prev_msg + good_good) - bad_score
            log_partition += bad_score.sum()
        for idx in reversed(batch.steps):
            next_msg = emissions[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp(
                good_bad, next_msg + good_good
            ) - np.logaddexp(bad_bad, next_msg + bad_good)
        return (
            forward,
            backward,
            log_partition + np.logaddexp(0, forward[batch.bounds[1:] - 1]).sum(),
        )


def fit_crf(
    features: np.ndarray, batch: SequenceBatch, labels: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximum conditional likelihood with L2 regularization (Gaussian prior of precision ``penalty``)."""

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(features, batch, labels)
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    return build_model(_minimize_lbfgs(objective, np.zeros(features.shape[1] + 4)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimize_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int = 100, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] <= tolerance * max(value, 1):
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
