"""A linear-chain conditional random field with binary labels: bad (0) and good (1).

Sequences are concatenated into one array, and ``lengths`` holds the length of each. See Lafferty,
McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from spendsift.llm.batches import sizes_to_offsets, concat_ranges

# Bias added to every "good" score so that an untrained model rejects nothing.
PRIOR_LOG_ODDS = 2.0
_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class ChainCrf(NamedTuple):
    """A CRF with emission ``weights`` for the good label; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each row is good, given its full sequence."""
        _, forward, backward = self.forward_backward(features, lengths)
        log_joint = forward + backward
        return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))

    def forward_backward(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward log scores for each row and label."""
        emissions = np.zeros((len(features), 2))
        emissions[:, 1] = features @ self.weights + PRIOR_LOG_ODDS
        forward = _path_sums(emissions, self.transitions, lengths)
        backward = (
            _path_sums(emissions[::-1], self.transitions.T, lengths[::-1])[::-1]
            - emissions
        )
        return emissions, forward, backward


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> ChainCrf:
    """Fit a CRF by maximizing the conditional log likelihood of ``labels`` with an L2 penalty."""

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(
            build_model(params), features, lengths, labels
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    return build_model(_minimize(objective, np.zeros(features.shape[1] + 4)))


def loss_and_gradient(
    model: ChainCrf, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood and its gradient (weights first, then transitions)."""
    lengths = lengths[lengths > 0]
    offsets = sizes_to_offsets(lengths)
    next_rows = concat_ranges(offsets[:-1] + 1, lengths - 1)
    observed_counts = np.bincount(
        2 * labels[next_rows - 1] + labels[next_rows], minlength=4
    )

    emissions, forward, backward = model.forward_backward(features, lengths)
    log_normalizers = np.logaddexp(*forward[offsets[1:] - 1].T)
    backward -= np.repeat(log_normalizers, lengths)[:, None]
    good_probs = np.exp(forward[:, 1] + backward[:, 1])
    pair_log_probs = (
        forward[next_rows - 1, :, None]
        + model.transitions
        + (emissions + backward)[next_rows, None, :]
    )
    expected_counts = np.exp(pair_log_probs).sum(axis=0).ravel()

    loss = (
        log_normalizers.sum()
        - emissions[:, 1] @ labels
        - model.transitions.ravel() @ observed_counts
    )
    return loss, np.concatenate(
        [(good_probs - labels) @ features, expected_counts - observed_counts]
    )


def _path_sums(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm in log space, vectorized across sequences."""
    log_sums = emissions.copy()
    offsets = sizes_to_offsets(lengths)
    rows, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := rows < ends).any():
        rows, ends = rows[is_active], ends[is_active]
        prev = log_sums[rows - 1]
        log_sums[rows] += np.logaddexp(
            prev[:, :1] + transitions[0], prev[:, 1:] + transitions[1]
        )
        rows += 1
    return log_sums


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        params = params + direction
        if loss - trial[0] <= _TOLERANCE * max(1.0, loss):
            break
        history = [*history, (direction, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        loss, gradient = trial
    return params
