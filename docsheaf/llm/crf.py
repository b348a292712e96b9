"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``features @ weights`` for each item with label 1, plus ``coupling`` for
each adjacent pair with the same label. With two labels, each forward or backward message is a
single log-odds value. All functions take a batch of non-empty sequences, represented as
concatenated items and sequence offsets.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-5
_MIN_STEP_SIZE = 1e-10
_LBFGS_HISTORY_SIZE = 30


def marginals(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Compute each item's marginal probability of label 1 with the forward-backward algorithm."""
    forward, backward = _forward_backward(emissions, coupling, offsets)
    return _sigmoid(forward + backward - emissions)


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient for labelled sequences. The last parameter is the coupling."""
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, coupling, offsets)
    last_idx = offsets[1:] - 1
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    left = forward[left_idx]
    right = backward[left_idx + 1]

    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(forward[last_idx], 0).sum()
    )
    observed = np.count_nonzero(labels[left_idx] == labels[left_idx + 1])
    expected = _sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    errors = _sigmoid(forward + backward - emissions) - labels
    loss = log_partition - emissions @ labels - coupling * observed
    return loss, np.append(errors @ features, expected - observed)


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and coupling by maximizing the L2-regularized conditional likelihood."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, offsets)
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    solution = _minimize(objective, np.zeros(features.shape[1] + 1), max_iter)
    return solution[:-1], float(solution[-1])


def _forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each item's forward and backward log-odds, both including its own emission."""
    messages = []
    for indices, step in ((offsets[:-1], 1), (offsets[1:] - 1, -1)):
        log_odds = emissions.astype(float)
        remaining = np.diff(offsets) - 1
        while (is_active := remaining > 0).any():
            indices = indices[is_active] + step
            remaining = remaining[is_active] - 1
            prev = log_odds[indices - step]
            log_odds[indices] += np.logaddexp(prev + coupling, 0) - np.logaddexp(
                prev, coupling
            )
        messages.append(log_odds)
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(value, 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return point
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past steps and their gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
