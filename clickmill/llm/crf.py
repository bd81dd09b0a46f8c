"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

With states 0 and 1, a labelling y scores sum(emissions[t] * y[t]) plus ``transition_weight`` for
each pair of equal adjacent labels. Each forward-backward message is therefore a single log-odds.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clickmill.operators.arrays import positions_in_runs

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


class Posterior(NamedTuple):
    """Posterior statistics for a batch of sequences.

    Holds the marginal probability of state 1 at each position, the expected number of adjacent
    pairs with equal labels, and the log partition function.
    """

    marginals: np.ndarray
    agreements: float
    log_partition: float


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _pass_messages(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transition_weight: float,
    direction: int,
) -> np.ndarray:
    """Compute each position's log-odds given the emissions up to it in the given direction."""
    starts = starts[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
    beliefs = emissions.copy()
    for step, num_active in enumerate(active_counts, 1):
        idx = starts[:num_active] + direction * step
        prev = beliefs[idx - direction]
        beliefs[idx] += np.logaddexp(prev + transition_weight, 0) - np.logaddexp(
            prev, transition_weight
        )
    return beliefs


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transition_weight: float
) -> Posterior:
    """Run exact inference on concatenated sequences of the given lengths."""
    ends = np.cumsum(lengths)
    forward = _pass_messages(emissions, ends - lengths, lengths, transition_weight, 1)
    backward = _pass_messages(emissions, ends - 1, lengths, transition_weight, -1)

    transition_idx = np.flatnonzero(positions_in_runs(lengths))
    left = forward[transition_idx - 1]
    right = backward[transition_idx]
    agreement_log_odds = (
        transition_weight + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    log_partition = np.logaddexp(left, transition_weight).sum()
    log_partition += np.logaddexp(0, forward[ends[lengths > 0] - 1]).sum()
    return Posterior(
        _logistic(forward + backward - emissions),
        _logistic(agreement_log_odds).sum(),
        log_partition,
    )


def loss_and_gradient(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood of labelled sequences, followed by its gradient.

    ``parameters`` holds one weight per feature, followed by the transition weight.
    """
    emissions = features @ parameters[:-1]
    transition_weight = parameters[-1]
    posterior = forward_backward(emissions, lengths, transition_weight)
    transition_idx = np.flatnonzero(positions_in_runs(lengths))
    agreements = np.count_nonzero(labels[transition_idx] == labels[transition_idx - 1])
    loss = posterior.log_partition - emissions @ labels - transition_weight * agreements
    return np.hstack(
        [
            loss,
            (posterior.marginals - labels) @ features,
            posterior.agreements - agreements,
        ]
    )


def minimise(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_point: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective that returns its value followed by its gradient."""
    point = initial_point
    current = objective(initial_point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step = -current[1:]
    for _ in range(max_evaluations - 1):
        if np.abs(current[1:]).max() < 1e-6:
            break
        trial = objective(point + step)
        if trial[0] > current[0] + _SUFFICIENT_DECREASE * (current[1:] @ step):
            step = step / 2
            continue
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1:] - current[1:])]
        point, current = point + step, trial
        step = -_times_inverse_hessian(current[1:], history)
    return point


def _times_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (alpha - grad_diff @ gradient / (step @ grad_diff))
    return gradient
