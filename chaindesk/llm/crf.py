"""A linear-chain conditional random field (CRF) with two labels, good and bad.

A label sequence's score is the sum of the *evidence* (unary score) at each position labelled good and the *coupling*
(pairwise score) of each adjacent pair with the same label. A zero coupling makes the two sides independent, so multiple
sequences can be concatenated.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip log-odds to this bound so the product of two odds cannot overflow.
_MAX_LOG_ODDS = 150.0
_REMEMBERED_STEPS = 20
_MAX_STEPS = 200
_TOLERANCE = 1e-6


class Crf(NamedTuple):
    weights: np.ndarray
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


class Posterior(NamedTuple):
    good: np.ndarray  # probability that each position is labelled good
    alike: np.ndarray  # probability that each position has the same label as the next
    log_normaliser: float


def forward_backward(evidence: np.ndarray, couplings: np.ndarray) -> Posterior:
    """Compute the marginals of a non-empty chain with ``n`` positions and ``n - 1`` couplings."""
    odds, pair_potentials = (
        np.exp(np.clip(values, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for values in (evidence, couplings)
    )
    forward = _sweep(odds, pair_potentials)
    backward = _sweep(odds[::-1], pair_potentials[::-1])[::-1]
    marginal_odds = forward * backward / odds
    same_label_mass = pair_potentials * (forward[:-1] * backward[1:] + 1)
    return Posterior(
        good=marginal_odds / (1 + marginal_odds),
        alike=same_label_mass / (same_label_mass + forward[:-1] + backward[1:]),
        log_normaliser=np.log(forward[:-1] + pair_potentials).sum()
        + np.log1p(forward[-1]),
    )


def _sweep(odds: np.ndarray, pair_potentials: np.ndarray) -> np.ndarray:
    """Run a forward pass, returning the odds that each position is good given the evidence up to and including it."""
    messages = [message := float(odds[0])]
    for unary, pairwise in zip(
        odds[1:].tolist(), pair_potentials.tolist(), strict=True
    ):
        messages.append(
            message := unary * (message * pairwise + 1) / (message + pairwise)
        )
    return np.array(messages)


def fit_crf(features: np.ndarray, labels: np.ndarray, penalty: float) -> Crf:
    """Fit a CRF to one labelled sequence by maximum likelihood, with an L2 penalty on the standardised parameters."""
    if not len(labels):
        return Crf(np.zeros(features.shape[1]), 0.0, 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-2
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    observed = np.append(
        labels @ design_matrix, np.count_nonzero(labels[1:] == labels[:-1])
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        evidence = np.clip(
            design_matrix @ parameters[:-1], -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        posterior = forward_backward(evidence, np.full(len(labels) - 1, parameters[-1]))
        log_likelihood = (
            labels @ evidence + observed[-1] * parameters[-1] - posterior.log_normaliser
        )
        expected = np.append(posterior.good @ design_matrix, posterior.alike.sum())
        return (
            penalty * parameters @ parameters / 2 - log_likelihood,
            expected - observed + penalty * parameters,
        )

    *weights, bias, coupling = _minimise_lbfgs(
        loss_and_gradient, np.zeros(len(observed))
    )
    return Crf(weights / scale, float(bias - mean @ (weights / scale)), float(coupling))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(point), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := objective(point + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > _TOLERANCE:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement, point, (loss, gradient) = loss - trial[0], point + step, trial
        if improvement <= _TOLERANCE * max(1.0, loss):
            break
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
