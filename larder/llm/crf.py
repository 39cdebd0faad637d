"""A linear-chain conditional random field (CRF) with two tags, inside and outside a span.

A tag sequence scores the sum of ``scores[t]`` over its inside tokens, plus ``couplings[t]`` wherever
tokens ``t - 1`` and ``t`` are both inside. For two tags this can express any transition matrix. A
coupling of 0 makes the two sides independent, so many sequences can be batched into one chain.
"""

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

_MAX_SCORE = 60.0
_LBFGS_HISTORY_SIZE = 8

# The prior log-odds that a token is inside a span.
_PRIOR_BIAS = -6.0


class Posterior(NamedTuple):
    """The marginals P(t inside) and P(t - 1 and t inside) for each token t, and log Z."""

    inside: np.ndarray
    both_inside: np.ndarray
    log_partition: float


class CrfWeights(NamedTuple):
    """A fitted CRF: the features seen in training with their weights, a bias and a coupling."""

    features: np.ndarray
    values: np.ndarray
    bias: float
    coupling: float


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for every t, starting from 0.

    Two Mobius maps compose into another, so composing adjacent pairs halves the chain. The scan
    takes O(n) work in O(log n) vectorised steps.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = b.copy()
    x[odd] = _scan_mobius_maps(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_x = x[1:-1:2]
    x[2::2] = (a[2::2] * prev_x + b[2::2]) / (c[2::2] * prev_x + 1)
    return x


def forward_backward(scores: np.ndarray, couplings: np.ndarray) -> Posterior:
    """Compute exact marginals. Both passes propagate the odds of inside versus outside."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    edge_potentials = np.exp(couplings)
    ones = np.ones_like(odds)
    forward = _scan_mobius_maps(odds * edge_potentials, odds, ones)
    backward = _scan_mobius_maps(
        (odds * np.roll(edge_potentials, -1))[::-1], odds[::-1], ones
    )[::-1]
    prev_forward = np.append(0, forward)[:-1]
    both_inside = prev_forward * edge_potentials * backward
    total = 1 + prev_forward + backward + both_inside
    return Posterior(
        (backward + both_inside) / total,
        both_inside / total,
        float(np.log1p(forward).sum()),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective from 0, using L-BFGS with backtracking line search."""
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if gradient @ direction <= 1e-4 * max(loss, 1):
            return params
        while (
            not (trial := objective(params - direction))[0]
            <= loss - 1e-4 * gradient @ direction
        ):
            direction /= 2
        history.append((-direction, trial[1] - gradient))
        params, (loss, gradient) = params - direction, trial
    log.warning("the field hadn't converged after %d steps", max_steps)
    return params


def fit(
    features: np.ndarray,
    has_previous: np.ndarray,
    tags: np.ndarray,
    penalty: float = 0.1,
    max_steps: int = 300,
) -> CrfWeights:
    """Fit the CRF by maximising the conditional log-likelihood of ``tags`` with an L2 ``penalty``.

    ``features`` has one row of feature IDs per template, and ``has_previous`` marks the tokens that
    aren't the first of their sequence.
    """
    feature_ids, feature_indices = np.unique(features, return_inverse=True)
    num_inside_pairs = np.count_nonzero(tags & np.roll(tags, 1) & has_previous)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = _PRIOR_BIAS + params[-2]
        coupling = np.clip(params[-1], -_MAX_SCORE, _MAX_SCORE)
        scores = np.clip(
            params[feature_indices].sum(axis=0) + bias, -_MAX_SCORE, _MAX_SCORE
        )
        posterior = forward_backward(scores, coupling * has_previous)
        residuals = posterior.inside - tags
        gradient = penalty * params
        for template_indices in feature_indices:
            gradient += np.bincount(template_indices, residuals, len(params))
        gradient[-2:] += (
            residuals.sum(),
            posterior.both_inside[has_previous].sum() - num_inside_pairs,
        )
        log_likelihood = (
            scores[tags].sum() + coupling * num_inside_pairs - posterior.log_partition
        )
        return penalty / 2 * params @ params - log_likelihood, gradient

    params = _minimise_lbfgs(objective, len(feature_ids) + 2, max_steps)
    return CrfWeights(
        feature_ids,
        params[:-2].astype(np.float32),
        _PRIOR_BIAS + params[-2],
        params[-1],
    )
