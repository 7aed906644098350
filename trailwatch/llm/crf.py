"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

With two tags, the transition matrix reduces to a single weight. The score of a tag sequence is the
sum of its positive tokens' emission scores, plus ``coupling`` for each adjacent pair of positive
tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BLOCK = 256
_MAX_LOG_ODDS = 50.0


@dataclass(frozen=True)
class Marginals:
    """Per-token marginal probabilities.

    ``marked`` is the probability that the token is positive, and ``both`` is the probability that
    the token and its predecessor are both positive.
    """

    marked: np.ndarray
    both: np.ndarray


def forward_backward(
    emissions: np.ndarray, is_first: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals for all tokens. ``is_first`` flags the start of each sequence."""
    odds = np.exp(np.clip(emissions.astype(np.float64), -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.where(is_first, 1.0, np.exp(coupling))
    forward = _forward_filter_odds(odds, transitions)
    backward = _forward_filter_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    prev_forward = np.where(is_first, 0.0, np.roll(forward, 1))
    pair_weight = prev_forward * transitions * backward
    return Marginals(
        posterior_odds / (1 + posterior_odds),
        pair_weight / (1 + prev_forward + backward + pair_weight),
    )


def fit(
    features: Sequence[Sequence[int]],
    word_ids: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    *,
    l2_penalty: float = 0.5,
    epochs: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and coupling by maximising the L2-regularised log-likelihood.

    Token ``i`` has the feature ids ``features[word_ids[i]]``. The gradient is the observed counts
    minus the expected counts. Optimisation uses Rprop: each weight follows the sign of its gradient
    with its own adaptive step size.
    """
    feature_index = np.concatenate(features)
    word_index = np.repeat(
        np.arange(len(features)), [len(feature_ids) for feature_ids in features]
    )
    observed_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)
    weights = np.zeros(feature_index.max() + 2)
    step_sizes = np.full_like(weights, 0.1)
    prev_signs = np.zeros_like(weights)
    for _ in range(epochs):
        emissions = np.bincount(word_index, weights[feature_index])[word_ids]
        marginals = forward_backward(emissions, is_first, weights[-1])
        residuals = np.bincount(word_ids, tags - marginals.marked, len(features))[
            word_index
        ]
        gradient = np.r_[
            np.bincount(feature_index, residuals), observed_pairs - marginals.both.sum()
        ]
        signs = np.sign(gradient - l2_penalty * weights)
        sign_flipped = signs * prev_signs < 0
        same_sign = signs * prev_signs > 0
        step_sizes = np.minimum(
            step_sizes * np.select([sign_flipped, same_sign], [0.5, 1.2], 1.0), 1.0
        )
        prev_signs = np.where(sign_flipped, 0.0, signs)
        weights += prev_signs * step_sizes
    return weights[:-1], float(weights[-1])


def _forward_filter_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each token is positive, given the tokens up to and including it.

    The chain is split into blocks so the recursion can be vectorized across them. Each block is
    rerun from the previous block's final state until those states converge, usually in two passes.
    """
    length, padding = len(odds), -len(odds) % _BLOCK
    odds, transitions = (
        np.pad(a, (0, padding)).reshape(-1, _BLOCK).T.copy()
        for a in (odds, transitions)
    )
    filtered = np.empty_like(odds)
    initial_states = np.zeros(odds.shape[1])
    while True:
        state = initial_states
        for step in range(_BLOCK):
            state = filtered[step] = (
                odds[step] * (1 + transitions[step] * state) / (1 + state)
            )
        next_initial_states = np.r_[0.0, state][:-1]
        if np.allclose(
            next_initial_states, initial_states, rtol=1e-12, atol=0, equal_nan=True
        ):
            return filtered.T.ravel()[:length]
        initial_states = next_initial_states
