"""A binary linear-chain conditional random field (Lafferty et al., ICML 2001).

A binary CRF can be parameterised by one unary score per token, applied when its label is positive,
and one transition weight, ``coupling``, applied to each adjacent pair of positive labels. Sequences
are concatenated in flat arrays, and ``linked`` marks tokens that continue the previous token's
sequence.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_SCORE = 30.0
MAX_STEPS = 150
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which all earlier tokens scale each token's odds.

    ``transitions[i]`` is the potential for tokens ``i`` and ``i + 1`` both being positive. The
    recurrence is vectorised as a blocked scan, with one block per matrix column. The first pass
    computes each block's transfer matrix, which gives the incoming message for every block. The
    second propagates those messages within the blocks.
    """
    num_tokens = len(odds)
    block_size = math.isqrt(num_tokens) // 4 + 1
    odds, transitions = (
        np.pad(values, (0, -num_tokens % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    negative, positive = np.eye(2)[:, :, None] * np.ones(odds.shape[1])
    for token_odds, transition in zip(odds, transitions):
        positive = positive * token_odds
        negative, positive = negative + positive, negative + transition * positive
        scale = 1 / (negative[0] + negative[1])
        negative = negative * scale
        positive = positive * scale

    incoming = [1.0]
    for a, b, c, d in zip(*negative.tolist(), *positive.tolist()):
        incoming.append((c + d * incoming[-1]) / (a + b * incoming[-1]))
    messages = np.empty_like(odds)
    message = np.array(incoming[:-1])
    for row, (token_odds, transition) in enumerate(zip(odds, transitions)):
        messages[row] = message
        belief = message * token_odds
        message = (1 + transition * belief) / (1 + belief)
    return messages.T.ravel()[:num_tokens]


class ForwardBackward:
    """Exact posterior inference over the labels of a batch of sequences."""

    def __init__(self, scores: np.ndarray, linked: np.ndarray, coupling: float):
        odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
        self._ties = np.where(
            linked, np.exp(np.clip(coupling, -MAX_SCORE, MAX_SCORE)), 1.0
        )
        self._forward = odds * _forward_messages(odds, np.roll(self._ties, -1))
        self._from_later = _forward_messages(odds[::-1], self._ties[::-1])[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is positive."""
        odds = self._forward * self._from_later
        return odds / (1 + odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both tokens of each adjacent pair are positive."""
        odds = self._forward[:-1] * self._ties[1:]
        return self.marginals()[1:] * odds / (1 + odds)

    def log_normalisers(self) -> np.ndarray:
        """Return per-token terms that sum to each sequence's log partition function."""
        return np.log1p(self._forward)


def lbfgs(objective: Callable[[np.ndarray], tuple], x: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex ``objective`` returning (value, gradient) with L-BFGS from ``x``."""
    (value, gradient), history = objective(x), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step, alphas = -gradient, []
        for x_delta, grad_delta in reversed(history):
            alphas.append(x_delta @ step / (x_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            x_delta, grad_delta = history[-1]
            step *= x_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            step /= 1 + np.linalg.norm(step)
        for (x_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (alpha - grad_delta @ step / (x_delta @ grad_delta)) * x_delta

        while (trial := objective(x + step))[0] > value + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, improvement = x + step, value - trial[0]
        value, gradient = trial
        if improvement <= TOLERANCE * (1 + abs(value)):
            break
    return x


@dataclass(frozen=True)
class TokenSequences:
    """Tokens encoded as word type ids, with each type's feature ids in one row per template.

    Feature id 0 is reserved for unknown features and has zero weight.
    """

    features: np.ndarray
    types: np.ndarray
    linked: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: feature ``weights``, a shared ``bias`` and the transition weight ``coupling``."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        size: int,
        penalty: float,
    ) -> CrfModel:
        """Fit ``size`` feature weights by L2-regularised maximum likelihood.

        ``sample_weights`` has one entry per token and must be constant within each sequence.
        """
        num_types = sequences.features.shape[1]
        pair_weights = (sample_weights * sequences.linked)[1:]
        pair_labels = labels[1:] & labels[:-1]

        def sum_by_parameter(
            token_values: np.ndarray, pair_values: np.ndarray
        ) -> np.ndarray:
            type_sums = np.bincount(
                sequences.types, sample_weights * token_values, num_types
            )
            feature_sums = sum(
                np.bincount(row, type_sums, size) for row in sequences.features
            )
            return np.concatenate(
                [[0], feature_sums[1:], [type_sums.sum(), pair_weights @ pair_values]]
            )

        # Diagonal preconditioning: frequent features take smaller steps to even out the curvature.
        scale = 1 / np.sqrt(1 + np.sqrt(sum_by_parameter(labels, pair_labels)))

        def unpack_model(scaled_params: np.ndarray) -> CrfModel:
            return cls(
                (scaled_params * scale)[:-2], *(scaled_params * scale)[-2:].tolist()
            )

        def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack_model(scaled_params)
            params = scaled_params * scale
            scores = model.scores(sequences)
            posterior = ForwardBackward(scores, sequences.linked, model.coupling)
            loss = sample_weights @ (posterior.log_normalisers() - labels * scores)
            loss += penalty * (params @ params) / 2 - model.coupling * (
                pair_weights @ pair_labels
            )
            gradient = sum_by_parameter(
                posterior.marginals() - labels, posterior.pair_marginals() - pair_labels
            )
            return loss, scale * (gradient + penalty * params)

        initial_params = np.zeros(size + 2)
        initial_params[-2] = (
            math.log((sample_weights @ labels + 1) / (sample_weights @ ~labels + 100))
            / scale[-2]
        )
        return unpack_model(lbfgs(objective, initial_params))

    def scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's unary score for the positive label."""
        type_scores = self.weights[sequences.features].sum(axis=0) + self.bias
        return np.clip(type_scores, -MAX_SCORE, MAX_SCORE)[sequences.types]

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the probability that each token is positive, given its full sequence."""
        return ForwardBackward(
            self.scores(sequences), sequences.linked, self.coupling
        ).marginals()
