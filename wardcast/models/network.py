"""A multilayer perceptron, trained by local SGD with parameter averaging (Stich, 2019).

In each round, every block runs minibatch updates on its own rows. The parameters and optimizer
states are then averaged, and all blocks start the next round from the average. Small datasets are
also split into multiple blocks, so the algorithm is the same at every scale.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from wardcast.functions.arrays import logistic, steady_product
from wardcast.functions.draws import make_rng
from wardcast.models.base import CompactClassifier, CompactModel, Trial, any_resampled
from wardcast.models.passes import SumRequest, run_fits
from wardcast.models.training import Block, Sample, TrainingSet
from wardcast.runtime import SEED

MIN_BLOCKS = 2
BATCH_ROWS = 200
MOMENTUM = 0.9
SQUARE_DECAY = 0.999
ADAM_FLOOR = 1e-8
# Stop early after this many consecutive epochs improve the loss by less than the tolerance.
PATIENCE, LOSS_TOLERANCE = 10, 1e-4
# Parameters are averaged after about this many minibatches, and at least every ``PATIENCE`` epochs.
LOCAL_STEPS = 500
# Training is in single precision, where squared gradients of larger inputs would overflow.
MAX_INPUT_VALUE = 1e15


@dataclass(frozen=True)
class NetworkModel(CompactModel):
    """Per-layer weights and biases of a network with a single logistic output unit."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    activation: str = "relu"

    def forward(self, x: np.ndarray, matmul=np.matmul) -> list[np.ndarray]:
        """Return the input, each hidden layer's activations and the output log-odds."""
        activations = [x]
        for weights, bias in zip(self.weights, self.biases):
            values = matmul(activations[-1], weights)
            values += bias
            if len(activations) < len(self.weights) and self.activation == "relu":
                np.maximum(values, 0, out=values)
            elif len(activations) < len(self.weights):
                np.tanh(values, out=values)
            activations.append(values)
        return activations

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.forward(x, steady_product)[-1][:, 0])

    def labels(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.forward(x)[-1][:, 0]) > 0.5

    def inputs(self, n_features: int) -> np.ndarray:
        return np.flatnonzero(self.weights[0].any(axis=1))


@dataclass(frozen=True)
class NeuralNetwork(CompactClassifier):
    """An MLP with 'relu' or 'tanh' hidden ``layers``, trained by 'adam' or 'sgd' with momentum."""

    layers: tuple[int, ...] = (100,)
    activation: str = "relu"
    solver: str = "adam"
    l2: float = 1e-4
    rate: float = 1e-3
    epochs: int = 200
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.activation not in ("relu", "tanh") or self.solver not in (
            "adam",
            "sgd",
        ):
            raise ValueError(
                "activation must be 'relu' or 'tanh', and solver 'adam' or 'sgd'"
            )

    @classmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[NetworkModel]:
        n_blocks = max(train.n_blocks, MIN_BLOCKS)
        epochs_for_steps = LOCAL_STEPS * BATCH_ROWS * n_blocks // train.n_rows
        local_epochs = min(max(epochs_for_steps, 1), PATIENCE)
        fits = [
            partial(trial.settings._train, trial.sample, train.n_features, local_epochs)
            for trial in trials
        ]
        return run_fits(train, fits, any_resampled(trials), MIN_BLOCKS)

    def _shapes(self, n_features: int) -> list[tuple[int, int]]:
        return list(pairwise([n_features, *self.layers, 1]))

    def _view(self, flat: np.ndarray, n_features: int) -> NetworkModel:
        """Build a network from views of a flat array holding each layer's weights, then bias."""
        layers, offset = [], 0
        for fan_in, fan_out in self._shapes(n_features):
            layers.append(
                flat[offset : offset + (fan_in + 1) * fan_out].reshape(
                    fan_in + 1, fan_out
                )
            )
            offset += layers[-1].size
        weights = [layer[:-1] for layer in layers]
        biases = [layer[-1] for layer in layers]
        return NetworkModel(weights, biases, self.activation)

    def _train(self, sample: Sample, n_features: int, local_epochs: int) -> Generator:
        rng = make_rng(self.seed)
        initial_params = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) * np.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in self._shapes(n_features)
        ]
        # Rows of the state: parameters, mean gradient, mean squared gradient.
        state = np.outer([1, 0, 0], np.concatenate(initial_params))
        losses = []
        while len(losses) < self.epochs and not _has_plateaued(losses):
            epochs = range(len(losses), min(len(losses) + local_epochs, self.epochs))
            sums = yield SumRequest(
                partial(self._descend, sample, state.astype(np.float32), epochs)
            )
            means = sums[1:] / max(sums[0], 1)
            losses.extend(means[: len(epochs)])
            state = means[len(epochs) :].reshape(state.shape)
        return self._view(state[0], n_features)

    def _descend(
        self, sample: Sample, state: np.ndarray, epochs: range, block: Block, memo: dict
    ) -> np.ndarray:
        """Train on one block; return its row count, loss sums per epoch and row-weighted state."""
        rows = np.repeat(np.arange(len(block.labels)), sample.weights(block))
        x = block.features.clip(-MAX_INPUT_VALUE, MAX_INPUT_VALUE).astype(np.float32)
        y = block.labels.astype(np.float32)[:, None]
        state, gradient = state.copy(), np.zeros_like(state[0])
        network = self._view(state[0], x.shape[1])
        grads = self._view(gradient, x.shape[1])
        batch_starts = range(0, len(rows), BATCH_ROWS)
        losses = np.zeros(len(epochs))
        for i, epoch in enumerate(epochs):
            order = make_rng(self.seed, epoch, block.number).permutation(rows)
            inputs, targets = x.take(order, axis=0), y[order]
            for step, start in enumerate(batch_starts, 1 + epoch * len(batch_starts)):
                batch = slice(start, start + BATCH_ROWS)
                losses[i] += self._backpropagate(
                    network, grads, inputs[batch], targets[batch]
                )
                self._update(state, gradient, step)
            # Unused units decay toward subnormal numbers, on which arithmetic is very slow.
            state[np.abs(state) < 1e-20] = 0
        return np.concatenate(
            [[len(rows)], losses, len(rows) * state.ravel().astype(float)]
        )

    def _backpropagate(
        self, network: NetworkModel, grads: NetworkModel, x: np.ndarray, y: np.ndarray
    ) -> float:
        """Write the batch's mean gradient into ``grads`` and return its summed log loss."""
        *activations, log_odds = network.forward(x)
        error = (logistic(log_odds) - y) / len(x)
        for layer in reversed(range(len(activations))):
            inputs = activations[layer]
            weights = network.weights[layer]
            grads.weights[layer][:] = inputs.T @ error + self.l2 / len(x) * weights
            grads.biases[layer][:] = error.sum(axis=0)
            if layer:
                error = error.dot(weights.T)
                error *= inputs > 0 if self.activation == "relu" else 1 - inputs**2
        return float((np.logaddexp(0, log_odds) - y * log_odds).sum())

    def _update(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        parameters, first_moment, second_moment = state
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        if self.solver == "sgd":
            parameters -= self.rate * (
                gradient + MOMENTUM / (1 - MOMENTUM) * first_moment
            )
            return
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        rate = self.rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MOMENTUM**step)
        parameters -= rate * first_moment / (np.sqrt(second_moment) + ADAM_FLOOR)


def _has_plateaued(losses: list[float]) -> bool:
    previous_best = np.minimum.accumulate([np.inf, *losses])[:-1]
    improvements = (previous_best - losses)[-PATIENCE:]
    return len(losses) > PATIENCE and not (improvements > LOSS_TOLERANCE).any()
