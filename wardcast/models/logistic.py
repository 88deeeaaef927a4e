"""L2-penalised logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from wardcast.functions.arrays import logistic, steady_product
from wardcast.models.base import CompactClassifier, CompactModel, Trial, any_resampled
from wardcast.models.newton import minimize
from wardcast.models.passes import run_fits
from wardcast.models.training import TrainingSet


@dataclass(frozen=True)
class LinearModel(CompactModel):
    """A model whose log-odds are a linear function of the features."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return logistic(steady_product(x, self.weights) + self.intercept)

    def importances(self, n_features: int) -> np.ndarray:
        return self.weights


@dataclass(frozen=True)
class LogisticRegression(CompactClassifier):
    """Logistic regression that minimises ``|weights|^2 / 2 + C * summed log loss``."""

    C: float = 1.0

    def fit(self, train: TrainingSet) -> LinearModel:
        if not all(train.class_sizes):
            raise ValueError("Logistic regression needs training rows of both classes")
        return super().fit(train)

    @classmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[LinearModel]:
        fits = [
            partial(minimize, trial.sample.examples, trial.settings.C)
            for trial in trials
        ]
        return [
            LinearModel(*params)
            for params in run_fits(train, fits, any_resampled(trials))
        ]
