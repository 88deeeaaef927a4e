"""Gaussian naive Bayes, fitted in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, posexplode

from wardcast.functions.arrays import logistic
from wardcast.models.base import (
    OUTPUTS,
    CompactClassifier,
    CompactModel,
    Trial,
    any_resampled,
)
from wardcast.models.training import Sample, TrainingSet
from wardcast.operators.profiling import moments

# Feature values are clipped to this magnitude so that their squared z-scores stay finite.
MAX_FEATURE_VALUE = 1e100


@dataclass(frozen=True)
class BayesModel(CompactModel):
    """A fitted naive Bayes model: class counts, per-class feature means and smoothed variances."""

    output_schema = f"{OUTPUTS}, log_odds double"

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds of label 1, infinite if one class had no training rows."""
        with np.errstate(divide="ignore"):
            prior_log_odds = (
                np.log(self.sizes[1]) - np.log(self.sizes[0])
                if self.sizes.any()
                else 0.0
            )
        if not (self.sizes.all() and self.variances.all()):
            return np.full(len(x), prior_log_odds)
        x = np.clip(x, -MAX_FEATURE_VALUE, MAX_FEATURE_VALUE)
        z_negative, z_positive = (x - self.means[:, None]) / np.sqrt(self.variances)[
            :, None
        ]
        # Subtract per feature, so a feature with the same statistics in both classes adds exactly 0.
        squared_z_diff = (z_negative - z_positive) * (z_negative + z_positive)
        log_variance_ratio = np.log(self.variances[0] / self.variances[1]).sum()
        return prior_log_odds + (squared_z_diff.sum(axis=1) + log_variance_ratio) / 2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.log_odds(x))

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        return super().outputs(x) | {"log_odds": self.log_odds(x)}


@dataclass(frozen=True)
class NaiveBayes(CompactClassifier):
    """Naive Bayes, adding ``smoothing`` times the largest overall variance to each class variance."""

    smoothing: float = 1e-9

    @classmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[BayesModel]:
        samples = list(dict.fromkeys(trial.sample for trial in trials))
        rows = (
            _explode_resamples(train, samples)
            if any_resampled(trials)
            else _explode_folds(train, samples)
        )
        stats_df = (
            rows.select("fit", "label", posexplode("features").alias("position", "x"))
            .groupBy("fit", "label", "position")
            .agg(count("*"), *moments("x"))
        )
        stats = np.zeros((len(samples), 3, 2, train.n_features))
        for sample_index, label, feature_index, *values in stats_df.collect():
            stats[sample_index, :, label, feature_index] = values
        return [
            trial.settings._model(*stats[samples.index(trial.sample)])
            for trial in trials
        ]

    def _model(
        self, counts: np.ndarray, means: np.ndarray, stddevs: np.ndarray
    ) -> BayesModel:
        class_counts = counts[:, 0]
        class_priors = class_counts / max(class_counts.sum(), 1)
        overall_variances = (
            class_priors @ stddevs**2 + class_priors.prod() * (means[0] - means[1]) ** 2
        )
        return BayesModel(
            class_counts, means, stddevs**2 + self.smoothing * overall_variances.max()
        )


def _explode_folds(train: TrainingSet, samples: list[Sample]) -> DataFrame:
    """Emit each row once for every sample that does not hold out its fold."""
    held_out = lit([sample.held_out for sample in samples]).cast("array<int>")
    exploded_df = train.rows.select("*", posexplode(held_out).alias("fit", "held_out"))
    return exploded_df.filter("NOT fold <=> held_out")


def _explode_resamples(train: TrainingSet, samples: list[Sample]) -> DataFrame:
    """Emit each row as many times as it is drawn in each sample."""
    weighted_df = train.weighted([sample.weights for sample in samples])
    return weighted_df.withColumn(
        "draw", expr("explode(array_repeat(0, int(weights[0])))")
    )
