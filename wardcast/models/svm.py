"""Support vector classifiers with calibrated probabilities.

The RBF kernel uses the Nystroem approximation over landmark rows (Williams and Seeger, 2001),
giving a linear problem whose cost grows linearly rather than quadratically with the row count.
Probabilities are a logistic function of the margin, fitted to held-out margins (Platt, 1999).
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from wardcast.functions.arrays import iter_batch_slices, logistic, steady_product
from wardcast.models.base import (
    OUTPUTS,
    CompactClassifier,
    CompactModel,
    Trial,
    any_resampled,
)
from wardcast.models.newton import minimize
from wardcast.models.passes import SumRequest, run_fits
from wardcast.models.training import Block, Sample, TrainingSet

CALIBRATION_FOLDS = 5
# Calibration is effectively unregularised and monotonically increasing in the margin.
CALIBRATION_C = 1e6
MIN_SLOPE = 1e-3


def _rbf_kernel(
    x: np.ndarray, landmarks: np.ndarray, gamma: float, matmul=np.matmul
) -> np.ndarray:
    """Compute the RBF kernel between each row and each landmark."""
    centre = np.median(landmarks[:15], axis=0)
    x, landmarks = x - centre, landmarks - centre
    exponent = matmul(x, 2 * gamma * np.ascontiguousarray(landmarks.T))
    exponent -= gamma * (x**2).sum(axis=1)[:, None]
    exponent -= gamma * (landmarks**2).sum(axis=1)
    # Clip the exponent to avoid subnormal results, which make arithmetic very slow.
    return np.exp(exponent.clip(-200, 0, out=exponent), out=exponent)


@dataclass(frozen=True)
class _LandmarkKernelMap:
    """Feature map from rows to their RBF kernel values against the landmarks."""

    rows: np.ndarray
    gamma: float

    @classmethod
    def at(cls, rows: np.ndarray, gamma: float) -> _LandmarkKernelMap:
        return cls(np.ascontiguousarray(rows), gamma)

    def whitening(self) -> np.ndarray:
        """Return the projection under which feature dot products approximate the RBF kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(self.rows, self.rows, self.gamma)
        )
        above_cutoff = eigenvalues > 1e-9 * eigenvalues[-1]
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    def expand(self, x: np.ndarray) -> np.ndarray:
        kernels = np.empty((len(x), len(self.rows)))
        for batch in iter_batch_slices(*kernels.shape):
            kernels[batch] = _rbf_kernel(x[batch], self.rows, self.gamma)
        return kernels


@dataclass(frozen=True)
class MarginModel(CompactModel):
    """A linear model over raw or kernel features that predicts by the sign of its margin."""

    output_schema = f"{OUTPUTS}, margin double"

    weights: np.ndarray
    intercept: float
    landmarks: np.ndarray | None = None
    gamma: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, x: np.ndarray, matmul=steady_product) -> np.ndarray:
        """Return the decision function value for each row."""
        if self.landmarks is None:
            return matmul(x, self.weights) + self.intercept
        margins = np.full(len(x), self.intercept)
        for batch in iter_batch_slices(len(x), len(self.landmarks)):
            kernels = _rbf_kernel(x[batch], self.landmarks, self.gamma, matmul)
            margins[batch] += matmul(kernels, self.weights)
        return margins

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self.outputs(x)["score"]

    def labels(self, x: np.ndarray) -> np.ndarray:
        return self.margins(x, np.matmul) > 0

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        margin = self.margins(x)
        score = logistic(self.slope * margin + self.offset)
        return {
            "score": score,
            "prediction": (margin > 0).astype(np.int32),
            "margin": margin,
        }

    def importances(self, n_features: int) -> np.ndarray | None:
        return self.weights if self.landmarks is None else None


@dataclass(frozen=True)
class SupportVectorMachine(CompactClassifier):
    """Soft-margin classifier. ``gamma`` defaults to 1 / (n_features * variance of all values)."""

    C: float = 1.0
    gamma: float | None = None
    kernel: str = "rbf"
    landmarks: int = 256

    def __post_init__(self) -> None:
        if self.kernel not in ("rbf", "linear"):
            raise ValueError(f"kernel must be 'rbf' or 'linear', not {self.kernel!r}")

    @classmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[MarginModel]:
        # A linear kernel ignores gamma, so reset it to deduplicate equivalent trials.
        trials = [
            (
                Trial(replace(trial.settings, gamma=0.0), trial.sample)
                if trial.settings.kernel == "linear"
                else trial
            )
            for trial in trials
        ]
        unique_trials = _order_by_kernel(trials)
        resampled = any_resampled(trials)
        inner_folds = [] if labels_only else list(range(CALIBRATION_FOLDS))
        fits = {
            (trial, fold): partial(_fit_margin, trial, fold, _pilot(train, trial))
            for trial in unique_trials
            for fold in [None, *inner_folds]
        }
        models = dict(zip(fits, run_fits(train, list(fits.values()), resampled)))
        if labels_only:
            return [models[trial, None] for trial in trials]

        calibrations = [
            partial(
                _calibrate,
                trial.sample,
                [models[trial, f] for f in [None, *inner_folds]],
            )
            for trial in unique_trials
        ]
        calibrated = dict(zip(unique_trials, run_fits(train, calibrations, resampled)))
        if n_degenerate := sum(
            model.slope == MIN_SLOPE for model in calibrated.values()
        ):
            logging.getLogger(__name__).warning(
                "Held-out margins do not predict the label in %d of %d fits, whose scores are "
                "therefore the base rate",
                n_degenerate,
                len(calibrated),
            )
        return [calibrated[trial] for trial in trials]


def _order_by_kernel(trials: Sequence[Trial]) -> list[Trial]:
    """Deduplicate trials, grouping those that differ only in ``C`` to reuse cached kernels."""
    groups = defaultdict(list)
    for trial in dict.fromkeys(trials):
        groups[trial.sample, replace(trial.settings, C=1.0)].append(trial)
    return [trial for group in groups.values() for trial in group]


def _pilot(train: TrainingSet, trial: Trial) -> np.ndarray | None:
    """Return random rows to use as landmarks, or None for a linear kernel."""
    if trial.settings.kernel == "linear":
        return None
    return train.pilot(trial.sample)[: trial.settings.landmarks]


def _calibration_folds(labels: np.ndarray) -> np.ndarray:
    """Assign a block's rows to stratified folds, round-robin within each class."""
    return (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % CALIBRATION_FOLDS
    )


def _value_moments(
    sample: Sample, centre: float, block: Block, memo: dict
) -> np.ndarray:
    x, _, weights = sample.examples(block)
    return np.array(
        [weights @ ((x - centre) ** power).mean(axis=1) for power in range(3)]
    )


def _expand_features(
    sample: Sample, left_out: int | None, basis: _LandmarkKernelMap | None, block: Block
) -> tuple:
    """Return examples outside fold ``left_out``, caching the block's latest kernel expansion."""
    x, labels, weights = sample.examples(block)
    if basis is not None:
        cache_key = sample, basis.gamma, len(basis.rows)
        if block.shared.get("expanded_for") != cache_key:
            block.shared.update(expanded_for=cache_key, expanded=basis.expand(x))
        x = block.shared["expanded"]
    train_rows = (
        slice(None) if left_out is None else _calibration_folds(labels) != left_out
    )
    return x[train_rows], labels[train_rows], weights[train_rows]


def _fit_margin(
    trial: Trial, left_out: int | None, pilot: np.ndarray | None
) -> Generator:
    """Fit an uncalibrated model on the trial's sample, excluding fold ``left_out`` if given."""
    settings = trial.settings
    get_examples = partial(_expand_features, trial.sample, left_out)
    if settings.kernel == "linear":
        solution = yield from minimize(
            partial(get_examples, None), settings.C, hinge=True
        )
        return MarginModel(*solution)

    gamma = settings.gamma
    if gamma is None:
        count, total, sum_sq = yield SumRequest(
            partial(_value_moments, trial.sample, pilot.mean())
        )
        variance = sum_sq / count - (total / count) ** 2
        gamma = float(1 / (pilot.shape[1] * variance)) if variance > 0 else 1.0
    basis = _LandmarkKernelMap.at(pilot, gamma)
    get_kernels = partial(get_examples, basis)
    whitening = basis.whitening()
    weights, intercept = yield from minimize(
        get_kernels, settings.C, hinge=True, basis=whitening
    )
    return MarginModel(whitening @ weights, intercept, pilot, gamma)


def _held_out_margins(
    sample: Sample, models: list[MarginModel], targets: np.ndarray, block: Block
) -> tuple:
    """Return each held-out margin once per class, weighted by its smoothed label."""
    x, labels, weights = sample.examples(block)
    folds = _calibration_folds(labels)
    margins = np.zeros(len(x))
    for fold, model in enumerate(models):
        margins[folds == fold] = model.margins(x[folds == fold], np.matmul)
    target_weights = np.concatenate(
        [weights * targets[labels], weights * (1 - targets[labels])]
    )
    return np.tile(margins, 2)[:, None], np.repeat([1, 0], len(x)), target_weights


def _calibrate(sample: Sample, models: list[MarginModel]) -> Generator:
    """Calibrate the first model by Platt scaling on the other models' held-out margins."""
    negatives, positives = yield SumRequest(
        lambda block, memo: sample.class_weights(block)
    )
    targets = np.array([1 / (negatives + 2), (positives + 1) / (positives + 2)])
    get_examples = partial(_held_out_margins, sample, models[1:], targets)
    (slope,), offset = yield from minimize(get_examples, CALIBRATION_C)
    if slope < MIN_SLOPE:
        slope = MIN_SLOPE
        offset = np.log((positives + 1) / (negatives + 1))
    return replace(models[0], slope=float(slope), offset=float(offset))
