"""Test that related SVM fits reuse cached kernel features."""

from __future__ import annotations

from itertools import product

import numpy as np
from pytest import approx

from tests.helpers import make_ring_data
from wardcast.models import svm
from wardcast.models.base import Trial
from wardcast.models.training import Block, Sample


def test_block_is_expanded_once_per_sample_and_kernel(monkeypatch):
    calls, expand = [], svm._LandmarkKernelMap.expand
    monkeypatch.setattr(
        svm._LandmarkKernelMap, "expand", lambda *args: calls.append(1) or expand(*args)
    )
    x, labels = make_ring_data(200)
    block = Block(0, np.arange(len(x)), labels, np.arange(len(x)) % 2, x)
    for held_out, gamma in ((0, 0.1), (0, 0.2), (1, 0.2)):
        trial = Trial(svm.SupportVectorMachine(gamma=gamma), Sample(held_out))
        sample_x, sample_labels, _ = trial.sample.examples(block)
        for fold in (None, *range(svm.CALIBRATION_FOLDS)):
            cache = {}
            train_mask = svm._calibration_folds(sample_labels) != fold
            next(svm._fit_margin(trial, fold, sample_x[:8])).measure(block, cache)
            expected = expand(
                svm._LandmarkKernelMap.at(sample_x[:8], gamma), sample_x[train_mask]
            )
            assert cache["examples"][0] == approx(expected)
    assert len(calls) == 3


def test_grid_search_reuses_kernel_features_across_c_values(monkeypatch):
    calls, expand = [], svm._LandmarkKernelMap.expand
    monkeypatch.setattr(
        svm._LandmarkKernelMap, "expand", lambda *args: calls.append(1) or expand(*args)
    )
    x, labels = make_ring_data(200)
    block = Block(0, np.arange(len(x)), labels, np.arange(len(x)) % 2, x)

    def run_first_pass(train, fits, resampled):
        return [next(fit()).measure(block, {}) for fit in fits]

    monkeypatch.setattr(svm, "run_fits", run_first_pass)
    monkeypatch.setattr(svm, "_pilot", lambda train, trial: x[:8])
    trials = [
        Trial(svm.SupportVectorMachine(c, gamma), Sample(fold))
        for c, gamma, fold in product((0.1, 1, 10), (0.1, 0.2), (0, 1))
    ]
    assert (
        len(svm.SupportVectorMachine.fit_trials(None, trials, labels_only=True)) == 12
    )
    assert len(calls) == 4
