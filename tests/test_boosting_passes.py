"""Test that boosting passes run column-wise and produce the same model as row-wise passes."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import make_ring_data
from wardcast.models import boosting
from wardcast.models.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from wardcast.models.passes import SumRequest
from wardcast.models.training import Block, Sample
from wardcast.models.trees import Trees


def fit_trees_locally(estimator) -> Trees:
    x, labels = make_ring_data(9000)
    block = Block(0, np.arange(len(x)), labels, np.arange(len(x)) % 5, x)
    steps = boosting._BoostingFit(estimator, Sample(2), estimator.rounds).run()
    cache = {}
    response = None
    while True:
        try:
            request = steps.send(response)
        except StopIteration as stop:
            return stop.value.trees
        if isinstance(request, SumRequest):
            response = request.finish(request.measure(block, cache))
        else:
            request.update(block, cache)


@pytest.mark.parametrize(
    "settings",
    [
        GradientBoosting(12),
        GradientBoosting(3, depth=7),
        NewtonBoosting(3),
        AdaBoost(3),
    ],
)
def test_large_block_avoids_row_wise_tree_traversal(settings, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(Trees, "leaves")
        column_wise_trees = fit_trees_locally(settings)
    monkeypatch.setattr(boosting, "SWEPT_NODES", 0)
    monkeypatch.setattr(boosting, "COUNTED_CELLS", 1 << 20)
    row_wise_trees = fit_trees_locally(settings)
    for attr in ("feature", "threshold", "value", "gain"):
        assert (
            getattr(column_wise_trees, attr).tolist()
            == getattr(row_wise_trees, attr).tolist()
        )


def test_split_shared_by_multiple_nodes_is_evaluated_once(monkeypatch):
    evaluated_splits = []
    original_rows_above = boosting._rows_above

    def spy_rows_above(bins, features, thresholds):
        evaluated_splits.extend(zip(features, thresholds))
        return original_rows_above(bins, features, thresholds)

    trees = fit_trees_locally(GradientBoosting(9, depth=7))
    rng = np.random.default_rng(0)
    trees.threshold[:] = rng.integers(boosting.BINS, size=len(trees.threshold))
    bins = rng.integers(boosting.BINS, size=(5, 9001), dtype=np.uint8)
    monkeypatch.setattr(boosting, "_rows_above", spy_rows_above)
    assert boosting._total(trees, bins).tolist() == trees.total(bins.T).tolist()
    assert (
        0
        < len(evaluated_splits)
        == len(set(evaluated_splits))
        < (trees.feature >= 0).sum()
    )
