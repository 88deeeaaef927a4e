"""Test that candidate models reuse a forest chunk's votes when they prune it identically."""

from __future__ import annotations

from itertools import product

import numpy as np

from tests.helpers import make_ring_data
from wardcast.models import forest
from wardcast.models.subtrees import GrowthRule, grow_subtrees
from wardcast.models.trees import POSITION_BITS


def test_chunk_is_pruned_once_per_rule_regardless_of_forest_size(monkeypatch):
    x, labels = make_ring_data(300)
    roots = np.arange(2, 4) << POSITION_BITS | 1
    weights = np.ones((2, len(x)), np.int8)
    chunk = forest._serialize_nodes(
        grow_subtrees(x, labels, weights, roots, GrowthRule(30, 2, 2), 0)
    )
    rules = dict(
        enumerate(
            forest._PruningRule(*params) for params in product((2, 4, 6), (3, 30))
        )
    )
    expected = [
        next(forest._compute_votes(x, chunk, {trial: rule}))
        for trial, rule in rules.items()
    ]

    calls = []
    original_values = forest._PruningRule.values
    monkeypatch.setattr(
        forest._PruningRule,
        "values",
        lambda *args: calls.append(1) or original_values(*args),
    )
    np.testing.assert_equal(list(forest._compute_votes(x, chunk, rules)), expected)
    assert len(calls) == 2
