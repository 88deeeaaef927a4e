"""Test subtree training on int32 ranks, which must encode the feature values losslessly."""

from __future__ import annotations

import numpy as np

from tests.helpers import make_ring_data
from wardcast.models import subtrees


def test_dense_ranks_are_int32_and_map_back_to_values():
    x, _ = make_ring_data(500)
    sorted_values, ranks = subtrees._dense_rank_features(x)
    assert ranks.dtype == np.int32
    assert (np.take_along_axis(sorted_values, ranks.T, axis=1) == x.T).all()
    assert (np.sign(np.diff(ranks, axis=0)) == np.sign(np.diff(x, axis=0))).all()


def test_single_cumulative_sum_finds_best_split_per_node():
    rng = np.random.default_rng(0)
    nodes = rng.choice([0, 2, 3], 300)
    ranks = rng.integers(9, size=(3, 300), dtype=np.int32)
    weights = rng.integers(1, 128, 300)
    labels = rng.integers(2, size=300)
    ranks[:, nodes == 2] = 4
    packed_cases = weights << 1 | labels
    node_counts = np.array(
        [
            subtrees._PACKED_CASE_COUNTS[packed_cases[nodes == node]].sum()
            for node in range(4)
        ]
    )

    def score_split(node: int, feature: int, threshold: int) -> float:
        child_weights = (
            weights * (nodes == node) * mask
            for mask in (ranks[feature] <= threshold, ranks[feature] > threshold)
        )
        return sum((w @ labels) ** 2 / w.sum() for w in child_weights)

    best_splits = subtrees._find_best_splits(nodes, ranks, packed_cases, node_counts)
    assert best_splits[0].tolist() == [0, 3]
    for node, feature, lower, upper, score in zip(*best_splits):
        assert (
            score
            == score_split(node, feature, lower)
            == max(score_split(node, *split) for split in np.ndindex(3, 8))
        )
        assert upper == lower + 1
