"""Test pruned nearest-neighbour search within a block against brute-force search."""

from __future__ import annotations

import pickle
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.test_neighbours import EDGE_CASE_VALUES, brute_force_neighbours, listed
from wardcast.functions import donor_tree
from wardcast.functions.arrays import to_list_array
from wardcast.functions.distances import DonorBlock
from wardcast.functions.donor_tree import DonorTree


def make_query_table(x: np.ndarray) -> pa.Table:
    required_features = to_list_array(np.tile([0, 2], (len(x), 1)))
    return pa.table(
        {
            "row_id": np.arange(len(x)),
            "features": to_list_array(x),
            "needs": required_features,
        }
    )


@settings(max_examples=150, deadline=None, database=None)
@given(arrays(float, (25, 3), elements=st.sampled_from(EDGE_CASE_VALUES)))
def test_pruned_search_matches_brute_force(x):
    with patch.multiple(donor_tree, LEAF_ROWS=3, HOME_ROWS=8):
        results = (
            DonorTree(make_query_table(x)).search(make_query_table(x), 3).to_pylist()
        )
    assert len(results) == 2 * len(x)
    for result in results:
        assert listed(result) == brute_force_neighbours(
            x, result["row_id"], result["need"], 3
        )


def test_most_pairs_are_pruned_before_distance_prefilter(monkeypatch):
    pair_counts = []
    original_pairs = donor_tree._DistancePrefilter.pairs

    def spy_pairs(prefilter, queries, donors):
        pair_counts.append(len(queries) * len(donors))
        return original_pairs(prefilter, queries, donors)

    monkeypatch.setattr(donor_tree._DistancePrefilter, "pairs", spy_pairs)
    table = make_query_table(np.random.default_rng(3).normal(size=(40_000, 6)).round(1))
    assert DonorTree(table).search(table[:200], 5) == DonorBlock(table).search(
        table[:200], 5
    )
    assert 0 < sum(pair_counts) < 200 * len(table) / 10


def test_serialized_tree_stores_single_copy_of_donors():
    x = np.random.default_rng(4).normal(size=(5000, 50))
    assert len(pickle.dumps(DonorTree(make_query_table(x)))) < 1.1 * x.nbytes


def test_queries_without_candidates_in_leaf_skip_pairwise_scan():
    table = make_query_table(np.random.default_rng(5).normal(size=(20_000, 16)))
    tree, queries = DonorTree(table), table[:200]
    with patch.object(
        donor_tree, "np", wraps=np, inf=np.inf, float32=np.float32
    ) as numpy_spy:
        assert tree.search(queries, 5) == DonorBlock(table).search(queries, 5)
    n_scanned = sum(call.args[0].size for call in numpy_spy.flatnonzero.call_args_list)
    assert 0 < n_scanned < len(queries) * len(table) / 4
