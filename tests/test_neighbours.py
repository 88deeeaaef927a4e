"""Test the broadcast and partitioned nearest-neighbour joins against brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import make_feature_df
from wardcast.functions.arrays import to_list_array
from wardcast.functions.distances import DonorBlock
from wardcast.operators import neighbours
from wardcast.operators.neighbours import EXACT, SearchConfig, find_nearest_neighbours
from wardcast.operators.tiles import tiles, deserialize_field

PARTITIONED_SEARCH = SearchConfig(block_rows=40, cell_rows=30)
EDGE_CASE_VALUES = [
    np.nan,
    0.0,
    -0.0,
    0.1,
    0.2,
    0.3,
    1.0,
    1e-30,
    1e8,
    1e8 + 1e-6,
    -1e20,
    1e120,
]


def brute_force_neighbours(
    x: np.ndarray, row_id: int, required_feature: int, k: int
) -> list[tuple[float, int]]:
    sq_diffs = (x - x[row_id]) ** 2
    n_shared = (~np.isnan(sq_diffs)).sum(axis=1)
    totals = np.nancumsum(sq_diffs, axis=1)[:, -1]
    donors = np.flatnonzero((n_shared > 0) & ~np.isnan(x[:, required_feature]))
    return sorted(zip(totals[donors] / n_shared[donors], donors))[:k]


def listed(answer: dict) -> list[tuple[float, int]]:
    return [
        (neighbour["distance"], neighbour["donor_id"])
        for neighbour in answer["neighbours"]
    ]


@pytest.fixture(scope="module")
def gappy() -> np.ndarray:
    """Return a matrix with ties, NaNs, an outlier, an all-NaN row and one-third identical rows."""
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(600, 4)) * [10, 3, 1, 1])
    x[rng.random(x.shape) < 0.15] = np.nan
    x[::3], x[1], x[2, 0] = [1, 2, np.nan, 0], np.nan, 1e9
    return x


@settings(max_examples=150, deadline=None, database=None)
@given(arrays(float, (25, 3), elements=st.sampled_from(EDGE_CASE_VALUES)))
def test_candidate_prefilter_does_not_change_results(x):
    table = pa.table({"row_id": np.arange(len(x)), "features": to_list_array(x)})
    queries = table.append_column("needs", to_list_array(np.tile([0, 2], (len(x), 1))))
    for result in DonorBlock(table).search(queries, 3).to_pylist():
        assert listed(result) == brute_force_neighbours(
            x, result["row_id"], result["need"], 3
        )


def test_distance_ties_are_broken_by_lowest_id():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(2, size=2000), rng.random((2000, 2))])
    x[rng.random(len(x)) < 0.3, 1:] = np.nan
    table = pa.table({"row_id": np.arange(len(x)), "features": to_list_array(x)})
    queries = table[:40].append_column("needs", to_list_array(np.tile([0, 2], (40, 1))))
    block = DonorBlock(table.take(rng.permutation(len(x))))
    for result in block.search(queries, 5).to_pylist():
        assert listed(result) == brute_force_neighbours(
            x, result["row_id"], result["need"], 5
        )


@pytest.mark.parametrize(
    "search", [EXACT, PARTITIONED_SEARCH], ids=["broadcast", "cells"]
)
def test_exact_search_matches_brute_force(spark, gappy, search):
    df = make_feature_df(
        spark, gappy, needs=to_list_array(np.tile(np.int32([0, 2]), (len(gappy), 1)))
    )
    results = find_nearest_neighbours(df, df, 5, search).toArrow().to_pylist()
    assert len(results) == 2 * len(gappy)
    for result in results:
        assert listed(result) == brute_force_neighbours(
            gappy, result["row_id"], result["need"], 5
        )


def test_approximate_search_returns_k_neighbours_within_tolerance(spark, gappy):
    x = gappy[3:]
    df = make_feature_df(
        spark, x, needs=to_list_array(np.full((len(x), 1), 2, np.int32))
    )
    results = (
        find_nearest_neighbours(df, df, 5, SearchConfig(0.1, 40, 30))
        .toArrow()
        .to_pylist()
    )
    expected = [brute_force_neighbours(x, result["row_id"], 2, 5) for result in results]
    assert [len(set(listed(result))) for result in results] == [
        len(exact) for exact in expected
    ]
    total_distance = sum(
        distance**0.5 for result in results for distance, _ in listed(result)
    )
    assert total_distance <= 1.2 * sum(
        distance**0.5 for exact in expected for distance, _ in exact
    )


def test_no_donors_returns_empty_neighbour_lists(spark):
    df = make_feature_df(
        spark, [[1.0], [2.0]], needs=to_list_array(np.zeros((2, 1), np.int32))
    )
    assert [
        row.neighbours for row in find_nearest_neighbours(df, df.limit(0), 5).collect()
    ] == [[], []]


def test_queries_are_not_replicated_per_donor_block(spark, monkeypatch):
    query_dfs = []
    monkeypatch.setattr(
        neighbours, "tiles", lambda *args: query_dfs.append(args[1]) or tiles(*args)
    )
    x = np.random.default_rng(5).normal(size=(150, 12))
    df = make_feature_df(spark, x, needs=to_list_array(np.zeros((len(x), 1), np.int32)))
    results = (
        find_nearest_neighbours(df, df, 5, PARTITIONED_SEARCH)
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )
    assert list(map(listed, results)) == [
        brute_force_neighbours(x, row, 0, 5) for row in range(len(x))
    ]
    query_batches = (
        query_dfs[0].selectExpr("spark_partition_id() AS task", "asked").toArrow()
    )
    assert sum(
        len(deserialize_field(payload)[0]) for payload in query_batches["asked"]
    ) == len(x)
    assert len(query_batches["task"].unique()) == len(query_batches) > 1


def test_wide_donor_table_with_few_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 2000)
    monkeypatch.delattr(neighbours, "_against_broadcast")
    x = np.random.default_rng(6).normal(size=(100, 40))
    df = make_feature_df(spark, x, needs=to_list_array(np.zeros((len(x), 1), np.int32)))
    results = find_nearest_neighbours(df, df, 5).toArrow().sort_by("row_id").to_pylist()
    assert list(map(listed, results)) == [
        brute_force_neighbours(x, row, 0, 5) for row in range(len(x))
    ]
