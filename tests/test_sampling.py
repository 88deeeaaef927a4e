"""Test shuffling, train/test splits, bootstrap resampling and SMOTE."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_column_by_id
from wardcast.functions.draws import resample
from wardcast.operators import splitting
from wardcast.queries import sampling
from wardcast.sources.tables import PANEL_FEATURES


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 10**9), min_size=1, max_size=4), min_size=1, max_size=5
    )
)
def test_separately_resampled_chunks_sum_to_sample_size(chunks):
    size = sum(map(sum, chunks))
    start = 0
    total_draws = np.zeros(3, int)
    for counts in map(np.array, chunks):
        prior_draws, weights = resample(counts, start, size, np.full(3, size), (42,))
        assert (prior_draws == total_draws).all() and not weights[:, counts == 0].any()
        start = start + int(counts.sum())
        total_draws = total_draws + weights.sum(axis=1)
    assert (total_draws == size).all()


def test_combined_chunk_weights_are_multinomial():
    counts = np.ones(3, int)
    draws = np.full(20_000, 9)
    weights = np.hstack(
        [resample(counts, start, 9, draws, (1,))[1] for start in (0, 3, 6)]
    )
    np.testing.assert_allclose(weights.mean(axis=0), 1, atol=0.03)
    np.testing.assert_allclose(np.cov(weights.T), np.eye(9) - 1 / 9, atol=0.04)


@pytest.mark.parametrize(
    ("sizes", "places"),
    [
        ({0: 663, 1: 237}, {0: 464, 1: 166}),
        ({0: 5, 1: 5}, {0: 4, 1: 3}),
        ({1: 1}, {1: 0}),
        ({}, {}),
    ],
)
def test_train_counts_are_allocated_by_largest_remainder(sizes, places):
    assert splitting.allocate_train_counts(sizes, 0.3) == places


def test_shuffle_depends_on_seed_but_not_row_order(spark):
    df = spark.range(2000).toDF("row_id")
    order = collect_column_by_id(splitting.shuffle(df), "shuffle_no")
    assert sorted(order) == list(range(2000))
    assert abs(np.corrcoef(order, np.arange(2000))[0, 1]) < 0.1
    assert (
        order
        == collect_column_by_id(splitting.shuffle(df.repartition(5)), "shuffle_no")
    ).all()
    assert (
        order != collect_column_by_id(splitting.shuffle(df, seed=1), "shuffle_no")
    ).any()


def test_stratified_split_has_exact_class_counts(spark, small_data):
    result = sampling.stratified_split(spark, small_data).toPandas()
    internal = result[result.split != "external"]
    expected = splitting.allocate_train_counts(
        internal.label.value_counts().to_dict(), 0.3
    )
    assert result[result.split == "train"].label.value_counts().to_dict() == expected
    assert result.row_id.is_unique


def test_bootstrap_and_background_samples_use_training_rows(spark, small_data):
    train = pd.read_parquet(f"{small_data}/lab_panels.parquet").query(
        "split == 'train'"
    )
    resamples = sampling.bootstrap_resample(spark, small_data).toPandas()
    assert resamples.groupby("replicate").weight.sum().to_list() == [len(train)] * 100
    assert (
        (resamples.groupby("replicate").size() / len(train)).between(0.58, 0.68).all()
    )
    background = sampling.background_sample(spark, small_data).toPandas()
    assert len(background.merge(train)) == background.panel_id.nunique() == 500


@pytest.mark.parametrize("job", [sampling.smote, sampling.smote_approx])
def test_smote_interpolates_between_neighbouring_positives(
    spark, small_data, tmp_path, job
):
    panels = (
        pd.read_parquet(f"{small_data}/lab_panels.parquet")
        .set_index("panel_id")
        .sort_index()
    )
    train = panels[panels.split == "train"]
    positives = train.loc[train.label == 1, PANEL_FEATURES]
    target_positives = int(len(train) * panels[panels.split == "external"].label.mean())
    synthetic = job(spark, small_data, str(tmp_path)).toPandas()
    assert sorted(synthetic.sample_no) == list(
        range(1, target_positives - len(positives) + 1)
    )

    bases, neighbours = (
        positives.loc[ids].to_numpy()
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    interpolated = bases + synthetic[["gap"]].to_numpy() * (neighbours - bases)
    np.testing.assert_allclose(synthetic[PANEL_FEATURES], interpolated)
    total_distance = exact_distance = 0
    for base, row in zip(bases, synthetic.itertuples()):
        distances = ((positives.drop(row.base_id) - base) ** 2).sum(axis=1)
        nearest = distances.sort_values(kind="stable").index[:5]
        candidates = row.candidate_ids if job is sampling.smote_approx else nearest
        assert row.neighbour_id in candidates and len(set(candidates)) == 5
        total_distance += np.sqrt(distances[candidates]).sum()
        exact_distance += np.sqrt(distances[nearest]).sum()
    assert total_distance <= 1.2 * exact_distance
    oversampled = pd.read_parquet(tmp_path / "oversampled_train")
    assert (len(oversampled), oversampled.label.sum()) == (
        len(train) + len(synthetic),
        target_positives,
    )
