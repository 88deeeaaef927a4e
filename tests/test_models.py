"""Test each model family against a reference, and compare single-block and multi-block fits."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pytest import approx

from tests.helpers import (
    collect_column_by_id,
    make_feature_df,
    pairwise_auroc,
    make_ring_data,
)
from wardcast.models import base, newton, passes
from wardcast.models.base import Trial
from wardcast.models.bayes import NaiveBayes
from wardcast.models.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from wardcast.models.cuts import ValueSketch
from wardcast.models.forest import DecisionTree, RandomForest
from wardcast.models.logistic import LogisticRegression
from wardcast.models.network import NeuralNetwork
from wardcast.models.subtrees import GrowthRule, grow_subtrees
from wardcast.models.svm import SupportVectorMachine
from wardcast.models.training import Sample, TrainingSet
from wardcast.models.voting import NearestNeighbours

X, LABELS = make_ring_data(600)
TEST_X, TEST_LABELS = make_ring_data(1000, seed=1)
FOLDS = np.arange(len(X), dtype=np.int32) % 3


@pytest.fixture(scope="module")
def rows(spark):
    return make_feature_df(spark, X, label=LABELS, fold=FOLDS).checkpoint()


@pytest.fixture(scope="module")
def one_block(rows):
    return TrainingSet(rows, n_folds=3)


@pytest.fixture(scope="module")
def three_blocks(rows):
    return TrainingSet(rows, n_folds=3, block_rows=200)


def held_out_auroc(model) -> float:
    return pairwise_auroc(TEST_LABELS, model.probabilities(TEST_X))


def test_logistic_regression_with_tree_aggregation_matches_mllib(
    rows, three_blocks, monkeypatch
):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    model = LogisticRegression(C=0.1).fit(three_blocks)
    penalty = 1 / (0.1 * len(X))
    mllib_lr = classification.LogisticRegression(
        regParam=penalty, standardization=False, tol=1e-12
    )
    mllib_lr = mllib_lr.fit(
        rows.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    assert model.weights == approx(mllib_lr.coefficients.toArray(), abs=1e-6)
    assert model.intercept == approx(mllib_lr.intercept, abs=1e-6)


def test_single_class_raises_for_fit_but_not_for_resample(rows):
    negatives = TrainingSet(rows.where("label = 0"))
    with pytest.raises(ValueError, match="both classes"):
        LogisticRegression().fit(negatives)
    for settings in (
        LogisticRegression(),
        NaiveBayes(),
        SupportVectorMachine(),
        AdaBoost(),
    ):
        (model,) = settings.fit_trials(
            negatives, [Trial(settings, Sample(resample_key=(1,)))]
        )
        assert not model.labels(X).any()


def test_linear_svm_minimises_hinge_objective(spark):
    x = X[:, 2:3]
    labels = (X[:, 2] + X[:, 0] > 0.5).astype(int)
    train = TrainingSet(make_feature_df(spark, x, label=labels))
    model = SupportVectorMachine(kernel="linear").fit(train)

    def objective(weight, intercept):
        margins = (2 * labels - 1) * (weight * x[:, 0] + intercept)
        return weight**2 / 2 + np.maximum(0, 1 - margins).sum()

    min_loss = min(
        objective(w, b) for w in np.arange(0, 3, 0.02) for b in np.arange(-2, 1, 0.02)
    )
    assert objective(model.weights[0], model.intercept) <= 1.005 * min_loss
    assert model.probabilities(x).mean() == approx(labels.mean(), abs=0.02)


def test_rbf_svm_local_and_distributed_fits_match_on_ring_data(one_block, three_blocks):
    trials = [Trial(SupportVectorMachine(landmarks=64))]
    (local,) = SupportVectorMachine.fit_trials(one_block, trials, labels_only=True)
    (distributed,) = SupportVectorMachine.fit_trials(three_blocks, trials)
    assert distributed.margins(TEST_X) == approx(local.margins(TEST_X), abs=1e-4)
    assert held_out_auroc(distributed) > 0.95 and distributed.slope > 0


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_svm_calibration_matches_platt_scaling_on_held_out_margins(spark, kernel):
    x = X[:200, 1:3]
    labels = (X[:200, 2] + X[:200, 0] > 0.5).astype(int)
    folds = (
        np.where(labels, labels.cumsum(), (1 - labels).cumsum()).astype(np.int32) % 5
    )
    train = TrainingSet(make_feature_df(spark, x, label=labels, fold=folds), n_folds=5)
    settings = SupportVectorMachine(kernel=kernel, gamma=0.5)
    cv_models = settings.fit_trials(
        train, [Trial(settings, Sample(fold)) for fold in range(5)], True
    )
    margins = np.choose(folds, [cv_model.margins(x) for cv_model in cv_models])
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(x))])
    coefs = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefs))
        coefs += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, (targets - p) @ design
        )
    model = settings.fit(train)
    assert [model.slope, model.offset] == approx(coefs, abs=0.02)


def test_fit_raises_on_non_convergence(three_blocks, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="No convergence"):
        LogisticRegression().fit(three_blocks)


@pytest.mark.parametrize(
    "settings",
    [
        NeuralNetwork(rate=0.02, epochs=60),
        NeuralNetwork((20, 20), "tanh", "sgd", rate=0.1, epochs=120),
    ],
    ids=["adam", "sgd"],
)
def test_averaged_networks_fit_ring_data(spark, settings):
    model = settings.fit(
        TrainingSet(make_feature_df(spark, X[:, :4], label=LABELS), block_rows=300)
    )
    assert pairwise_auroc(TEST_LABELS, model.probabilities(TEST_X[:, :4])) > 0.95


def test_naive_bayes_ignores_constant_features_and_handles_extreme_values(one_block):
    model = NaiveBayes().fit(one_block)
    assert (model.probabilities(X + [0, 0, 0, 0, 1e6]) == model.probabilities(X)).all()
    assert np.isfinite(
        model.probabilities(np.array([[1e300, -1e300, 1e300, 0, 0]]))
    ).all()


def test_first_boosting_round_matches_manual_calculation(spark):
    x = np.repeat([0.0, 1.0], 20)[:, None]
    train = TrainingSet(make_feature_df(spark, x, label=[0] * 15 + [1] * 20 + [0] * 5))
    # In the right leaf, residuals and Hessians each sum to 5. The stump's error rate is 25%.
    expected = {
        GradientBoosting(rounds=1): 0.1 * 5 / 5,
        NewtonBoosting(rounds=1): 0.3 * 5 / 6,
        AdaBoost(rounds=1): np.log(3),
    }
    for settings, leaf_value in expected.items():
        assert settings.fit(train).trees.total(x[[0, -1]]) == approx(
            [-leaf_value, leaf_value]
        )


def test_distributed_boosting_matches_local_boosting(
    one_block, three_blocks, monkeypatch
):
    monkeypatch.setattr("wardcast.models.boosting.TREES_PER_REFRESH", 2)
    trials = [
        Trial(NewtonBoosting(rounds=5, depth=2)),
        Trial(NewtonBoosting(rounds=2, depth=2)),
        Trial(GradientBoosting(rounds=3, depth=2), Sample(held_out=1)),
        Trial(AdaBoost(rounds=5)),
    ]
    local_models = NewtonBoosting.fit_trials(one_block, trials)
    for trial, local, distributed in zip(
        trials, local_models, NewtonBoosting.fit_trials(three_blocks, trials)
    ):
        assert len(local.trees.roots) == trial.settings.rounds
        assert distributed.probabilities(X) == approx(local.probabilities(X))


@pytest.mark.parametrize("side", [-1, 1])
def test_boosters_split_on_either_side_of_a_dominant_value(spark, side):
    labels = np.arange(3000) % 50 == 0
    x = 100 + side * labels * np.random.default_rng(0).uniform(1, 30, len(labels))
    trials = [
        Trial(family(rounds=30))
        for family in (GradientBoosting, NewtonBoosting, AdaBoost)
    ]
    train = TrainingSet(make_feature_df(spark, x[:, None], label=labels))
    for model in GradientBoosting.fit_trials(train, trials):
        assert (model.labels(x[:, None]) == labels).all()


def test_merged_sketches_preserve_rare_values_ties_and_quantiles():
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=60_000)
    mostly_zero = continuous * (rng.random(60_000) < 0.1)
    x = np.column_stack([np.arange(60_000) == 59_999, continuous, mostly_zero])
    flag_edges, continuous_edges, sparse_edges = sum(
        map(ValueSketch.of, np.array_split(x, 30))
    ).cut_points(32)
    assert flag_edges[0] == 0.5 and flag_edges[1] == np.inf
    assert np.bincount(continuous_edges.searchsorted(continuous)) / 60_000 == approx(
        1 / 32, abs=0.015
    )
    assert (
        np.count_nonzero(
            x[sparse_edges.searchsorted(x[:, 2]) == sparse_edges.searchsorted(0), 2]
        )
        < 300
    )
    assert np.isfinite(sparse_edges).sum() > 20


def test_every_tree_split_minimises_gini_impurity():
    weights = np.random.default_rng(0).poisson(1, len(X))
    nodes = grow_subtrees(
        X, LABELS, weights[None], np.array([1]), GrowthRule(30, 2, 5), seed=0
    )

    def impurity(*masks):
        return sum(
            weights[m].sum() * np.cov(LABELS[m], fweights=weights[m], ddof=0)
            for m in masks
        )

    node_masks = {1: weights > 0}
    for key, feature, threshold, value, cover, _ in np.sort(nodes, order="key"):
        in_node = node_masks[key]
        assert cover == weights[in_node].sum()
        assert value == approx(np.average(LABELS, weights=weights * in_node))
        if feature < 0:
            assert value in (0, 1) or len(np.unique(X[in_node], axis=0)) == 1
            continue
        left = X[:, feature] <= threshold
        node_masks[2 * key], node_masks[2 * key + 1] = in_node & left, in_node & ~left
        candidate_splits = (
            x <= cutoff for x in X.T for cutoff in np.unique(x[in_node])[:-1]
        )
        min_impurity = min(
            impurity(in_node & split, in_node & ~split) for split in candidate_splits
        )
        assert impurity(in_node & left, in_node & ~left) == approx(min_impurity)


def test_distributed_tree_leaf_scores_equal_mean_training_label(spark):
    x = np.where(np.arange(len(X))[:, None] % 3 == 0, X[0], X)
    df = make_feature_df(spark, x, label=LABELS)
    table_model = DecisionTree(subtree_rows=180).fit_table(
        TrainingSet(df, block_rows=200)
    )
    assert len(table_model.crown) > 1
    scored = table_model.score(df).toPandas().sort_values("row_id")
    assert scored.score.to_list() == approx(
        scored.groupby("leaf_id").label.transform("mean")
    )
    assert (scored.label == scored.prediction)[(x != X[0]).any(axis=1)].mean() > 0.99
    compact_model = table_model.compact_if_small()
    assert scored.score.to_list() == approx(compact_model.probabilities(x))
    assert table_model.importances(5) == approx(compact_model.importances(5))


def test_distributed_forest_matches_local_forest_auroc(one_block, three_blocks):
    local = RandomForest(trees=20).fit(one_block)
    distributed = RandomForest(trees=20, subtree_rows=450).fit(three_blocks)
    assert (distributed.trees.cover[distributed.trees.roots] == len(X)).all()
    assert held_out_auroc(distributed) == approx(held_out_auroc(local), abs=0.02)
    assert held_out_auroc(local) > 0.95 and local.importances(5)[4] == 0


@pytest.mark.parametrize("settings", [DecisionTree(), RandomForest(trees=6)])
def test_distributed_top_levels_do_not_change_trees(
    three_blocks, settings, monkeypatch
):
    monkeypatch.setattr("wardcast.models.crowns.BINS", 8)
    expected = settings.fit(three_blocks).trees
    actual = replace(settings, subtree_rows=400).fit(three_blocks).trees
    for field in ("feature", "threshold", "cover", "value", "gain"):
        assert getattr(actual, field) == approx(getattr(expected, field))


def test_distributed_tree_splits_on_flag_missing_from_pilot_sample(spark, monkeypatch):
    flags = (np.arange(300) % 100 == 0).astype(float)[:, None]
    monkeypatch.setattr(TrainingSet, "pilot", lambda self, sample: np.zeros((50, 1)))
    train = TrainingSet(make_feature_df(spark, flags, label=flags[:, 0]))
    assert (
        DecisionTree(subtree_rows=299).fit(train).probabilities(flags) == flags[:, 0]
    ).all()


def test_pruned_trials_match_separately_trained_forests(one_block):
    small_trial = Trial(
        RandomForest(trees=4, depth=4, min_split=30), Sample(held_out=2)
    )
    large_trial = replace(small_trial, settings=RandomForest(trees=9))
    pruned_scores = (
        RandomForest.score_trials(one_block, [small_trial, large_trial])
        .where("trial = 0")
        .collect()
    )
    assert len(pruned_scores) == 200
    assert sorted(pruned_scores) == sorted(
        RandomForest.score_trials(one_block, [small_trial]).collect()
    )


def test_in_task_forest_scores_match_stored_forest_scores(three_blocks, monkeypatch):
    monkeypatch.setattr("wardcast.models.forest.compute_partitions", lambda spark: 3)
    samples = [Sample(resample_key=(42, 0)), Sample(held_out=1)]

    def collect_scores(settings):
        trials = [Trial(settings, sample) for sample in samples]
        return sorted(RandomForest.score_trials(three_blocks, trials).collect())

    assert collect_scores(RandomForest(trees=5)) == collect_scores(
        RandomForest(trees=5, subtree_rows=len(X) - 1)
    )


def test_trial_models_over_broadcast_limit_are_scored_in_batches(
    one_block, monkeypatch
):
    trials = [Trial(NaiveBayes(), sample) for sample in one_block.fold_samples()]
    expected = NaiveBayes.score_trials(one_block, trials).collect()
    batch_sizes, map_features = [], base.map_features

    def map_features_spy(rows, models, *args):
        batch_sizes.append(len(models))
        return map_features(rows, models, *args)

    monkeypatch.setattr(base, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(base, "map_features", map_features_spy)
    assert sorted(NaiveBayes.score_trials(one_block, trials).collect()) == sorted(
        expected
    )
    assert batch_sizes == [1, 1, 1]


def test_refits_weight_rows_by_bootstrap_count(three_blocks):
    sample = Sample(resample_key=(42, 0))
    weighted_df = three_blocks.weighted(
        [lambda block: [sample.weights(block), block.labels * 0 + 1]]
    )
    sample_idx = np.repeat(
        np.arange(len(X)), collect_column_by_id(weighted_df, "weights")[:, 0]
    )
    assert len(sample_idx) == len(X)

    scores_df = NearestNeighbours.score_trials(
        three_blocks, [Trial(NearestNeighbours(), sample)]
    )
    nearest = (
        ((X[:, None] - X[sample_idx]) ** 2)
        .sum(axis=2)
        .argsort(axis=1, kind="stable")[:, :5]
    )
    expected = zip(LABELS, LABELS[sample_idx][nearest].mean(axis=1))
    assert sorted(scores_df.select("label", "score").collect()) == sorted(expected)
    (bayes,) = NaiveBayes.fit_trials(three_blocks, [Trial(NaiveBayes(), sample)])
    assert bayes.means[1] == approx(X[sample_idx][LABELS[sample_idx] == 1].mean(axis=0))
