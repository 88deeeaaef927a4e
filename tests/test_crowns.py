"""Test distributed training of the top tree levels (crowns).

It must match single-task training, run few Spark jobs and avoid replicating rows per tree.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pytest import approx

from tests.helpers import make_feature_df, make_ring_data
from wardcast.models import crowns, forest
from wardcast.models.forest import DecisionTree, RandomForest
from wardcast.models.training import TrainingSet
from wardcast.runtime import checkpoint


def test_spark_job_count_per_tree_level_is_bounded(spark):
    x, labels = make_ring_data(900)
    train = TrainingSet(make_feature_df(spark, x, label=labels), block_rows=300)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "crown")
    try:
        model = DecisionTree(subtree_rows=300, depth=4).fit_table(train)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup("crown")
    assert len(model.crown) == 4 and 0 < len(job_ids) < 16 * len(model.crown)


def test_batched_trees_match_single_task_without_exploding_rows(
    spark, monkeypatch, capsys
):
    x, labels = make_ring_data(600)
    x = np.column_stack([np.round(x, 1), np.zeros((len(x), 3))])
    train = TrainingSet(make_feature_df(spark, x, label=labels), block_rows=20)
    estimator = RandomForest(trees=3, depth=3)
    single_task_trees = estimator.fit(train).trees
    monkeypatch.setattr(crowns, "ROUND_NODES", 2, raising=False)
    monkeypatch.setattr(crowns, "BINS", 4)
    monkeypatch.setattr(forest, "checkpoint", lambda df: df.explain() or checkpoint(df))
    distributed_trees = replace(estimator, subtree_rows=400).fit(train).trees
    assert "Generate explode" not in capsys.readouterr().out
    for attr in ("feature", "threshold", "value", "cover", "gain"):
        assert getattr(distributed_trees, attr) == approx(
            getattr(single_task_trees, attr)
        )
