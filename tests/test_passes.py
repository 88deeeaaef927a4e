"""Test that grouping blocks into tasks gives the same models with fewer tasks and partial sums."""

from __future__ import annotations

import gc

import pyarrow as pa
from pytest import approx

from tests.helpers import make_feature_df, make_ring_data
from wardcast.models import passes, training
from wardcast.models.boosting import NewtonBoosting
from wardcast.models.training import TrainingSet


def test_grouping_blocks_into_tasks_does_not_change_model(spark, monkeypatch):
    partition_counts, sum_pass = [], passes._sum_pass

    def sum_pass_spy(blocks, *args):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return sum_pass(blocks, *args)

    x, labels = make_ring_data(1200)
    train = TrainingSet(make_feature_df(spark, x, label=labels), block_rows=240)
    settings = NewtonBoosting(rounds=2, depth=2)
    expected = settings.fit(train).trees
    monkeypatch.setattr(training, "FEW_TASKS", 2)
    monkeypatch.setattr(passes, "_sum_pass", sum_pass_spy)
    actual = settings.fit(train).trees
    assert set(partition_counts) == {2}
    assert actual.threshold.tolist() == expected.threshold.tolist()
    assert actual.value == approx(expected.value, abs=1e-12)


def test_blocks_per_task_is_bounded():
    for n_blocks in (1, 24, 25, 460, 1024, 1025, 5000, 100_001):
        blocks_per_partition = n_blocks / training.count_parts(n_blocks)
        assert (
            1
            <= training.parts_per_task(n_blocks) * blocks_per_partition
            <= training.TASK_BLOCKS
        )


def test_deserialize_blocks_freezes_gc_on_workers(spark):
    def check_gc_frozen(batches):
        if list(training.deserialize_blocks(batches)):
            yield pa.record_batch(
                {"spared": [gc.get_freeze_count() > len(gc.get_objects())]}
            )

    x, labels = make_ring_data(200)
    blocks_df = TrainingSet(make_feature_df(spark, x, label=labels)).blocks(2)
    assert blocks_df.mapInArrow(check_gc_frozen, "spared boolean").collect() == [
        (True,),
        (True,),
    ]


def test_deserialize_blocks_does_not_freeze_gc_on_driver():
    initial_freeze_count = gc.get_freeze_count()
    assert not list(training.deserialize_blocks([]))
    assert gc.get_freeze_count() == initial_freeze_count
