"""Test query plans and partitioning for scaling problems that small results would not reveal."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardcast import runtime
from wardcast.operators import ordering
from wardcast.operators.slicing import salted_cogroup
from wardcast.queries import deliveries, profiles, sampling, scores


def physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        deliveries.csv_delivery_check,
        profiles.column_roles,
        sampling.bootstrap_resample,
        sampling.seeded_shuffle,
        sampling.stratified_folds,
        scores.bootstrap_metrics,
        scores.roc_curve,
    ],
)
def test_no_cross_join_or_row_udf_and_single_partition_only_for_totals(
    spark, tiny_data, capsys, job
):
    plan = physical_plan(job(spark, tiny_data), capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert re.search(
            rf"HashAggregate\(keys=\[{ordering.BUCKET}#\w+\]", exchange_child
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data, capsys):
    plan = physical_plan(profiles.positive_rate(spark, tiny_data), capsys)
    assert "In(source, [0,1,2,3])" in plan and "struct<source:int,label:int>" in plan


def test_range_buckets_are_balanced_for_skewed_scores(spark):
    df = spark.range(30_000).select(expr("pow(id / 30000, 12) AS score"))
    counts_df = (
        ordering.with_range_buckets(df, col("score")).groupBy(ordering.BUCKET).count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 3000


def test_salted_cogroup_splits_hot_key_and_replicates_right_side(spark):
    def count_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(left)], "partners": [len(right)]})

    left_df = spark.range(3000).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, 0, id % 40) AS cell"
    )
    right_df = spark.range(100).selectExpr("id % 50 AS cell")
    counts = salted_cogroup(
        left_df, right_df, ["cell"], count_rows, "rows long, partners long", 100
    )
    counts = counts.toPandas()
    assert (
        counts.rows.sum() == 3000
        and counts.rows.max() < 150
        and set(counts.partners) == {2}
    )


def test_table_is_broadcast_only_within_row_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 10)
    for size, expected in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        joined_df = spark.range(100).join(
            runtime.broadcast_if_small(spark.range(size)), "id"
        )
        assert expected in physical_plan(joined_df, capsys)


def test_intermediate_results_use_configured_directory(spark):
    assert runtime.shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert runtime.output_folder(spark).startswith(
        spark.conf.get("spark.wardcast.outputDir")
    )
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))
