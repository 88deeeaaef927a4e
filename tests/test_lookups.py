"""Test that the lookup join matches a regular join without shuffling rows that have a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from wardcast.operators import lookups


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_rows_are_not_shuffled(spark, monkeypatch, how):
    monkeypatch.setattr(lookups, "BROADCAST_KEYS", 10)
    monkeypatch.setattr(lookups, "HOT_KEYS", 10)
    join_key = expr("IF(id % 3 = 0, 0, nullif(id % 200, 7))")
    df = spark.range(0, 900, 1, 6).withColumn("key", join_key)
    lookup_df = df.filter("key < 150").groupBy("key").count()
    joined_df = lookups.join_lookup(df, lookup_df, ["key"], "count", how)
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert {row[:3] for row in actual} == set(df.join(lookup_df, "key", how).collect())
    assert len({row.id for row in actual}) == len(actual)
    assert len({row.task for row in actual if row.key == 0}) == 6


@pytest.mark.parametrize(
    "values", ["array_repeat(1D, 30)", "array_repeat(struct(1D, 2L, 3D), 5)"]
)
def test_lookup_with_few_keys_and_large_arrays_is_not_fully_broadcast(
    spark, capsys, values
):
    lookup_df = spark.range(20_000).selectExpr(
        "id", "1 AS count", f"{values} AS values"
    )
    joined_df = lookups.join_lookup(
        spark.range(19_990, 20_010), lookup_df, ["id"], "count"
    )
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert sorted(row.id for row in joined_df.collect()) == list(range(19_990, 20_000))
