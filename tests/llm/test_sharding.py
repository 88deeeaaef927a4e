"""Test the balance, locality and completeness of k-d tree shards."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, length

from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)
from wardcast.llm.sharding import KdTree
from wardcast.runtime import create_local_dataframe

SCHEMA = "doc_id long, text string, source string, quality double, day date"


def test_shards_are_balanced_despite_many_duplicates(spark):
    edge_values = [None, math.nan, math.inf, -1.7e308, 1.7e308, -0.0]
    rows = [(i, "the same text", "hot", 0.5, date(2020, 1, 1)) for i in range(1000)]
    rows += [
        (
            i,
            prose(i % 9, i),
            f"s{i % 5}",
            edge_values[i % 6] if i % 50 < 6 else i / 7,
            None,
        )
        for i in range(1000, 3000)
    ]
    df = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    tree = KdTree.fit(df, ["source", "quality", "day"], shards=7)
    manifest = tree.manifest(df).toPandas()
    assert sorted(manifest.doc_id) == list(range(3000))
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(7))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= manifest["size"].max()
    for _, slots in manifest.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_widest_dimension_until_leaves_reach_target_size(spark, tmp_path):
    grid_df = spark.range(400).selectExpr(
        "id doc_id", "'ab' text", "id % 20 AS x", "id DIV 20 AS y"
    )
    tree = KdTree.fit(grid_df, ["x", col("y") * 1000], target_bytes=1000)
    tree.write(with_conflicting_columns(grid_df), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("x", "y", "shard")
    quadrants = [(x, y, x // 10 * 2 + y // 10) for x in range(20) for y in range(20)]
    assert to_multiset(written_df) == to_multiset(quadrants)


def test_median_is_weighted_by_byte_size(spark):
    df = documents(spark, [(i, "x" * (92 if i < 10 else 2)) for i in range(110)])
    manifest = KdTree.fit(df, ["doc_id"], shards=2).manifest(df)
    assert to_multiset(manifest.select("doc_id", "shard")) == to_multiset(
        (i, i >= 10) for i in range(110)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_unique_shard_slot_to_each_row(spark, rows):
    df = documents(spark, rows)
    manifest = KdTree.fit(df, [length("text")], shards=4).manifest(df).collect()
    expected_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    assert to_multiset(row[:2] for row in manifest) == to_multiset(expected_sizes)
    assert len(
        {(row.shard, row.slot) for row in manifest if 0 <= row.shard < 4}
    ) == len(rows)
