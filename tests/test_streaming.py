"""Test that streaming matches batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_same_rows, connect
from wardcast.queries import streams, streams_sql
from wardcast.runtime import create_local_dataframe
from wardcast.streaming.keyed_table import KeyedTable


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_positive_rate, "admissions", streams_sql.STREAM_POSITIVE_RATE),
        (streams.stream_daily_metrics, "risk_scores", streams_sql.STREAM_DAILY_METRICS),
        (streams.stream_csv_upsert, "export_lines", streams_sql.STREAM_CSV_UPSERT),
        (streams.stream_score, "lab_panels", streams_sql.STREAM_SCORE),
    ],
    ids=["rates", "daily", "upsert", "score"],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tiny_data, tmp_path, monkeypatch, job, table, sql
):
    input_dir = tmp_path / f"{table}.parquet"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (tmp_path / "saved_models.parquet").symlink_to(f"{tiny_data}/saved_models.parquet")
    records = pq.read_table(f"{tiny_data}/{table}.parquet")
    early_idx, late_idx = np.array_split(
        np.random.default_rng(0).permutation(len(records)), 2
    )
    upsert = KeyedTable.upsert

    def upsert_then_fail(self, changes, batch_id):
        upsert(self, changes, batch_id)
        raise InterruptedError("stopped before the batch was committed")

    pq.write_table(records.take(early_idx), input_dir / "early.parquet")
    if job is streams.stream_score:
        job(spark, str(tmp_path), output_dir)
    else:
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(KeyedTable, "upsert", upsert_then_fail)
            job(spark, str(tmp_path), output_dir)
    pq.write_table(records.take(late_idx), input_dir / "late.parquet")
    expected = connect(tiny_data).sql(sql).to_arrow_table()
    assert_same_rows(job(spark, str(tmp_path), output_dir).toArrow(), expected)


def test_each_model_group_resumes_from_its_own_checkpoint(spark, tiny_data, tmp_path):
    expected = connect(tiny_data).sql(streams_sql.STREAM_SCORE).to_arrow_table()
    for _ in range(2):
        scores_df = streams.stream_score(spark, tiny_data, str(tmp_path), limit=400)
        assert_same_rows(scores_df.toArrow(), expected)
    assert (tmp_path / "group-2" / "progress").exists()


def test_read_merges_snapshots_and_deltas_and_ignores_incomplete_writes(
    spark, tmp_path
):
    def sum_by_name(df):
        return df.groupBy("name").sum("total").toDF("name", "total")

    batch_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2)], "name string, total long"
    )
    table = KeyedTable(
        spark, str(tmp_path), batch_df.schema, sum_by_name, batches_per_snapshot=2
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3):
        table.upsert(batch_df, batch_id)
    incomplete_dir = tmp_path / "000000000004.snapshot"
    incomplete_dir.mkdir()
    pq.write_table(batch_df.toArrow(), incomplete_dir / "part.parquet")
    assert table.read().collect() == [("a", 12)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct(), 2
    )
    table.upsert(spark.range(100_000), 0)
    for batch_id in (1, 2, 3, 4, 4, 5):
        table.upsert(spark.range(-batch_id, 1 - batch_id), batch_id)
    assert [path.name for path in tmp_path.glob("*.snapshot")] == [
        "000000000000.snapshot"
    ]
    assert (tmp_path / "000000000004.000000000001").exists()
    assert table.read().count() == 100_005
