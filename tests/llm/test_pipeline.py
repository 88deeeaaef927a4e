"""Test that each corpus pipeline stage removes only the documents it targets."""

from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents, prose
from tests.llm.test_toxicity import LABEL_SCHEMA
from tests.llm.test_toxicity import ROWS as LABELLED_ROWS
from wardcast.llm.frames import staged
from wardcast.runtime import create_local_dataframe

BENCHMARK_TEXT = prose(12, 70)
ROWS = [
    *LABELLED_ROWS,
    *EDGE_CASE_ROWS,
    (500, prose(80, 71)),
    (501, prose(80, 71)),
    (502, prose(79, 71)),
]
ROWS += [(503, f"{prose(30, 72)} {BENCHMARK_TEXT}")]
# IDs of the rows that each filtering stage removes.
REMOVED_IDS_BY_STAGE = [range(0, 400, 4), [500, 9001, 9004, None], [502, 9003], [503]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, ROWS),
        "labels": create_local_dataframe(
            spark, [(i, int(i % 4 == 0)) for i in range(400)], LABEL_SCHEMA
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_dfs = [documents(spark, ROWS)]

    def spy_staged(df):
        stage_dfs.append(staged(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "staged", spy_staged)
    tokens_df = corpus_pipeline.run(spark, folder)
    for input_df, output_df, removed_ids in zip(
        stage_dfs, stage_dfs[1:], REMOVED_IDS_BY_STAGE
    ):
        assert output_df.columns == input_df.columns and to_multiset(
            output_df
        ) <= to_multiset(input_df)
        assert to_multiset(
            row[:1]
            for row in (to_multiset(input_df) - to_multiset(output_df)).elements()
        ) == to_multiset(zip(removed_ids))
    assert to_multiset(tokens_df.select("doc_id", "decoded_sha256")) == to_multiset(
        (row.doc_id, sha256(row.text.encode()).hexdigest())
        for row in stage_dfs[-2].collect()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, folder, str(tmp_path))

    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_pipeline(make_filter_stage("doc_id > 501"), interrupt)
    assert to_multiset(
        run_pipeline(interrupt, make_filter_stage("doc_id < 504")).select("doc_id")
    ) == to_multiset([(502,), (503,)])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert staged(stage(spark, staged(documents(spark, [])), folder)).collect() == []
