"""Test every text operator CLI command end to end on synthetic Parquet tables."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.helpers import prose
from tests.llm.test_toxicity import ROWS as LABELLED_ROWS
from wardcast.llm.cli import main
from wardcast.llm.frames import resolve_tokenizer_path
from wardcast.llm.queries import BPE_FILE, SENTENCEPIECE_FILE

TEXTS = [prose(60, 1), prose(60, 1), prose(58, 1), prose(60, 2)]
DOCUMENTS = {"doc_id": [0, 1, 2, 3], "text": TEXTS}


@pytest.fixture
def stored(tmp_path):
    table_ids = count()

    def write_table(columns: dict) -> str:
        path = str(tmp_path / f"table-{next(table_ids)}.parquet")
        pq.write_table(pa.table(columns), path)
        return path

    return write_table


@pytest.fixture
def run(spark, stored):
    def run_command(command: str, columns: dict, *args: str) -> dict:
        input_path = stored(columns)
        main([command, input_path, f"{input_path}-output", *args])
        result = pq.read_table(f"{input_path}-output")
        return result.sort_by(result.column_names[0]).to_pydict()

    return run_command


def test_filter_commands_keep_expected_documents(run, stored):
    assert run("drop-copies", DOCUMENTS)["doc_id"] == [1, 2, 3]
    assert run("drop-near-copies", DOCUMENTS, "--threshold", "0.99")["doc_id"] == [
        0,
        2,
        3,
    ]
    benchmark_path = stored({"item_id": [1], "text": [prose(12, 2)]})
    assert run("drop-contaminated", DOCUMENTS, benchmark_path)["doc_id"] == [0, 1, 2]
    assert run("remove-repeats", DOCUMENTS)["n_removed"] == [0, 60, 58, 0]


def test_drop_toxic_removes_toxic_documents(run, stored):
    ids, texts = zip(*LABELLED_ROWS)
    labels_path = stored(
        {"doc_id": ids, "toxic": [int(doc_id % 4 == 0) for doc_id in ids]}
    )
    result = run("drop-toxic", {"doc_id": ids, "text": texts}, labels_path)
    assert result["doc_id"] == [doc_id for doc_id in ids if doc_id % 4]


def test_count_tokens_encode_and_decode_commands(run):
    assert (
        min(
            run("count-tokens", DOCUMENTS, resolve_tokenizer_path(SENTENCEPIECE_FILE))[
                "n_tokens"
            ]
        )
        > 58
    )
    encoded = run("encode", DOCUMENTS, resolve_tokenizer_path(BPE_FILE))
    assert run("decode", encoded, resolve_tokenizer_path(BPE_FILE))["text"] == TEXTS


def test_extract_text_format_chats_and_shard_commands(run):
    page = {"page_id": [1], "url": ["u"], "html": ["<ul><li>a<li>b"]}
    assert run("extract-text", page)["text"] == ["- a\n- b"]
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["a", "b"],
    }
    windows = run(
        "format-chats", turns, resolve_tokenizer_path(BPE_FILE), "--tokens", "8"
    )
    assert windows["window"] == [0, 1]
    assert run("shard", DOCUMENTS, "doc_id", "--target-bytes", "900")["shard"] == [
        0,
        0,
        1,
        1,
    ]


def test_existing_output_is_not_overwritten(spark, stored):
    path = stored(DOCUMENTS)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["count-tokens", path, path, resolve_tokenizer_path(SENTENCEPIECE_FILE)])
    assert pq.read_table(path).to_pydict() == DOCUMENTS
