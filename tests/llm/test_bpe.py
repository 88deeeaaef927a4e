"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents
from wardcast.llm.bpe import ByteBpe
from wardcast.llm.frames import resolve_tokenizer_path
from wardcast.llm.queries import BPE_FILE, bpe_round_trip
from wardcast.runtime import create_local_dataframe

# Boundary cases for the pre-tokenization regex; U+0870 is a letter only since Unicode 14.
FRAGMENTS = [*" \n\t\r\u00a0\u0085\u180e\u2028\x1c'sa1²!é漢🙂\u0870"]
FRAGMENTS += ["  ", "'ll", "'S", "\n\n", " the"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def bpe(spark) -> ByteBpe:
    return ByteBpe.load(spark, resolve_tokenizer_path(BPE_FILE))


def packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def test_edge_case_texts_match_reference_ids_and_round_trip(
    spark, bpe, library, monkeypatch
):
    monkeypatch.setattr("wardcast.llm.bpe.BLOCK_WORDS", 2000)
    rng = random.Random(0)
    chars = [chr(code) for code in range(0, 0x32000, 7) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=12)) for _ in range(2000)
    ]
    texts += ["'s".join(chars[i : i + 4]) for i in range(0, len(chars), 4)]
    rows = [
        *enumerate(texts, 10_000),
        *EDGE_CASE_ROWS,
        (1, "x" * 100_000),
        (2, " " * 100_000 + "x"),
    ]
    expected = [
        (doc_id, packed_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert to_multiset(bpe.decode(bpe.encode(documents(spark, rows)))) == to_multiset(
        expected
    )


def test_identical_blocks_across_partitions_are_not_merged(spark, bpe, library):
    duplicates_df = spark.range(0, 16, 1, 16).selectExpr(
        "7L AS doc_id", "'one and the same' AS text"
    )
    assert to_multiset(bpe.encode(duplicates_df)) == {
        (7, packed_ids(library, "one and the same")): 16
    }


def test_decoding_arbitrary_ids_matches_reference(spark, bpe, library):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=i % 9) for i in range(500)
    ]
    rows = [
        (i, np.array(ids, "<u4").tobytes() or None) for i, ids in enumerate(sequences)
    ]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "doc_id long, ids binary")
    ).drop("ids")
    assert to_multiset(decoded_df) == to_multiset(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    )


def test_encode_scans_input_once(spark, bpe, tiny_data):
    encoded_df = bpe.encode(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    encoded_df.collect()
    plan = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_no_tokens(spark, bpe):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_load_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(spark, resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_job_returns_expected_digests(spark, library, tiny_data):
    corpus = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in zip(corpus["doc_id"], corpus["text"])
        for ids in [packed_ids(library, text)]
    ]
    assert to_multiset(bpe_round_trip(spark, tiny_data)) == to_multiset(expected)
