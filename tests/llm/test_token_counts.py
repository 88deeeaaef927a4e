"""Test count-only Viterbi against the Unigram model of the ``tokenizers`` library."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents
from wardcast.llm.frames import resolve_tokenizer_path
from wardcast.llm.queries import SENTENCEPIECE_FILE, unigram_token_counts
from wardcast.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens

# A small alphabet and integer scores make ties between paths of different lengths common.
PIECES = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
)


def reference_token_counts(
    vocabulary: UnigramVocabulary, texts: list[str | None]
) -> list[int]:
    fallback = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
        if vocabulary.byte_fallback
        else []
    )
    pieces = [("<unk>", 0.0), *fallback, *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(PIECES, st.booleans(), st.lists(st.text("aaabb é漢▁", max_size=20), min_size=1))
def test_counts_match_reference_for_ties_and_unknown_characters(
    pieces, byte_fallback, texts
):
    scored_pieces = tuple((piece, float(score)) for piece, score in pieces.items())
    vocabulary = UnigramVocabulary(scored_pieces, byte_fallback)
    counts = PieceCounter(vocabulary).count(pa.array(texts))
    assert counts.tolist() == reference_token_counts(vocabulary, texts)


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    char_pieces = [(char, -1.0) for char in "▁abc"]
    vocabulary = UnigramVocabulary((*char_pieces, ("▁ab", -3.0), ("bc", -2.0)))
    assert PieceCounter(vocabulary).count(pa.array(["abc"])).tolist() == [3]
    assert reference_token_counts(vocabulary, ["abc"]) == [3]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_every_row_without_truncation(spark, vocabulary, rows):
    counts = reference_token_counts(vocabulary, [text for _, text in rows])
    expected = zip([doc_id for doc_id, _ in rows], counts)
    assert to_multiset(count_tokens(documents(spark, rows), vocabulary)) == to_multiset(
        expected
    )


def test_token_count_job_matches_reference_on_corpus(spark, vocabulary, tiny_data):
    corpus = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    counts = reference_token_counts(vocabulary, corpus["text"])
    assert to_multiset(unigram_token_counts(spark, tiny_data)) == to_multiset(
        zip(corpus["doc_id"], counts)
    )
    token_ids = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    ).encode(corpus["text"])
    assert sum(counts) == pytest.approx(sum(map(len, token_ids)), rel=0.03)
