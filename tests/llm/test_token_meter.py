"""Test ``TokenCounter`` against the ``tokenizers`` library. All texts are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.helpers import prose
from wardcast.llm.frames import resolve_tokenizer_path
from wardcast.llm.queries import BPE_FILE
from wardcast.llm.token_meter import RANK_ENCODING_LENGTH_LIMIT, TokenCounter

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'ll",
    " ",
    "  ",
    "\n",
    "\u0085",
    " ",
    "the",
    "12",
    "漢",
    "🙂",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def meter(tokenizer) -> TokenCounter:
    return TokenCounter.of(tokenizer)


def test_rank_based_counts_match_tokenizer(tokenizer, meter):
    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
    def assert_counts_match(text):
        assert meter.count(text) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )

    assert meter.ranks
    assert_counts_match()


@pytest.mark.parametrize(
    "length", [RANK_ENCODING_LENGTH_LIMIT, RANK_ENCODING_LENGTH_LIMIT + 1]
)
@pytest.mark.parametrize(
    "unit", [" ", "ab", prose(50, 0)], ids=["blank", "word", "prose"]
)
def test_counts_match_tokenizer_at_and_above_length_limit(
    tokenizer, meter, unit, length
):
    text = (unit * length)[:length]
    assert meter.count(text) == len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    ("pieces", "merges"),
    [
        (["ab", "bc", "abc"], [("a", "b"), ("b", "c"), ("a", "bc")]),
        (["cd", "ab", "bc"], [("b", "c"), ("a", "b"), ("c", "d")]),
    ],
    ids=["unreachable piece", "ids out of order"],
)
def test_falls_back_when_ranks_conflict_with_merges(pieces, merges):
    vocabulary = {piece: i for i, piece in enumerate([*ByteLevel.alphabet(), *pieces])}
    custom_tokenizer = Tokenizer(BPE(vocabulary, merges))
    custom_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    for text in ("abc", "abcd"):
        assert TokenCounter.of(custom_tokenizer).count(text) == len(
            custom_tokenizer.encode(text)
        )


def test_falls_back_for_other_tokenizer_types():
    word_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    text = "Some  Words, twice over"
    assert TokenCounter.of(word_tokenizer).count(text) == len(
        word_tokenizer.encode(text, add_special_tokens=False)
    )
