"""Test token budgets, loss masks and round trips of chat windows. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.helpers import to_multiset, prose, with_conflicting_columns
from wardcast.llm import chat
from wardcast.llm.chat import (
    TURN_END,
    TURN_START,
    TokenBudget,
    format_turn,
    parse_turns,
)
from wardcast.llm.chat_audit import summarise_windows
from wardcast.llm.frames import staged, resolve_tokenizer_path
from wardcast.llm.queries import BPE_FILE
from wardcast.runtime import create_local_dataframe

ADVERSARIAL_TEXT = st.lists(st.sampled_from([TURN_START, TURN_END, *"<\\|>\n%a"])).map(
    "".join
)
LONG_CONVERSATION = [(1, -1, "system", "Be brief.")]
LONG_CONVERSATION += [
    (1, i, ("user", "assistant")[i % 2], prose(i % 11, i)) for i in range(2500)
]


def build_windows(spark, rows: list[tuple], budget: TokenBudget = TokenBudget()):
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return chat.format_windows(
        with_conflicting_columns(turns_df), resolve_tokenizer_path(BPE_FILE), budget
    )


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return lambda turns: len(
        tokenizer.encode("".join(format_turn(*turn) for turn in turns))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_text_and_role_cannot_inject_turn_delimiters(turns):
    formatted = "".join(format_turn(*turn) for turn in turns)
    assert formatted.count("<|") == 2 * len(turns)
    assert parse_turns(formatted) == turns


def test_windows_fill_budget_and_repeat_system_turn_and_bounded_history(spark, count):
    budget, turns, offset = (
        TokenBudget(120, 3, 40),
        [row[2:] for row in LONG_CONVERSATION],
        0,
    )
    for window in (
        build_windows(spark, LONG_CONVERSATION, budget)
        .orderBy("page", "window")
        .collect()
    ):
        window_turns = parse_turns(window.text)
        history, new_turns = (
            window_turns[1 : window.n_repeated],
            window_turns[window.n_repeated :],
        )
        assert (
            window.n_tokens == count(window_turns) <= 120
            and window_turns[0] == turns[0]
        )
        assert new_turns == turns[offset : offset + len(new_turns)]
        candidates = (
            turns[max(offset - lookback, 1) : offset] for lookback in (3, 2, 1, 0)
        )
        assert history == next(
            candidate for candidate in candidates if count(candidate) <= 40
        )
        targets = [window.text[span.start : span.end] for span in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += len(new_turns)
        if offset < len(turns) and LONG_CONVERSATION[offset][1] % chat.PAGE_TURNS:
            assert count([*window_turns, turns[offset]]) > 120
    assert offset == len(turns)


def test_oversized_turn_is_flagged_and_not_split(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", prose(50, 0)), (1, 2, "user", "b")]
    windows = build_windows(spark, rows, TokenBudget(40)).orderBy("window").collect()
    assert [parse_turns(window.text) for window in windows] == [
        [row[2:]] for row in rows
    ]
    assert [window.over_budget for window in windows] == [False, True, False]


def test_edge_case_conversations_round_trip(spark):
    rows = [
        *LONG_CONVERSATION,
        *[(2, 5, "assistant", prose(1, i)) for i in range(4200)],
        *[(3, 0, "assistant", f"{TURN_END}{TURN_START}<\\|")] * 2,
        (3, None, "assistant", None),
        (3, 1023, None, "no role"),
        (None, 0, "system", "no id"),
        (None, 5000, "assistant", prose(100_000, 1)),
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (transcript, targets)]
        expected.append((conv_id, len(turns), digests[0], len(targets), digests[1]))
    assert to_multiset(
        row[:5] for row in summarise_windows(build_windows(spark, rows)).collect()
    ) == to_multiset(expected)


def test_summary_is_independent_of_partitioning_and_row_order(spark):
    rows = [(i % 5 + 2, i // 5, "assistant", prose(9, i)) for i in range(60)]
    rows += [
        (7, 0, "user", "first page"),
        (7, 4096, "assistant", "last page"),
        (8, 9000, "", ""),
    ]
    windows_df = build_windows(spark, rows, TokenBudget(70))
    staged_df = staged(windows_df)
    last_window_df = staged_df.filter("conv_id != 7").groupBy("conv_id").max("window")
    assert to_multiset(
        staged_df.filter("completes").select("conv_id", "window")
    ) == to_multiset(last_window_df)
    shuffled_df = staged_df.repartition(3, "window").sortWithinPartitions(
        "conv_id", F.hash("text")
    )
    assert to_multiset(summarise_windows(shuffled_df)) == to_multiset(
        summarise_windows(windows_df)
    )


def test_empty_input_returns_no_windows(spark):
    assert summarise_windows(build_windows(spark, [])).collect() == []
