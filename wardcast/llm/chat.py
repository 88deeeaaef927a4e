"""Format conversations as training windows of whole turns within a token budget.

The turn template is ``<|im_start|>role\\ntext<|im_end|>\\n``. In the text, ``<|`` is escaped by
inserting a backslash between the two characters, in addition to any already there. This prevents
control token injection and keeps the escaping reversible. Roles are percent-encoded.

Conversations are split into pages of ``PAGE_TURNS`` turn numbers, which are formatted independently
to avoid skew from very long conversations. Each page also receives the system turn and the turns
just before it. Turn numbers should therefore be consecutive: large gaps lose no data, but end
windows early.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wardcast.llm.frames import configure_session, valid_utf8_text, staged
from wardcast.llm.token_meter import TokenCounter
from wardcast.llm.words import slice_batches
from wardcast.operators.lookups import join_lookup
from wardcast.runtime import compute_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PAGE_TURNS = 1024
LAST_PAGE = 2**62
WINDOWS_PER_BATCH = 256

_ESCAPABLE = re.compile(r"<(?=\\*+\|)")
_ESCAPED = re.compile(r"<\\(?=\\*+\|)")
WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "page": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "n_repeated": pa.int64(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "over_budget": pa.bool_(),
        "completes": pa.bool_(),
    }
)


def escape(text: str) -> str:
    """Escape any sequence that could start a control token."""
    return _ESCAPABLE.sub(r"<\\", text)


def unescape_text(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub("<", text)


def format_turn(role: str, text: str) -> str:
    """Render one turn with the chat template."""
    return f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n"


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into (role, text) pairs."""
    turns = (
        turn.removesuffix(f"{TURN_END}\n") for turn in window_text.split(TURN_START)[1:]
    )
    parts = (turn.partition("\n") for turn in turns)
    return [(unquote(role), unescape_text(text)) for role, _, text in parts]


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total ``tokens`` and on the turns and tokens of repeated history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns <= PAGE_TURNS
        ):
            raise ValueError(
                f"Need a positive budget and 0 to {PAGE_TURNS} turns of history"
            )


class _Turn(NamedTuple):
    conv_id: int | None
    page: int
    role: str
    borrowed: bool
    is_notice: bool
    formatted: str
    tokens: int


def _is_system(turn: _Turn) -> bool:
    return turn.role == "system"


def _iter_turns_with_token_counts(
    meter: TokenCounter, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Turn]:
    for batch in slice_batches(batches):
        columns = batch.to_pydict()
        formatted = list(map(format_turn, columns["role"], columns["text"]))
        metadata = (
            columns[name]
            for name in ("conv_id", "page", "role", "borrowed", "is_notice")
        )
        yield from map(_Turn, *metadata, formatted, map(meter.count, formatted))


def _split_page(
    page: Iterator[_Turn], budget: TokenBudget
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Split a page into windows, yielding (context turns, new turns) for each."""
    system_turn, turns = None, []
    while chunk := list(islice(page, 2 * PAGE_TURNS + 1)):
        turns = turns[max(len(turns) - budget.history_turns, 0) :] + chunk
        token_offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
        prev_start = 0
        start = len(turns) - sum(not turn.borrowed for turn in chunk)
        while start < len(turns):
            system_turn = system_turn or next(
                filter(_is_system, turns[prev_start:start]), None
            )
            available_tokens = budget.tokens - (
                system_turn.tokens if system_turn else 0
            )
            history_budget = min(
                budget.history_tokens, available_tokens - turns[start].tokens
            )
            min_history_start = max(start - budget.history_turns, 0)
            while any(map(_is_system, turns[min_history_start:start])):
                min_history_start += 1
            history_start = bisect_left(
                token_offsets,
                token_offsets[start] - history_budget,
                min_history_start,
                start,
            )
            end = max(
                bisect_right(
                    token_offsets, token_offsets[history_start] + available_tokens
                )
                - 1,
                start + 1,
            )
            yield ([system_turn] if system_turn else []) + turns[
                history_start:start
            ], turns[start:end]
            prev_start, start = start, end


def _build_window(
    window_index: int,
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    budget: TokenBudget,
) -> dict:
    turns = context_turns + new_turns
    char_offsets = list(accumulate((len(turn.formatted) for turn in turns), initial=0))
    num_tokens = sum(turn.tokens for turn in turns)
    loss_spans = [
        (
            char_offsets[i] + turn.formatted.index("\n") + 1,
            char_offsets[i + 1] - len(TURN_END) - 1,
        )
        for i, turn in enumerate(new_turns, len(context_turns))
        if turn.role == "assistant"
    ]
    return {
        "conv_id": new_turns[0].conv_id,
        "page": new_turns[0].page,
        "window": window_index,
        "text": "".join(turn.formatted for turn in turns),
        "n_tokens": num_tokens,
        "n_repeated": len(context_turns),
        "loss_spans": loss_spans,
        "over_budget": num_tokens > budget.tokens,
    }


def _iter_page_windows(page: Iterator[_Turn], budget: TokenBudget) -> Iterator[dict]:
    """Yield a page's windows. Pages of a multi-page conversation start with a sentinel row."""
    first_turn = next(page)
    spans = _split_page(
        page if first_turn.is_notice else chain([first_turn], page), budget
    )
    for window_index, (span, next_span) in enumerate(pairwise(chain(spans, [None]))):
        completes = next_span is None and not first_turn.is_notice
        yield _build_window(window_index, *span, budget) | {"completes": completes}


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into small Arrow record batches."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _format_pages(meter: Broadcast, budget: TokenBudget, batches: Iterator) -> Iterator:
    turns = _iter_turns_with_token_counts(meter.value, batches)
    pages = groupby(turns, attrgetter("conv_id", "page"))
    windows = chain.from_iterable(_iter_page_windows(page, budget) for _, page in pages)
    return to_record_batches(windows, WINDOW_SCHEMA)


def _build_page_headers(turns: DataFrame) -> DataFrame:
    """Build the header rows for each page of a multi-page conversation.

    Each page gets a sentinel row (``is_notice``), plus the conversation's first system turn if
    that turn is on an earlier page.
    """
    turns = turns.withColumn("conversation", struct("conv_id"))
    pages = staged(turns.select("conversation", "page").distinct())
    multi_page_convs = staged(pages.groupBy("conversation").count().where("count > 1"))
    first_turn = F.min(struct("page", "turn", "text")).alias("first")
    system_turns = join_lookup(
        turns.where("role = 'system'"), multi_page_convs, ["conversation"], "count"
    )
    system_headers = (
        system_turns.groupBy("conversation")
        .agg(first_turn)
        .join(pages, "conversation")
        .where("page > first.page")
        .selectExpr(
            "conversation.conv_id",
            "first.turn",
            "'system' AS role",
            "first.text",
            "page",
        )
    )
    sentinels = join_lookup(
        pages, multi_page_convs, ["conversation"], "count"
    ).selectExpr(
        "conversation.conv_id", "NULL AS turn", "'' AS role", "'' AS text", "page"
    )
    return system_headers.withColumn("is_notice", lit(False)).unionByName(
        sentinels.withColumn("is_notice", lit(True))
    )


def format_windows(
    conversations: DataFrame, tokenizer_path: str, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows.

    Each window has ``conv_id``, the sort keys ``page`` and ``window``, ``text`` and ``n_tokens``,
    which counts each turn marker as one token. The first ``n_repeated`` turns are context: the
    first system turn seen so far, plus the most recent turns after the last system turn, as the
    budget allows. They are followed by as many new turns as fit. ``loss_spans`` holds the code
    point ranges of the new assistant texts, so each is trained on exactly once. Turns are never
    truncated: one that does not fit alongside the system turn gets a window flagged
    ``over_budget``. ``completes`` is true if the window and the earlier windows of its page cover
    the entire conversation.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null id
    form one conversation. Ties on turn number are broken by role and text, and duplicate rows are
    preserved. Empty input returns an empty DataFrame. Other columns are ignored, regardless of name.
    """
    spark = conversations.sparkSession
    configure_session(spark)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    token_counter = spark.sparkContext.broadcast(TokenCounter.of(tokenizer))

    turns = conversations.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("text"),
    ).withColumn("page", coalesce(floor(col("turn") / PAGE_TURNS), lit(LAST_PAGE)))
    is_page_tail = pmod("turn", lit(PAGE_TURNS)) >= PAGE_TURNS - budget.history_turns
    overlap_flags = when(is_page_tail, lit([False, True])).otherwise(lit([False]))
    paged_turns = (
        turns.withColumn("borrowed", explode(overlap_flags))
        .withColumn("page", col("page") + col("borrowed").cast("long"))
        .withColumn("is_notice", lit(False))
        .unionByName(_build_page_headers(turns).withColumn("borrowed", lit(True)))
    )
    sort_keys = [desc("is_notice"), desc("borrowed"), "turn", "role", "text"]
    return (
        paged_turns.repartition(compute_partitions(spark), "conv_id", "page")
        .sortWithinPartitions("conv_id", "page", *sort_keys)
        .mapInArrow(
            partial(_format_pages, token_counter, budget),
            from_arrow_schema(WINDOW_SCHEMA),
        )
    )
