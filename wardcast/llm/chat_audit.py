"""Audit formatted windows to verify that each turn and training target appears exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.llm.chat import (
    WINDOW_SCHEMA,
    WINDOWS_PER_BATCH,
    to_record_batches,
    parse_turns,
    unescape_text,
)

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_PARTIAL_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "summary": pa.struct(_SUMMARY_SCHEMA),
        "pending": pa.struct(WINDOW_SCHEMA),
    }
)


def _summarise_conversation(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens"], 0
    )
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape_text(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(window["text"])
        totals["n_tokens"] += window["n_tokens"]
        totals["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests


def _group_by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _summarise_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Summarise a partition's complete, ordered conversations; emit other windows as pending."""
    for conv_id, windows in _group_by_conversation(batches):
        buffered = list(islice(windows, WINDOWS_PER_BATCH))
        if buffered[-1]["completes"] and all(
            i == window["window"] for i, window in enumerate(buffered)
        ):
            yield {
                "conv_id": conv_id,
                "summary": _summarise_conversation(conv_id, chain(buffered, windows)),
            }
        else:
            yield from (
                {"conv_id": conv_id, "pending": window}
                for window in chain(buffered, windows)
            )


def _summarise_pending(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, rows in _group_by_conversation(batches):
        for summary, group in groupby(rows, itemgetter("summary")):
            if summary:
                yield from map(itemgetter("summary"), group)
            else:
                yield _summarise_conversation(
                    conv_id, map(itemgetter("pending"), group)
                )


def _map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: to_record_batches(func(batches), schema),
        from_arrow_schema(schema),
    )


def summarise_windows(windows: DataFrame) -> DataFrame:
    """Summarise ``format_windows`` output per conversation, using only its texts and loss masks.

    ``turns_sha256`` hashes the newline-terminated role and text of each non-context turn.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask.

    Windows may arrive in any order. Conversations that are still contiguous within a partition are
    aggregated map-side. Only the remaining windows are shuffled, and because hashing is sequential,
    each of those conversations streams through a single task, one window at a time.
    """
    partial_summaries = _map_rows(
        windows.select(WINDOW_SCHEMA.names),
        _summarise_map_side,
        _PARTIAL_SUMMARY_SCHEMA,
    )
    ordered = partial_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "pending.page", "pending.window"
    )
    return _map_rows(ordered, _summarise_pending, _SUMMARY_SCHEMA)
