"""Test substring deduplication against a reference that indexes every sliding window."""

from __future__ import annotations

import math

import pytest

from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents, prose
from wardcast.llm.repeated_passages import RepeatedPassages

PASSAGE = prose(60, 60)
ROWS = [(i, f"{prose(i % 23, i)} {PASSAGE}\n{prose(i % 7, -i)}") for i in range(5, 60)]
ROWS += [(i, prose(200, i, vocabulary=2)) for i in range(100, 130)]
ROWS += [
    (200, "la " * 70),
    (201, "a b c " * 8),
    (202, prose(19, 60)),
    (203, prose(20, 60)),
]
ROWS += [
    (204, PASSAGE.upper()),
    (205, "ü\u00a0é 漢 " * 30),
    (206, f"{prose(21, 7)} " * 2),
]


def reference_remove_passages(rows: list[tuple], width: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    doc_windows = [
        [
            (
                b" ".join(words[i : i + width]),
                (math.inf if doc_id is None else doc_id, i),
            )
            for i in range(len(words) - width + 1)
        ]
        for doc_id, words in tokenized_docs
    ]
    first_seen = dict(
        sorted((entry for windows in doc_windows for entry in windows), reverse=True)
    )
    results = []
    for (doc_id, words), windows in zip(tokenized_docs, doc_windows):
        duplicate_starts = [
            position[1] for window, position in windows if first_seen[window] < position
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), deduplicated_text))
    return results


def run_passage_removal(spark, rows: list[tuple], width: int) -> list[tuple]:
    result = (
        RepeatedPassages.find(documents(spark, rows), width).remove_repeats().collect()
    )
    return [(*row[:3], b" ".join(row.text.encode().split())) for row in result]


@pytest.mark.parametrize(
    ("rows", "width"), [(ROWS + EDGE_CASE_ROWS, 20), (ROWS, 7), (ROWS, 1), ([], 20)]
)
def test_passage_removal_matches_reference(spark, rows, width):
    assert to_multiset(run_passage_removal(spark, rows, width)) == to_multiset(
        reference_remove_passages(rows, width)
    )


def test_skewed_anchors_and_salted_shards_match_reference(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("wardcast.llm.repeated_passages.CROWDED_ANCHOR", 9)
    monkeypatch.setattr("wardcast.llm.repeated_passages.KINDS", 4)
    monkeypatch.setattr("wardcast.llm.repeated_passages.SHARD_STRETCHES", 25)
    assert to_multiset(run_passage_removal(spark, ROWS, 20)) == to_multiset(
        reference_remove_passages(ROWS, 20)
    )


def test_finds_duplicate_passages_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "  x\ty\n\na  b\nc d z\n"), (3, "b c"), (4, "q b c d")]
    duplicates = RepeatedPassages.find(documents(spark, rows), width=3)
    passages_df = duplicates.passages.select(
        "passage", "occurrences", "first_rank", "first_start"
    )
    assert sorted(passages_df.collect()) == [("a b c", 2, 1, 0), ("b c d", 3, 1, 1)]
    positions_df = duplicates.occurrences().select("rank", "start")
    assert sorted(positions_df.collect()) == [(1, 0), (1, 1), (2, 2), (2, 3), (4, 1)]
    texts = [row.text for row in sorted(duplicates.remove_repeats().collect())]
    assert texts == ["a b c d", "  x\ty\n\nz\n", "b c", "q "]


def test_occurrences_use_single_shuffle_for_unskewed_shards(spark, capsys):
    RepeatedPassages.find(documents(spark, ROWS)).occurrences().explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "CoGroups" not in plan


def test_heavily_duplicated_text_is_processed_in_single_pass(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr("wardcast.llm.repeated_passages.SHARD_STRETCHES", 25)
    rows = [(i, PASSAGE) for i in range(300)]
    occurrences_df = RepeatedPassages.find(documents(spark, rows)).occurrences()
    occurrences_df.explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("InArrow") == 1
    counts = dict(occurrences_df.groupBy("is_first").count().collect())
    assert counts[False] == 299 * counts[True]
