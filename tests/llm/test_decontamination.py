"""Test phrase search, proximity search and decontamination against a brute-force Python scan."""

from __future__ import annotations

import re

import pytest

from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    with_conflicting_columns,
)
from wardcast.llm.decontamination import measure_contamination, drop_contaminated
from wardcast.llm.inverted_index import InvertedIndex
from wardcast.runtime import create_local_dataframe

ITEM = prose(14, 77)
ITEMS = [
    (9, ITEM),
    (10, ITEM),
    (10, ITEM),
    (11, "Short, odd: É!"),
    (12, None),
    (13, "?!"),
]
ITEMS += [
    (None, prose(40, 3)),
    (14, "la " * 12),
    (15, " ".join(prose(250_000, 4).split()[-10:])),
]
ROWS = [
    (1, f"{prose(5, 1)} {ITEM.upper().replace(' ', ',\n')} {ITEM}"),
    (2, " ".join(ITEM.split()[:9])),
    (3, " ".join(ITEM.split()[9:])),
    (4, "a SHORT_odd É, a short odd é"),
    (5, "la " * 25),
    *EDGE_CASE_ROWS,
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def expected_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in ITEMS
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(str(item_id))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {"None"})),
        bool(matched_positions),
    )


def find_sloppy_matches(words: list[str], terms: list[str], slop: int):
    for start in (i for i, word in enumerate(words) if word == terms[0]):
        lookahead = iter(enumerate(words[start : start + len(terms) + slop], start + 1))
        ends = [
            next((end for end, word in lookahead if word == term), None)
            for term in terms
        ]
        if ends[-1]:
            yield start, ends[-1]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_local_dataframe(spark, ITEMS, "item_id long, text string")
    )


def test_contamination_matches_brute_force_across_segments_and_blocks(
    spark, benchmark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("wardcast.llm.inverted_index.SEGMENT_BYTES", 200)
    monkeypatch.setattr("wardcast.llm.inverted_index.BLOCK_PHRASES", 20)
    report = measure_contamination(
        InvertedIndex.build(documents(spark, ROWS)), benchmark
    ).collect()
    assert to_multiset(
        (*row[:3], tuple(row[3]), row[4]) for row in report
    ) == to_multiset(expected_contamination(*row) for row in ROWS)


@pytest.mark.parametrize("slop", [0, 3])
def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path, slop):
    rows = [(i, prose(i % 30, i, vocabulary=4)) for i in range(100)]
    phrases = [(str(i), prose(i % 6, i, vocabulary=5).split()) for i in range(30)]
    InvertedIndex.build(documents(spark, rows), str(tmp_path / "index"))
    queries_df = create_local_dataframe(
        spark, phrases * 2, "query_id string, terms array<string>"
    )
    matches_df = InvertedIndex.load(spark, str(tmp_path / "index")).search(
        queries_df, slop
    )
    assert to_multiset(matches_df.drop("entry")) == to_multiset(
        (doc_id, query_id, *span)
        for doc_id, text in rows
        for query_id, terms in phrases
        for span in (find_sloppy_matches(text.split(), terms, slop) if terms else ())
    )


def test_drops_only_contaminated_documents(spark, benchmark):
    contaminated_ids = {row[0] for row in ROWS if expected_contamination(*row)[-1]}
    expected_df = documents(
        spark, [row for row in ROWS if row[0] not in contaminated_ids]
    )
    assert to_multiset(
        drop_contaminated(documents(spark, ROWS), benchmark)
    ) == to_multiset(expected_df)


def test_empty_corpus_or_benchmark_has_no_contamination(spark, benchmark):
    assert (
        measure_contamination(
            InvertedIndex.build(documents(spark, [])), benchmark
        ).collect()
        == []
    )
    index = InvertedIndex.build(documents(spark, [(1, ITEM), (2, None)]))
    report_df = measure_contamination(index, benchmark.limit(0))
    assert sorted(report_df.collect()) == [(1, 14, 0, [], False), (2, 0, 0, [], False)]
