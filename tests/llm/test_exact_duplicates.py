"""Test quotient filters against ``Counter`` and exact deduplication against a Python group-by."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents, prose
from wardcast.llm.exact_duplicates import drop_copies, mark_copies
from wardcast.llm.quotient_filter import QuotientFilter

ROWS = [(i, "hot" if i % 3 == 0 else prose(3, i % 400)) for i in range(1000, 1900)]
ROWS += [(500, "Hot"), (501, "hot "), (502, "twice"), (502, "twice"), *EDGE_CASE_ROWS]
COUNTS = st.dictionaries(
    st.integers(0, 255), st.sampled_from([1, 1, 2, 4, 5, 17, 10**12])
)


def build_filter(counts: dict[int, int]) -> QuotientFilter:
    fingerprints, frequencies = (
        np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
    )
    return QuotientFilter.build(fingerprints, frequencies, 8)


def expected_duplicate_groups() -> Counter:
    rows_by_text, expected = defaultdict(list), []
    for doc_id, text in ROWS:
        rows_by_text[text or ""].append((doc_id, text))
    for rows in rows_by_text.values():
        rows.sort(key=lambda row: (row[0] is not None, row[0]), reverse=True)
        expected += [
            (*row, rows[0][0], len(rows), rank == 0) for rank, row in enumerate(rows)
        ]
    return to_multiset(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(COUNTS, min_size=1, max_size=12))
def test_filters_of_any_size_merge_without_loss(partial_counts):
    fingerprints, counts = QuotientFilter.merge(
        [build_filter(part) for part in partial_counts]
    ).items()
    assert list(zip(fingerprints, counts)) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.unique(np.random.default_rng(0).integers(1 << 28, size=60_000))
    quotient_filter = QuotientFilter.build(fingerprints, np.ones_like(fingerprints), 28)
    assert 8 * sum(map(len, quotient_filter[2:])) < 22 * len(fingerprints)


def test_keeps_largest_id_per_duplicate_group(spark):
    assert (
        to_multiset(mark_copies(documents(spark, ROWS))) == expected_duplicate_groups()
    )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark, no_broadcasts):
    assert (
        to_multiset(mark_copies(documents(spark, ROWS), spare_bits=-3))
        == expected_duplicate_groups()
    )


def test_deduplication_preserves_all_columns(spark):
    docs_df = documents(spark, ROWS)
    expected = [row[:2] for row in expected_duplicate_groups() if row[-1]]
    assert drop_copies(docs_df).columns == docs_df.columns
    assert to_multiset(drop_copies(docs_df)) == to_multiset(documents(spark, expected))


def test_empty_input_returns_no_duplicates(spark):
    assert mark_copies(documents(spark, [])).collect() == []
