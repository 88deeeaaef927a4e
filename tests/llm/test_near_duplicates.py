"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, compress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.helpers import EDGE_CASE_ROWS, to_multiset, documents, prose
from wardcast.llm import near_duplicates
from wardcast.llm.components import connected_components
from wardcast.llm.near_duplicates import (
    MAX_HASHES,
    SimilarityConfig,
    drop_near_copies,
    cluster_near_duplicates,
)
from wardcast.llm.queries import near_duplicate_classes
from wardcast.runtime import create_local_dataframe


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{seed}"
    return " ".join(words)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    ngrams = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    degrees, labels = [0] * len(rows), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(ngrams[a] & ngrams[b]) >= 4 * (len(ngrams[a]) + len(ngrams[b])):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(members, reverse=True))
    return [
        (row[0], min_ids.get(label), degree)
        for row, label, degree in zip(rows, labels, degrees)
    ]


# A large group near the threshold, a transitive chain, pairs at and just below the threshold, short texts.
ROWS = [(i, apply_random_edits(prose(120, 50), i % 4, i)) for i in range(90)]
ROWS += [(100 + i, " ".join(prose(300, 51).split()[8 * i :][:100])) for i in range(5)]
ROWS += [
    (200, prose(24, 52)),
    (201, prose(20, 52)),
    (202, prose(24, 53)),
    (203, prose(19, 53)),
]
ROWS += [
    (300, "Two words"),
    (301, "two\n WORDS"),
    (302, "two words more"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall_at_threshold(threshold):
    bands, rows_per_band = SimilarityConfig(threshold=threshold, recall=0.999).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** bands >= 0.999
        and bands * rows_per_band <= MAX_HASHES
    )


def test_links_and_clusters_match_brute_force_when_groups_are_tiled(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("wardcast.llm.near_duplicates.CHUNK_GRAMS", 15_000)
    assert to_multiset(cluster_near_duplicates(documents(spark, ROWS))) == to_multiset(
        brute_force_clusters(ROWS)
    )


def test_measured_recall_at_threshold_matches_theoretical_recall(spark):
    rows = [
        (2 * i + truncated, prose(54 - 10 * truncated, i))
        for i in range(1500)
        for truncated in (0, 1)
    ]
    config = SimilarityConfig(recall=0.9)
    bands, rows_per_band = config.banding()
    n_matched = (
        cluster_near_duplicates(documents(spark, rows), config)
        .filter("n_links = 1")
        .count()
    )
    assert n_matched / len(rows) == pytest.approx(
        1 - (1 - 0.8**rows_per_band) ** bands, abs=0.025
    )


def test_keeps_smallest_id_per_cluster(spark):
    rows = ROWS[95:]
    cluster_ids = {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)}
    expected_df = documents(spark, [row for row in rows if row[0] in cluster_ids])
    assert to_multiset(drop_near_copies(documents(spark, rows))) == to_multiset(
        expected_df
    )


@pytest.fixture
def tiled_rows(monkeypatch):
    """Reduce the chunk size and record how many rows each join sends to tiled comparison."""
    row_counts = []
    original_tile_links = near_duplicates._tile_links

    def spy_tile_links(tiles_df, config):
        row_counts.append(tiles_df.count())
        return original_tile_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "CHUNK_GRAMS", 15_000)
    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    return row_counts


def test_counts_clique_links_without_pairwise_comparison(spark, tiled_rows):
    rows = [(i, apply_random_edits(prose(400, 60), 1, i % 150)) for i in range(200)]
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_clusters(rows)
    )
    assert tiled_rows == [0]


def test_deduplicates_loose_cluster_without_pairwise_comparison(spark, tiled_rows):
    rows = [(i, apply_random_edits(prose(100, 61), 1, i)) for i in range(200)]
    assert [
        row.doc_id for row in drop_near_copies(documents(spark, rows)).collect()
    ] == [0]
    assert tiled_rows == [0]


def test_clusters_variants_of_missing_original_without_pairwise_comparison(
    spark, tiled_rows
):
    words = prose(400, 63).split()
    rows = [
        (
            i,
            " ".join(
                f"e{i}" if position % 100 == i else word
                for position, word in enumerate(words)
            ),
        )
        for i in range(0, 100, 5)
    ]
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        brute_force_clusters(rows)
    )
    assert tiled_rows == [0]


@pytest.mark.parametrize("panel", [1, 2, 3, 7])
def test_consensus_matches_form_clique_and_sample_matches_share_cluster(panel):
    texts = [apply_random_edits(prose(200, 64), i % 6, i) for i in range(60)]
    column = pa.chunked_array([texts])
    rows = list(enumerate(texts))
    clique = list(
        compress(
            rows, near_duplicates._is_near_consensus(SimilarityConfig(), column, panel)
        )
    )
    assert len(clique) > 10 and {
        degree for *_, degree in brute_force_clusters(clique)
    } == {len(clique) - 1}
    is_linked = near_duplicates._is_linked_to_sample(SimilarityConfig(), column, panel)
    assert {
        cluster_id
        for _, cluster_id, _ in compress(brute_force_clusters(rows), is_linked)
    } == {0}


def test_sample_checks_are_robust_to_an_outlier():
    texts = [apply_random_edits(prose(200, 65), 1 if i else 30, i) for i in range(40)]
    for predicate in (
        near_duplicates._is_near_consensus,
        near_duplicates._is_linked_to_sample,
    ):
        assert (
            predicate(SimilarityConfig(), pa.chunked_array([texts]), 5).tolist()
            == [False] + [True] * 39
        )


def test_dense_cluster_with_outliers_matches_brute_force(spark, tiled_rows):
    edit_counts = [1] * 100 + list(range(2, 22)) * 2
    rows = [
        (i, apply_random_edits(prose(400, 62), n_edits, i))
        for i, n_edits in enumerate(edit_counts)
    ]
    rows += [(500 + doc_id, text) for doc_id, text in rows[::9]]
    expected = brute_force_clusters(rows)
    assert to_multiset(cluster_near_duplicates(documents(spark, rows))) == to_multiset(
        expected
    )
    deduplicated_df = drop_near_copies(documents(spark, rows)).select("doc_id")
    assert to_multiset(deduplicated_df) == to_multiset(
        {(cluster_id,) for _, cluster_id, _ in expected}
    )
    assert all(tiled_rows)


def test_shuffled_path_graph_is_one_connected_component(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node long, parent long")
    )
    assert to_multiset(components_df) == to_multiset(
        [*((node, 0) for node in range(1, 40)), (51, 50)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_corpus(spark, tiny_data):
    corpus = pq.read_table(f"{tiny_data}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(corpus["doc_id"], corpus["text"])))
    assert to_multiset(near_duplicate_classes(spark, tiny_data)) == to_multiset(
        expected
    )
