"""Test paired AUROC differences against pairwise counting and a NumPy bootstrap."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pytest import approx

from tests.helpers import pairwise_auroc
from wardcast.operators.paired import auroc_differences
from wardcast.queries.scores import paired_model_differences


def rank_auroc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()[labels == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(labels) - len(ranks))


def test_aurocs_use_latest_scores_for_shared_cases(spark, tiny_data):
    log = pd.read_parquet(f"{tiny_data}/risk_scores.parquet")
    log = log[
        (log.split == "external") & log.label.isin([0, 1]) & log.score.between(0, 1)
    ]
    latest = (
        log.sort_values(["scored_at", "score_id"]).groupby(["model", "case_id"]).tail(1)
    )
    expected = {}
    for (model_a, scores_a), (model_b, scores_b) in combinations(
        latest.groupby("model"), 2
    ):
        paired = scores_a.merge(scores_b, on=["case_id", "label"])
        if paired.label.nunique() == 2:
            aurocs = pairwise_auroc(paired.label, paired.score_x), pairwise_auroc(
                paired.label, paired.score_y
            )
            expected[model_a, model_b] = approx(
                (len(paired), paired.label.sum(), *aurocs, aurocs[0] - aurocs[1])
            )
    actual = paired_model_differences(spark, tiny_data).collect()
    assert {row[:2]: row[2:7] for row in actual} == expected


def test_confidence_intervals_preserve_score_pairing_across_chunks(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=10_000)
    raw_scores = 1 / (1 + np.exp(-labels - rng.normal(size=len(labels))))
    scores = {"a": raw_scores, "b": raw_scores.round(1)}
    cases = pd.DataFrame(
        {"case_id": range(len(labels)), "label": labels, "scored_at": 0}
    )
    log = pd.concat(
        cases.assign(model=name, score=values, score_id=0)
        for name, values in scores.items()
    )
    (row,) = auroc_differences(spark.createDataFrame(log)).collect()

    resamples = (rng.integers(len(labels), size=len(labels)) for _ in range(500))
    aurocs = np.array(
        [
            [rank_auroc(labels[idx], values[idx]) for values in scores.values()]
            for idx in resamples
        ]
    )
    differences = aurocs[:, 0] - aurocs[:, 1]
    expected_ci = np.quantile(differences, [0.025, 0.975])
    assert row.auroc_b == approx(rank_auroc(labels, scores["b"]))
    assert [row.ci_lower, row.ci_upper] == approx(expected_ci, abs=np.std(differences))
