"""Test curves, AUC metrics and bootstrap intervals against hand-computed values and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit
from pytest import approx

from tests.helpers import pairwise_auroc
from wardcast.functions.confusion import matthews_correlation
from wardcast.operators import curves
from wardcast.plans.score_log import evaluate_log
from wardcast.runtime import create_local_dataframe
from wardcast.sources.outputs import Run

SCORED_SCHEMA = "model string, label int, score double, prediction int"
SCORES = [0.9, 0.9, 0.8, 0.6, 0.6, 0.4, 0.3, 0.2, 0.2, 0.1]
LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        ("tied", label, score, int(score > 0.5)) for label, score in zip(LABELS, SCORES)
    ]
    rows += [("tied", 1, score, None) for score in (None, float("nan"), -1.0)]
    rows += [("tied", None, 0.5, 1), ("negative", 0, 0.0, 0), ("negative", 0, -0.0, 0)]
    return create_local_dataframe(
        spark, [*rows, (None, 1, 1.0, 1), (None, 0, 0.0, 0)], SCORED_SCHEMA
    )


@pytest.fixture(scope="module")
def large():
    """Return labels and scores for a multi-chunk group in which a third of the scores are tied."""
    rng = np.random.default_rng(0)
    scores = rng.random(12_000)
    scores[::3] = 0.25
    return (rng.random(len(scores)) < scores).astype(int), scores


@pytest.fixture(scope="module")
def large_rows(spark, large):
    rows = [("m", int(label), score, int(score > 0.5)) for label, score in zip(*large)]
    return create_local_dataframe(spark, rows, SCORED_SCHEMA).checkpoint()


def test_matthews_correlation_does_not_overflow_on_large_counts(spark):
    counts_df = create_local_dataframe(
        spark, [(3 * 10**12, 10**12) * 2], "tp long, fp long, tn long, fn long"
    )
    assert counts_df.select(matthews_correlation()).first()[0] == approx(0.5)


def test_downsampled_curve_is_within_tolerance_of_full_curve(large, large_rows):
    labels, scores = large
    downsampled = curves.downsample_curves(
        curves.threshold_counts(large_rows, []), []
    ).toPandas()

    def compute_rates(thresholds):
        scores_by_class = [np.sort(scores[labels == label]) for label in (1, 0)]
        return np.column_stack(
            [
                1 - values.searchsorted(thresholds) / len(values)
                for values in scores_by_class
            ]
        )

    assert len(downsampled) <= 400 and downsampled.threshold.min() == scores.min()
    np.testing.assert_allclose(
        downsampled[["tpr", "fpr"]], compute_rates(downsampled.threshold), atol=1e-12
    )
    roc_points = np.vstack([[0, 0], downsampled[["tpr", "fpr"]]])
    assert (
        np.abs(compute_rates(np.unique(scores))[:, None] - roc_points)
        .max(2)
        .min(1)
        .max()
        <= 0.005
    )


def test_rerun_overwrites_only_its_own_outputs(spark, worked, tmp_path):
    log_df = worked.where("model = 'tied'").withColumn(
        "split", explode(lit(["external", "a/B"]))
    )
    Run.start(spark, str(tmp_path), "earlier").table("mcc_curve", spark.range(3))
    writer = Run.start(spark, str(tmp_path), "stopped")
    writer.table("mcc_curve", spark.range(100))
    report = evaluate_log(log_df, writer).collect()
    expected_auroc = approx(pairwise_auroc(LABELS, SCORES))
    assert {row.split: row.auroc for row in report} == {
        "external": expected_auroc,
        "a/B": expected_auroc,
    }
    assert spark.read.parquet(f"{writer.folder}/mcc_curve").count() == 14
    assert spark.read.parquet(f"{tmp_path}/earlier/mcc_curve").count() == 3
    assert (
        spark.read.csv(f"{writer.folder}/unusable_entries", header=True)
        .first()
        .n_unusable
        == "4"
    )
