"""Test the invariants of built-in jobs whose results cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from wardcast.queries import (
    profiles,
    scores,
)
from wardcast.sources.saved_models import map_model_batches
from wardcast.sources.tables import read_table

KEYS = ["model", "split"]


def test_saved_models_are_processed_in_bounded_batches(spark, tiny_data):
    models_df = read_table(spark, tiny_data, "saved_models")
    batches_df = map_model_batches(
        models_df, lambda df: df.selectExpr("collect_list(model) AS names"), 400
    )
    names = [row.names for row in batches_df.collect()]
    assert len(names) > 1 and sorted(sum(names, [])) == sorted(
        row.model for row in models_df.collect()
    )


def test_score_log_report_matches_exact_auroc(spark, tiny_data):
    reported_auroc, exact_auroc = (
        job(spark, tiny_data).toPandas().set_index(KEYS).sort_index().auroc
        for job in (scores.evaluate_score_log, scores.auroc)
    )
    pd.testing.assert_series_equal(reported_auroc, exact_auroc)


def test_custom_metric_intervals_contain_observed_brier_score(spark, tiny_data):
    intervals_df = scores.bootstrap_custom_metric(spark, tiny_data).where(
        "metric = 'brier'"
    )
    joined = intervals_df.join(
        scores.probability_losses(spark, tiny_data), KEYS
    ).toPandas()
    assert (
        joined.brier.between(joined.ci_lower - 1e-9, joined.ci_upper + 1e-9).mean()
        > 0.95
    )


def test_downsampled_curves_are_bounded_subset_of_full_curves(spark, small_data):
    downsampled = scores.compact_curves(spark, small_data).toPandas()
    full_curves = scores.mcc_curve(spark, small_data).toPandas()
    joined = downsampled.merge(full_curves, on=[*KEYS, "threshold"])
    assert (
        len(joined) == len(downsampled) < len(full_curves)
        and downsampled.groupby(KEYS).size().max() <= 400
    )
    assert joined.mcc_x.to_list() == approx(joined.mcc_y.to_list())


def test_approx_profile_is_exact_for_low_cardinality_columns(spark, small_data):
    admissions = pd.read_parquet(f"{small_data}/admissions.parquet")
    exact_counts = admissions.groupby("source").nunique().stack()
    for row in profiles.column_profile_approx(spark, small_data).collect():
        expected = exact_counts[row.source, row.column_name]
        assert row.n_distinct == approx(expected, rel=0.1 if expected >= 10 else 0)
