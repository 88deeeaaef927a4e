"""Test column roles, imputation, feature selection and scaling against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_column_by_id, make_feature_df
from wardcast.operators import features, profiling

NAN, INF = float("nan"), float("inf")


def test_approx_distinct_counts_are_exact_near_role_thresholds(spark):
    cardinalities = [1, 3, 4, 9, 10, 50_000]
    df = spark.range(100_000).selectExpr(
        *(f"id % {n} AS of_{n}" for n in cardinalities)
    )
    profiles = profiling.sketch_roles(df, df.columns).orderBy("position").collect()
    assert [row.n_distinct for row in profiles] == [
        *cardinalities[:-1],
        pytest.approx(50_000, rel=0.1),
    ]
    assert [row.role[:3] for row in profiles] == [
        "bin",
        "bin",
        "cat",
        "cat",
        "con",
        "con",
    ]


def test_feature_selection_breaks_ties_by_column_order_and_ranks_constants_last(spark):
    x = np.array(
        [[1, 2, 3, 4], [4, 3, 2, 1], [0.7] * 4, [1, 0, 0, 1], [NAN, 0, NAN, 1]]
    ).T
    df = make_feature_df(spark, x, label=[0, 0, 1, 1])
    assert features.select_features(df, list("abcde")) == ["a", "b", "d", "c"]


@pytest.mark.parametrize(("keep_sign", "replacement"), [(False, 3), (True, -3)])
def test_only_training_outliers_are_replaced(spark, keep_sign, replacement):
    x = [[0, 0.1]] * 16 + [[-17, 0.1], [-17, 2.1]]
    df = make_feature_df(spark, x)
    is_train = col("row_id") < 17
    scaled_df = features.Scaler.fit(df.filter(is_train)).transform(df)
    actual = collect_column_by_id(
        features.replace_outliers(scaled_df, is_train, keep_sign), "features"
    )
    np.testing.assert_allclose(actual[15:], [[0.25, 0], [replacement, 0], [-4, 2]])
