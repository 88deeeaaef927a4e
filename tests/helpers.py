"""Shared test data builders and assertion helpers."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.arrays import to_ragged_list_array

TABLES = ("admissions", "export_lines", "lab_panels", "risk_scores", "saved_models")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each study table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        if Path(path := f"{data_dir}/{name}.parquet").exists():
            connection.read_parquet(path).create_view(name)
    return connection


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    ]
    sort_keys += [
        (field.name, "ascending")
        for field in scalar_fields
        if pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def make_feature_df(spark: SparkSession, x: np.ndarray, **columns) -> DataFrame:
    """Build a DataFrame with a zero-based ``row_id``, ``features`` (NaN as null) and extra columns."""
    values = pa.array(np.asarray(x, float).ravel(), from_pandas=True)
    base_columns = {
        "row_id": np.arange(len(x)),
        "features": to_ragged_list_array(values, [len(x[0])] * len(x)),
    }
    if "label" in columns:
        columns["label"] = np.asarray(columns["label"], np.int32)
    return spark.createDataFrame(pa.table(base_columns | columns))


def collect_column_by_id(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column's values in ``row_id`` order."""
    return np.array(
        df.select("row_id", column).toArrow().sort_by("row_id")[column].to_pylist()
    )


def pairwise_auroc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def make_ring_data(n_samples: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate a noisy, linearly inseparable ring with binary and constant features and duplicates."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=(n_samples, 3)), rng.integers(2, size=n_samples)]
    )
    x = np.column_stack([np.round(x * 64) / 64, np.full(n_samples, 7.0)])
    x[-n_samples // 20 :] = x[0]
    labels = (
        x[:, 0] ** 2 + x[:, 1] ** 2 + 0.5 * x[:, 2] + rng.normal(0, 0.3, n_samples)
        > 1.8
    )
    return x, labels.astype(np.int32)
