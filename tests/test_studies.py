"""Test the end-to-end jobs and the CLI."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from wardcast import cli
from wardcast.models.catalog import families
from wardcast.sources.tables import read_table

REPORTS = ["folds", "refits", "important_features", "positive_rates", "curve_summary"]
TABLES = [
    "roc_curve",
    "pr_curve",
    "calibration_curve",
    "mcc_curve",
    "split_train",
    "tuning",
]


def read_report(report_dir) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, report_dir.glob("*.csv")))


def test_cli_runs_builtin_job(spark, tiny_data, tmp_path):
    cli.main(["job", "positive_rate", tiny_data, "--output", str(tmp_path)])
    assert sorted(pd.read_parquet(tmp_path / "result").source) == [0, 1, 2, 3]
