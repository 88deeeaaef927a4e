"""Publish evaluation reports and curves for a table of scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from wardcast.functions.confusion import has_score
from wardcast.operators import curves
from wardcast.operators.metrics import calibration_curve
from wardcast.operators.splitting import EXTERNAL, filter_split
from wardcast.runtime import checkpoint, map_concurrently
from wardcast.sources.outputs import Run

KEYS = ["model", "split"]


def publish_curves(scored_df: DataFrame, writer: Run) -> DataFrame:
    """Write external ROC, precision-recall and calibration curves, and MCC curves for all splits.

    The threshold-based curves share one table of threshold counts. Returns summary metrics per
    model and split: areas under the curves, peak MCC, Brier score and precision at the best F1.
    """
    counts_df = checkpoint(curves.threshold_counts(scored_df, KEYS, look_ahead=True))
    external_df = filter_split(counts_df, EXTERNAL)
    tables = {
        "roc_curve": curves.roc_curve(external_df, KEYS),
        "pr_curve": curves.pr_curve(external_df, KEYS),
        "calibration_curve": calibration_curve(filter_split(scored_df, EXTERNAL), KEYS),
        "mcc_curve": curves.mcc_curve(counts_df, KEYS),
    }
    map_concurrently(
        writer.spark, lambda name: writer.table(name, tables[name]), tables
    )
    best_point = curves.best_f1_point()
    best_f1_metrics = [
        best_point["threshold"].alias("best_f1_threshold"),
        best_point["precision"].alias("precision_at_best_f1"),
    ]
    return curves.summarize(counts_df, KEYS, best_f1_metrics)


def evaluate_log(log_df: DataFrame, writer: Run) -> DataFrame:
    """Publish a prediction log's curves, invalid entry counts and one CSV report per split."""
    n_invalid = count("*") - count_if(has_score())
    counts_df = log_df.groupBy(*KEYS).agg(
        count("*").alias("n_entries"), n_invalid.alias("n_unusable")
    )
    writer.report("unusable_entries", counts_df)
    return writer.report_per_split("evaluation", publish_curves(log_df, writer))
