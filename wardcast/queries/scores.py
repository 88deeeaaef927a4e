"""Evaluate the models in a prediction log, skipping entries without a valid label or score."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardcast.operators import bootstrap, curves, metrics, paired
from wardcast.operators.splitting import EXTERNAL, INTERNAL, filter_split
from wardcast.plans.score_log import KEYS, evaluate_log
from wardcast.runtime import SEED
from wardcast.sources.outputs import Run
from wardcast.sources.tables import read_table


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")


def _load_threshold_counts(
    spark: SparkSession, data_dir: str, look_ahead: bool = False
) -> DataFrame:
    return curves.threshold_counts(
        _read_score_log(spark, data_dir), KEYS, look_ahead=look_ahead
    )


def _load_score_summary(
    spark: SparkSession, data_dir: str, *metric_cols: str
) -> DataFrame:
    return curves.score_summary(_read_score_log(spark, data_dir), KEYS).select(
        *KEYS, *metric_cols
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity, precision and F1 of hard labels."""
    return metrics.binary_metrics(_read_score_log(spark, data_dir), KEYS)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 over both classes."""
    return metrics.weighted_metrics(_read_score_log(spark, data_dir), KEYS)


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and Brier score, which reward sharp, well-calibrated probabilities."""
    return metrics.probability_losses(_read_score_log(spark, data_dir), KEYS)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed risk in five equal-width score bins."""
    return metrics.calibration_curve(_read_score_log(spark, data_dir), KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for each model and split, dropping redundant points."""
    return curves.roc_curve(
        _load_threshold_counts(spark, data_dir, look_ahead=True), KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each model and split."""
    return curves.pr_curve(_load_threshold_counts(spark, data_dir), KEYS)


def mcc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Matthews correlation (MCC) at every threshold for each model and split."""
    return curves.mcc_curve(_load_threshold_counts(spark, data_dir), KEYS)


def compact_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC, PR and MCC curves to at most 400 exact points for plotting."""
    return curves.downsample_curves(_load_threshold_counts(spark, data_dir), KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest F1, and its precision, for each model and split."""
    return curves.best_f1(_load_threshold_counts(spark, data_dir), KEYS)


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each ROC curve, or null if either class is absent."""
    return _load_score_summary(spark, data_dir, "n_positive", "n_negative", "auroc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trapezoidal area under each precision-recall curve (not average precision)."""
    return _load_score_summary(spark, data_dir, "n_rows", "n_positive", "pr_auc")


def max_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum MCC across thresholds for each model and split."""
    return _load_score_summary(spark, data_dir, "n_thresholds", "max_mcc")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by external AUROC and report their overfitting and transfer gaps."""
    return metrics.leaderboard(_read_score_log(spark, data_dir))


def paired_model_differences(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap the AUROC difference for each model pair on the external cases scored by both."""
    return paired.auroc_differences(
        filter_split(_read_score_log(spark, data_dir), EXTERNAL), resamples, seed
    )


def ward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out discrimination and calibration per ward to find where a model underperforms."""
    held_out_filter = col("split").isin(INTERNAL, EXTERNAL) & col("ward_id").isNotNull()
    keys = ["model", "ward_id"]
    metric_cols = [
        "n_rows",
        "n_positive",
        "auroc",
        "mean_score",
        "observed_rate",
        "brier",
    ]
    return curves.score_summary(
        _read_score_log(spark, data_dir).filter(held_out_filter), keys
    ).select(*keys, *metric_cols)


def threshold_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at the external sites using the threshold tuned on the internal split."""
    return metrics.threshold_transfer(_read_score_log(spark, data_dir)).drop("accuracy")


def bootstrap_metrics(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap means and 95% confidence intervals for AUROC, PR AUC and five hard-label metrics."""
    intervals_df = bootstrap.bootstrap_metrics(
        _read_score_log(spark, data_dir), KEYS, resamples, seed
    )
    return intervals_df.drop("n_positive")


def bootstrap_custom_metric(
    spark: SparkSession,
    data_dir: str,
    custom_metrics: (
        Mapping[str, bootstrap.MeanMetric | bootstrap.TableMetric] | None
    ) = None,
    resamples: int = bootstrap.CUSTOM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for custom metrics (Brier score and MCC by default)."""
    custom_metrics = custom_metrics or {
        "brier": bootstrap.brier_metric(),
        "mcc": bootstrap.matthews_metric(),
    }
    return bootstrap.metric_intervals(
        _read_score_log(spark, data_dir), KEYS, custom_metrics, resamples, seed
    )


def evaluate_score_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the reports and curves for every logged model under a single run id."""
    writer = Run.start(spark, output, run_id)
    report_df = evaluate_log(_read_score_log(spark, data_dir), writer).withColumn(
        "run_id", lit(writer.run_id)
    )
    metric_cols = ["n_rows", "n_positive", "n_thresholds", "auroc", "brier", "max_mcc"]
    return report_df.select(*KEYS, "run_id", *metric_cols)
