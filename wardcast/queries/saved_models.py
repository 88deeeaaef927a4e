"""Apply saved models from an earlier study to new panels without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.explain import importance
from wardcast.models.base import score_all
from wardcast.operators.metrics import score_and_label_summary
from wardcast.runtime import checkpoint, output_folder
from wardcast.sources.outputs import write_summary_csv, write_table
from wardcast.sources.saved_models import map_model_batches, read_models
from wardcast.sources.tables import PANEL_FEATURES, read_panel_features, read_table


def _score_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    models_df = read_table(spark, data_dir, "saved_models")
    panels_df = read_panel_features(spark, data_dir)
    scores_df = map_model_batches(
        models_df, lambda model_batch: score_all(read_models(model_batch), panels_df)
    )
    return scores_df.withColumnRenamed("row_id", "panel_id")


def batch_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every panel with every saved model in one scan and write the scores."""
    output_cols = ["model", "panel_id", "split", "label", "score", "prediction"]
    scores_df = _score_panels(spark, data_dir).select(*output_cols)
    return write_table(scores_df, output_folder(spark, output), "scores")


def revalidate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discrimination and calibration metrics for each saved model and site."""
    keys = ["model", "source"]
    scores_df = checkpoint(
        _score_panels(spark, data_dir).select(*keys, "label", "score", "prediction")
    )
    metric_cols = ["auroc", "brier", "mean_score", "sensitivity", "specificity"]
    return score_and_label_summary(scores_df, keys).select(
        *keys, "n_rows", "n_positive", *metric_cols
    )


def important_features(
    spark: SparkSession, data_dir: str, output: str | None = None, signed: bool = True
) -> DataFrame:
    """Return each saved model's important features and write a CSV comparing them across models."""
    models_df = read_table(spark, data_dir, "saved_models")
    is_important = importance.is_important(signed)
    important_df = checkpoint(
        importance.saved_importances(models_df, PANEL_FEATURES).filter(is_important)
    )
    report_df = importance.importance_report(important_df, is_important)
    write_summary_csv(report_df, output_folder(spark, output), "important_features")
    return important_df
