"""Streaming jobs that process all available data in a table and return the stored result.

Rerunning a job with the same ``output`` processes only the files added since the last run.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.columns import pack_numeric_features
from wardcast.runtime import output_folder
from wardcast.sources.saved_models import MAX_PARAMETERS, map_model_batches, read_models
from wardcast.sources.tables import (
    ADMISSIONS_SCHEMA,
    to_model_input,
    read_table,
    stream_table,
)
from wardcast.streaming import jobs


def stream_positive_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update monthly positive rates per study site as admissions arrive."""
    admissions_stream = stream_table(spark, data_dir, "admissions")
    return jobs.monthly_rates(
        admissions_stream, output_folder(spark, output)
    ).catch_up()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily metrics per model from a prediction log with late and duplicate entries."""
    scores_stream = stream_table(spark, data_dir, "risk_scores")
    return jobs.daily_metrics(scores_stream, output_folder(spark, output)).catch_up()


def stream_csv_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming CSV lines into a table that holds the latest version of each record."""
    lines_stream = stream_table(spark, data_dir, "export_lines")
    records_df = jobs.upsert_records(
        lines_stream, output_folder(spark, output)
    ).catch_up()
    return pack_numeric_features(
        records_df.select(*ADMISSIONS_SCHEMA.names, "line_id", "n_versions")
    )


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = MAX_PARAMETERS,
) -> DataFrame:
    """Score incoming lab panels with the saved models.

    Models run in batches of up to ``limit`` parameters, each with its own stream and output table.
    """
    panels_stream = to_model_input(stream_table(spark, data_dir, "lab_panels")).drop(
        "split", "label"
    )
    output_dir = output_folder(spark, output)
    batch_dirs = chain(
        [output_dir], (f"{output_dir}/group-{batch_no}" for batch_no in count(2))
    )

    def score_model_batch(model_batch: DataFrame) -> DataFrame:
        return jobs.append_scores(
            panels_stream, read_models(model_batch), next(batch_dirs)
        ).catch_up()

    scores_df = map_model_batches(
        read_table(spark, data_dir, "saved_models"), score_model_batch, limit
    )
    return scores_df.selectExpr(
        "model", "row_id AS panel_id", "source", "score", "prediction"
    )
