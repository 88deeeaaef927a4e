"""Select and scale features, fitting on training data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardcast.functions.columns import (
    numeric_features,
    outcome,
    unpack_features,
    assemble_vector,
)
from wardcast.operators import features
from wardcast.operators.features import TOP_FEATURES, Scaler
from wardcast.operators.splitting import INTERNAL, TRAIN, filter_split, split_by_site
from wardcast.runtime import output_folder, create_local_dataframe
from wardcast.sources.outputs import write_summary_csv, write_table
from wardcast.sources.tables import PANEL_FEATURES, read_panel_features, read_table


def _load_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both cohorts with numeric feature arrays, the internal cohort and feature names."""
    admissions_df = read_table(spark, data_dir, "admissions")
    feature_names = numeric_features(admissions_df)
    cohorts_df = split_by_site(admissions_df).select(
        "row_id",
        "cohort",
        outcome().alias("label"),
        assemble_vector(feature_names).alias("features"),
    )
    return cohorts_df, cohorts_df.filter(col("cohort") == INTERNAL), feature_names


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric feature with the outcome at the internal site."""
    _, internal_df, feature_names = _load_cohorts(spark, data_dir)
    return features.label_correlations(internal_df, feature_names).select(
        "feature", "n_rows", "r"
    )


def top_features(
    spark: SparkSession, data_dir: str, count: int = TOP_FEATURES
) -> DataFrame:
    """Return the top non-sparse features, ranked by absolute correlation with the outcome."""
    _, internal_df, feature_names = _load_cohorts(spark, data_dir)
    return features.top_features(internal_df, feature_names, count).select(
        "feature", "feature_rank", "r"
    )


def feature_projection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project both cohorts onto features selected at the internal site and write their ranking."""
    cohorts_df, internal_df, feature_names = _load_cohorts(spark, data_dir)
    selected = features.select_features(internal_df, feature_names)
    ranking_df = create_local_dataframe(
        spark, enumerate(selected, 1), "feature_rank int, feature string"
    )
    write_summary_csv(ranking_df, output_folder(spark, output), "selected_features")
    return features.project(cohorts_df, feature_names, selected)


def _scale_panels(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    panels_df = read_panel_features(spark, data_dir)
    scaler = Scaler.fit(filter_split(panels_df, TRAIN))
    write_summary_csv(scaler.report(spark, PANEL_FEATURES), output_dir, "scaling")
    return scaler.transform(panels_df)


def standardize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize all splits with the training means and standard deviations, saved for reuse."""
    scaled_df = _scale_panels(spark, data_dir, output_folder(spark, output))
    panel_id = col("row_id").alias("panel_id")
    return scaled_df.select(
        panel_id, "split", "label", *unpack_features(PANEL_FEATURES)
    )


def clip_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_sign: bool = False,
) -> DataFrame:
    """Write the scaled splits with training outliers replaced, and return the replaced cells."""
    output_dir = output_folder(spark, output)
    scaled_df = _scale_panels(spark, data_dir, output_dir)
    clipped_df = features.replace_outliers(scaled_df, col("split") == TRAIN, keep_sign)
    write_table(clipped_df, output_dir, "scaled_splits")
    outliers_df = features.outlier_cells(filter_split(scaled_df, TRAIN), PANEL_FEATURES)
    return outliers_df.withColumnRenamed("row_id", "panel_id")
