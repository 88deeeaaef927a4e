"""Profile the raw cohort before any transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.columns import get_feature_columns, numeric_features
from wardcast.operators import profiling
from wardcast.operators.splitting import Sites
from wardcast.sources.tables import STUDY_COLUMNS, read_table, read_study_admissions


def positive_rate(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Compute the positive count and rate for each study site."""
    return profiling.positive_rates(read_table(spark, data_dir, "admissions"), sites)


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study column's missing ratio and whether cleaning would drop it."""
    ratios_df = profiling.missing_ratios(
        read_study_admissions(spark, data_dir), STUDY_COLUMNS
    )
    return ratios_df.select(
        "column_name", "n_rows", "n_missing", "missing_ratio", "too_sparse"
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify study columns as binary, categorical or continuous, which determines imputation."""
    return profiling.column_roles(read_study_admissions(spark, data_dir), STUDY_COLUMNS)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per feature and site in one scan; the inferred roles are exact."""
    df = read_study_admissions(spark, data_dir)
    profile_df = profiling.sketch_roles(df, get_feature_columns(df), ["source"])
    return profile_df.select("source", "column_name", "n_present", "n_distinct", "role")


def site_profile(
    spark: SparkSession, data_dir: str, sites: Sites = Sites()
) -> DataFrame:
    """Compute per-site missing ratios, means, stddevs and mean shifts from the internal site."""
    df = read_study_admissions(spark, data_dir, sites)
    return profiling.site_shifts(
        df, numeric_features(df), sites.column, sites.internal[0]
    )
