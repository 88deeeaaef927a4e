"""Splitting, shuffling, oversampling and resampling jobs, deterministic given the seed and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardcast.functions.columns import (
    nullify_non_finite,
    get_feature_columns,
    outcome,
    pack_numeric_features,
    quoted,
    unpack_features,
)
from wardcast.operators import bootstrap, oversampling, splitting
from wardcast.operators.neighbours import APPROXIMATE, EXACT, SearchConfig
from wardcast.operators.splitting import TRAIN, Sites, filter_split
from wardcast.runtime import SEED, checkpoint, output_folder
from wardcast.sources.outputs import write_table
from wardcast.sources.tables import (
    PANEL_FEATURES,
    read_panel_features,
    read_table,
    read_train_panel_features,
)

BACKGROUND_ROWS = 500


def site_split(
    spark: SparkSession, data_dir: str, sites: Sites = Sites(), label_col: str = "label"
) -> DataFrame:
    """Split admissions into internal and external cohorts by site, keeping the label and features."""
    cohorts_df = splitting.split_by_site(
        read_table(spark, data_dir, "admissions"), sites
    )
    feature_cols = [
        name for name in get_feature_columns(cohorts_df) if name != label_col
    ]
    selected_df = cohorts_df.select(
        "row_id", "cohort", col(quoted(label_col)).alias("label"), *feature_cols
    )
    return pack_numeric_features(nullify_non_finite(selected_df))


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Number the internal site's admissions in a reproducible random order."""
    internal_df = read_table(spark, data_dir, "admissions").filter(
        Sites().is_internal()
    )
    return splitting.shuffle(internal_df.select("row_id", "label"), seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign admissions to train, internal and external, with an exact 70/30 split per class."""
    cohorts_df = splitting.split_by_site(read_table(spark, data_dir, "admissions"))
    labelled_df = cohorts_df.select("row_id", outcome().alias("label"), "cohort")
    return splitting.stratified_split(labelled_df, seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training panels to five stratified folds that are contiguous in id order."""
    folds_df = splitting.stratified_folds(read_train_panel_features(spark, data_dir))
    return folds_df.selectExpr("row_id AS panel_id", "label", "fold")


def background_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = BACKGROUND_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample training panels as the background dataset for model explanations."""
    sample_df = splitting.sample_rows(
        read_train_panel_features(spark, data_dir), sample_size, seed
    )
    return sample_df.select(
        expr("row_id AS panel_id"), "label", *unpack_features(PANEL_FEATURES)
    )


def bootstrap_resample(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Generate full-size bootstrap resamples of the training panels, represented as row weights."""
    train_df = read_train_panel_features(spark, data_dir).select("row_id", "label")
    resampled_df = bootstrap.resample_rows(train_df, resamples, seed)
    return resampled_df.selectExpr(
        "int(replicate)", "row_id AS panel_id", "label", "weight"
    )


def oversample_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare external and training prevalence and compute how many positives to synthesize."""
    return oversampling.oversampling_target(read_table(spark, data_dir, "lab_panels"))


def _oversample(
    df: DataFrame, output: str | None, seed: int, search: SearchConfig
) -> DataFrame:
    """Write the oversampled training set to ``oversampled_train`` and return the synthetic rows."""
    train_df = filter_split(df, TRAIN)
    n_synthetic = oversampling.oversampling_target(df).first().n_new
    synthetic_df = checkpoint(
        oversampling.synthesize(train_df, n_synthetic, seed, search)
    )
    output_dir = output_folder(df.sparkSession, output)
    write_table(
        oversampling.with_synthetic(train_df, synthetic_df),
        output_dir,
        "oversampled_train",
    )
    lineage_cols = ["base_id", "candidate_ids", "neighbour_id", "gap"]
    label = lit(1).alias("label")
    return synthetic_df.select(
        "sample_no", label, *lineage_cols, *unpack_features(PANEL_FEATURES)
    )


def smote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    search: SearchConfig = EXACT,
) -> DataFrame:
    """Oversample positives with SMOTE to move training prevalence toward the external rate."""
    return _oversample(read_panel_features(spark, data_dir), output, seed, search).drop(
        "candidate_ids"
    )


def smote_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    search: SearchConfig = APPROXIMATE,
) -> DataFrame:
    """Run SMOTE with approximate nearest neighbour search, which scales to very large cohorts."""
    return _oversample(read_panel_features(spark, data_dir), output, seed, search)
