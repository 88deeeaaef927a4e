"""Feature selection and scaling for DataFrames with a ``features`` array and a 0/1 ``label``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, signum, when

from wardcast.functions.columns import (
    to_double_array,
    double_literal_sql,
    lookup_name,
    safe_divide,
)
from wardcast.operators.ordering import rank_report
from wardcast.operators.profiling import MAX_MISSING, moments
from wardcast.runtime import create_local_dataframe

TOP_FEATURES = 50
OUTLIER_LIMIT = 3.0


def label_correlations(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` between each feature and the label, over ``n_rows`` non-null values.

    ``r`` is null when the feature or the label is constant across those rows.
    """
    exploded_df = df.select("label", posexplode("features").alias("position", "x"))
    positions_df = create_local_dataframe(
        df.sparkSession, [(i,) for i in range(len(feature_names))], "position int"
    )
    has_variance_sql = "min(x) < max(x) AND min(y) < max(y)"
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        exploded_df.unionByName(positions_df, allowMissingColumns=True)
        .withColumn("y", expr("IF(x IS NULL, NULL, double(label))"))
        .groupBy("position")
        .agg(
            count("x").alias("n_rows"),
            safe_divide(count("label") - count("x"), count("label")).alias(
                "missing_ratio"
            ),
            expr(f"IF({has_variance_sql}, {pearson_sql}, NULL) AS r"),
        )
        .withColumn("feature", lookup_name(feature_names))
    )


def top_features(
    df: DataFrame,
    feature_names: Sequence[str],
    top_n: int = TOP_FEATURES,
    max_missing: float = MAX_MISSING,
) -> DataFrame:
    """Return the ``top_n`` features by absolute label correlation, with their ``feature_rank``."""
    candidates_df = label_correlations(df, feature_names).filter(
        col("missing_ratio") <= max_missing
    )
    ranked_df = rank_report(candidates_df, F.abs("r"), "position", "feature_rank")
    return ranked_df.filter(col("feature_rank") <= top_n)


def select_features(
    df: DataFrame, feature_names: Sequence[str], top_n: int = TOP_FEATURES
) -> list[str]:
    """Return the names of the ``top_features``, most strongly correlated first."""
    top_rows = (
        top_features(df, feature_names, top_n)
        .select("feature_rank", "feature")
        .collect()
    )
    return [name for _, name in sorted(top_rows)]


def project(
    df: DataFrame, feature_names: Sequence[str], selected_names: Sequence[str]
) -> DataFrame:
    """Project the ``features`` array from ``feature_names`` to ``selected_names``, in that order."""
    elements = (f"features[{feature_names.index(name)}]" for name in selected_names)
    return df.withColumn("features", to_double_array(elements))


def _feature_moments(df: DataFrame) -> list[Row]:
    exploded_df = df.select(posexplode("features").alias("position", "x"))
    return sorted(exploded_df.groupBy("position").agg(*moments("x")).collect())


def feature_means(df: DataFrame, n_features: int = 0) -> list[float]:
    """Return each feature's mean (0 if all null), or ``n_features`` zeros for empty input."""
    return [row.mean_value or 0.0 for row in _feature_moments(df)] or [0.0] * n_features


@dataclass(frozen=True)
class Scaler:
    """Training means and population standard deviations; constant features use a deviation of 1."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Scaler:
        """Compute the mean and standard deviation of every feature in a single aggregation."""
        stats = _feature_moments(train_df)
        if not stats:
            raise ValueError("Scaling needs at least one training row and one feature")
        return cls(
            [row.mean_value for row in stats], [row.deviation or 1.0 for row in stats]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise ``features`` to z-scores."""
        z_score_exprs = (
            f"(features[{i}] - {double_literal_sql(mean)}) / {double_literal_sql(stddev)}"
            for i, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return df.withColumn("features", to_double_array(z_score_exprs))

    def report(self, spark: SparkSession, feature_names: Sequence[str]) -> DataFrame:
        """Return one row per feature, in order, with its mean and standard deviation."""
        rows = zip(
            range(1, len(feature_names) + 1), feature_names, self.means, self.deviations
        )
        schema = "feature_no int, feature string, mean double, deviation double"
        return create_local_dataframe(spark, rows, schema)


def outlier_replacement(
    z: Column, keep_sign: bool, limit: float = OUTLIER_LIMIT
) -> Column:
    """Cap a z-score's magnitude at ``limit``. Unless ``keep_sign``, both tails become ``+limit``."""
    return when(F.abs(z) > limit, signum(z) * limit if keep_sign else limit).otherwise(
        z
    )


def replace_outliers(
    scaled_df: DataFrame,
    condition: Column,
    keep_sign: bool = False,
    limit: float = OUTLIER_LIMIT,
) -> DataFrame:
    """Replace outlier z-scores in rows matching ``condition``, leaving other rows unchanged."""
    capped_features = F.transform(
        "features", lambda z: outlier_replacement(z, keep_sign, limit)
    )
    return scaled_df.withColumn(
        "features", when(condition, capped_features).otherwise(col("features"))
    )


def outlier_cells(
    scaled_df: DataFrame, feature_names: Sequence[str], limit: float = OUTLIER_LIMIT
) -> DataFrame:
    """Return one row per outlier z-score with its unsigned and signed replacement values."""
    exploded_df = scaled_df.select(
        "row_id", posexplode("features").alias("position", "z")
    )
    return exploded_df.filter(F.abs("z") > limit).select(
        "row_id",
        lookup_name(feature_names).alias("feature"),
        "z",
        outlier_replacement(col("z"), False, limit).alias("replaced_value"),
        outlier_replacement(col("z"), True, limit).alias("signed_value"),
    )
