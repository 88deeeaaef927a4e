"""Threshold curves (ROC, precision-recall, MCC) and area-under-curve metrics.

``threshold_counts`` aggregates scored rows to one row per group and distinct score. The curves
and metrics here are all derived from that table, so a job can compute it once and reuse it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    max_by,
    struct,
    try_divide,
    when,
)

from wardcast.functions.columns import safe_divide
from wardcast.functions.confusion import has_score, matthews_correlation
from wardcast.operators.ordering import running_sums, with_range_buckets

F1_SMOOTHING = 1e-8
PLOT_STEPS = 200


def threshold_counts(
    scored_df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    look_ahead: bool = False,
) -> DataFrame:
    """Compute ``cumulative_confusion_counts`` for rows with a label and a valid probability."""
    return cumulative_confusion_counts(
        scored_df.filter(has_score()), keys, extra_aggs, look_ahead
    )


def cumulative_confusion_counts(
    valid_df: DataFrame,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    look_ahead: bool = False,
) -> DataFrame:
    """Compute confusion counts at each distinct score; rows at or above it are predicted positive.

    ``positives`` and ``negatives`` count the rows with exactly that score, while ``n_positive`` and
    ``n_negative`` are group totals. ``extra_aggs`` adds per-score aggregates. ``look_ahead`` adds
    ``following``, the counts at the next lower score, which ``roc_curve`` requires.
    """
    score_counts_df = valid_df.groupBy(*keys, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
        *extra_aggs,
    )
    score_desc = -col("score")
    counts_df = running_sums(
        with_range_buckets(score_counts_df, score_desc, like=valid_df),
        keys,
        score_desc,
        ["positives", "negatives"],
        peek=struct("positives", "negatives") if look_ahead else None,
    )
    return counts_df.withColumnsRenamed(
        {
            "score": "threshold",
            "positives_running": "tp",
            "negatives_running": "fp",
            "positives_total": "n_positive",
            "negatives_total": "n_negative",
        }
    ).withColumns({"tn": expr("n_negative - fp"), "fn": expr("n_positive - tp")})


def _is_highest_threshold() -> Column:
    return expr("tp + fp = positives + negatives")


def _is_lowest_threshold() -> Column:
    return expr("tn + fn = 0")


def _precision() -> Column:
    return safe_divide(col("tp"), expr("tp + fp"), undefined=1.0)


def _recall() -> Column:
    return safe_divide(col("tp"), col("n_positive"))


def _prepend_origin(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the origin (no predicted positives) before each group's highest threshold."""
    point_sql = "struct(tp, fp, threshold)"
    origin_sql = "struct(0L AS tp, 0L AS fp, double(NULL) AS threshold)"
    points = when(_is_highest_threshold(), expr(f"array({origin_sql}, {point_sql})"))
    points = points.otherwise(expr(f"array({point_sql})"))
    return counts_df.select(*keys, inline(points), "n_positive", "n_negative")


def roc_curve(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ROC points from the origin, dropping intermediate points between two equal steps.

    ``counts_df`` must be computed with ``look_ahead=True``.
    """
    step_changes = struct("positives", "negatives") != col("following")
    points_df = _prepend_origin(
        counts_df.filter(
            _is_highest_threshold() | _is_lowest_threshold() | step_changes
        ),
        keys,
    )
    rates = {
        "fpr": try_divide("fp", "n_negative"),
        "tpr": try_divide("tp", "n_positive"),
    }
    return points_df.withColumns(rates).drop("n_positive", "n_negative")


def pr_curve(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at every threshold, plus the endpoint at recall 0."""
    rates = {"precision": _precision(), "recall": _recall()}
    return (
        _prepend_origin(counts_df, keys)
        .withColumns(rates)
        .drop("n_positive", "n_negative")
    )


def mcc_curve(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the Matthews correlation coefficient at every threshold."""
    return counts_df.select(
        *keys, "tp", "fp", "threshold", matthews_correlation().alias("mcc")
    )


def downsample_curves(
    counts_df: DataFrame, keys: Sequence[str], steps: int = PLOT_STEPS
) -> DataFrame:
    """Downsample the curves to at most ``2 * steps`` exact points for plotting.

    A point is kept when the true or false positive rate crosses a multiple of ``1 / steps``,
    so every dropped point lies within that distance of the last kept one on both axes.
    """

    def crosses_grid_line(
        cumulative_col: str, increment_col: str, total_col: str
    ) -> Column:
        scale_sql = f"{steps} div greatest({total_col}, 1)"
        return expr(
            f"{cumulative_col} * {scale_sql} > ({cumulative_col} - {increment_col}) * {scale_sql}"
        )

    should_keep = crosses_grid_line(
        "tp", "positives", "n_positive"
    ) | crosses_grid_line("fp", "negatives", "n_negative")
    return counts_df.filter(should_keep).select(
        *keys,
        "threshold",
        _recall().alias("tpr"),
        safe_divide(col("fp"), col("n_negative")).alias("fpr"),
        _precision().alias("precision"),
        matthews_correlation().alias("mcc"),
    )


def best_f1_point() -> Column:
    """Build an aggregate that selects the highest-F1 point, breaking ties by lowest threshold."""
    precision, recall = _precision(), _recall()
    f1 = 2 * precision * recall / (precision + recall + F1_SMOOTHING)
    metrics = [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]
    return max_by(
        struct("threshold", "tp", "fp", *metrics), struct(f1, -col("threshold"))
    )


def best_f1(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``best_f1_point`` of each group."""
    return (
        counts_df.groupBy(*keys)
        .agg(best_f1_point().alias("best"))
        .select(*keys, "best.*")
    )


def summarize(
    counts_df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per group with row counts, AUROC, PR AUC, max MCC and calibration metrics.

    Select only the columns you need; the optimizer prunes the unused aggregates.
    """
    n_rows = expr("sum(positives + negatives)")
    concordant_pairs = expr("sum(negatives * (tp - positives / 2))")
    total_pairs = expr("double(sum(positives)) * sum(negatives)")
    previous_precision = safe_divide(
        expr("tp - positives"), expr("tp + fp - positives - negatives"), 1.0
    )
    trapezoid_sum = F.sum(col("positives") * (_precision() + previous_precision) / 2)
    squared_error_sum = expr(
        "sum(positives * pow(1 - threshold, 2) + negatives * pow(threshold, 2))"
    )
    return counts_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        count("*").alias("n_thresholds"),
        try_divide(concordant_pairs, total_pairs).alias("auroc"),
        safe_divide(trapezoid_sum, F.sum("positives")).alias("pr_auc"),
        F.max(matthews_correlation()).alias("max_mcc"),
        (squared_error_sum / n_rows).alias("brier"),
        (expr("sum((positives + negatives) * threshold)") / n_rows).alias("mean_score"),
        (F.sum("positives") / n_rows).alias("observed_rate"),
        *extra_aggs,
    )


def score_summary(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``summarize`` metrics directly from scored rows."""
    return summarize(threshold_counts(scored_df, keys), keys)
