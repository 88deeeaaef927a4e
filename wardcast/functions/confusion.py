"""Metric expressions over ``label``, ``score`` and ``prediction``, and over confusion counts.

Count-based metrics read the columns ``tp``, ``fp``, ``tn`` and ``fn``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit, log, sqrt

from wardcast.functions.columns import safe_divide

# The (label, prediction) pair for each cell of the confusion matrix.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
PROBABILITY_FLOOR = 1e-15


def has_score() -> Column:
    """Match rows with a binary label and a score in [0, 1]; NaN is outside the range."""
    return col("label").isin(0, 1) & col("score").between(0.0, 1.0)


def has_prediction() -> Column:
    """Match rows with a binary label and a binary prediction."""
    return col("label").isin(0, 1) & col("prediction").isin(0, 1)


def is_outcome(name: str) -> Column:
    """Match rows in the named cell of the confusion matrix."""
    label, prediction = OUTCOMES[name]
    return expr(f"label = {label} AND prediction = {prediction}")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for the four confusion counts."""
    return [count_if(is_outcome(name)).alias(name) for name in OUTCOMES]


def squared_error() -> Column:
    """Return the per-row squared error used in the Brier score."""
    return expr("(score - label) * (score - label)")


def log_loss_term() -> Column:
    """Return the per-row log loss, clipped to stay finite for scores of exactly 0 and 1."""
    likelihood = expr("IF(label = 1, score, 1 - score)")
    clipped = least(
        greatest(likelihood, lit(PROBABILITY_FLOOR)), lit(1 - PROBABILITY_FLOOR)
    )
    return -log(clipped)


def _counts_as_doubles() -> list[Column]:
    """Cast the confusion counts to double so that their products cannot overflow."""
    return [col(name).cast("double") for name in OUTCOMES]


def label_metrics() -> dict[str, Column]:
    """Return metrics for predicted labels. Precision is 1 when there are no predicted positives."""
    tp, fp, tn, fn = _counts_as_doubles()
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
        "sensitivity": safe_divide(tp, tp + fn),
        "specificity": safe_divide(tn, tn + fp),
        "precision": safe_divide(tp, tp + fp, undefined=1.0),
        "f_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def support_weighted_metrics() -> dict[str, Column]:
    """Return precision, recall and F1 averaged over both classes, weighted by support."""
    tp, fp, tn, fn = _counts_as_doubles()

    def weighted_avg(pos_metric: Column, neg_metric: Column) -> Column:
        return safe_divide(
            (tp + fn) * pos_metric + (tn + fp) * neg_metric, tp + fp + tn + fn
        )

    return {
        "weighted_precision": weighted_avg(
            safe_divide(tp, tp + fp), safe_divide(tn, tn + fn)
        ),
        "weighted_recall": safe_divide(tp + tn, tp + fp + tn + fn),
        "weighted_f1": weighted_avg(
            safe_divide(2 * tp, 2 * tp + fp + fn), safe_divide(2 * tn, 2 * tn + fp + fn)
        ),
    }


def matthews_correlation() -> Column:
    """Return the Matthews correlation coefficient, or 0 if any marginal total is zero."""
    tp, fp, tn, fn = _counts_as_doubles()
    mcc = safe_divide(
        tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )
    return least(greatest(mcc, lit(-1.0)), lit(1.0))
