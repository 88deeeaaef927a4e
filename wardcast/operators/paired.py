"""Pairwise model comparison using a paired bootstrap of the AUROC on cases both models scored.

Each pair's cases are resampled in chunks, so both scores of a case get the same bootstrap weight.
Each chunk pre-aggregates the weights by score for each model, which keeps heavily tied scores
compact. Concordant positive-negative pairs are then counted by score range bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from wardcast.functions import confusion
from wardcast.functions.arrays import to_list_array, to_matrix
from wardcast.functions.draws import resample
from wardcast.operators.bootstrap import CHUNK_ROWS, INTERVAL, RESAMPLES, map_chunks
from wardcast.operators.ordering import BUCKET, rank_at_random, with_range_buckets
from wardcast.runtime import SEED, checkpoint

PAIR_KEYS = ["model_a", "model_b"]


def _shared_cases(latest_df: DataFrame) -> DataFrame:
    """Self-join to one row per case and model pair; the input must be unique by case and model."""
    left_df, right_df = (
        latest_df.withColumnsRenamed(
            {"case_id": "row_id", "model": f"model_{side}", "score": side}
        )
        for side in "ab"
    )
    return left_df.join(right_df, ["row_id", "label"]).filter("model_a < model_b")


def _sum_weights_by_score(
    scores: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order and the sum of the weight rows for each."""
    order = np.argsort(scores)
    group_starts = np.flatnonzero(np.diff(scores[order], prepend=-1))
    return scores[order][group_starts], np.add.reduceat(weights[order], group_starts)


def _count_concordant_pairs(
    negatives: np.ndarray, positives: np.ndarray, tie_weight: float
) -> np.ndarray:
    """Count pairs whose positive is in a later row; same-row pairs count as ``tie_weight``."""
    return (positives * (negatives.cumsum(axis=0) - (1 - tie_weight) * negatives)).sum(
        axis=0
    )


def _bootstrap_weights(chunk: pa.Table, key: tuple, resamples: int) -> dict:
    """Return the observed and resampled weights per side and score: negatives, then positives."""
    start = chunk["start"][0].as_py()
    group_size = chunk["group_size"][0].as_py()
    observed_weights = np.ones(len(chunk), int)
    labels = chunk["label"].to_numpy()[:, None]
    weights = np.vstack(
        [
            observed_weights,
            resample(
                observed_weights, start, group_size, np.full(resamples, group_size), key
            )[1],
        ]
    ).T
    weights_by_class = np.hstack([weights * (1 - labels), weights * labels])
    scores, weight_sums = zip(
        *(
            _sum_weights_by_score(chunk[side].to_numpy(), weights_by_class)
            for side in "ab"
        )
    )
    return {
        "side": np.repeat([0, 1], [len(side_scores) for side_scores in scores]),
        "score": np.concatenate(scores),
        "size": np.full(sum(map(len, scores)), group_size),
        "weights": to_list_array(np.vstack(weight_sums).astype(np.int16)),
    }


def _aggregate_bucket(rows: pa.Table) -> pa.Table:
    _, weight_sums = _sum_weights_by_score(
        rows["score"].to_numpy(), to_matrix(rows["weights"]).astype(float)
    )
    negatives, positives = np.hsplit(weight_sums, 2)
    totals = np.append(
        weight_sums.sum(axis=0), _count_concordant_pairs(negatives, positives, 0.5)
    )
    return rows.select([*PAIR_KEYS, "side", BUCKET])[:1].append_column(
        "totals", to_list_array(totals[None])
    )


def _compare_aurocs(ranges: pa.Table) -> pa.Table:
    ranges, aurocs = ranges.sort_by(BUCKET), []
    for side in (0, 1):
        totals = to_matrix(ranges["totals"])[ranges["side"].to_numpy() == side]
        negatives, positives, concordant_in_bucket = np.hsplit(totals, 3)
        concordant_pairs = concordant_in_bucket.sum(axis=0) + _count_concordant_pairs(
            negatives, positives, 0
        )
        aurocs.append(
            concordant_pairs
            / np.maximum(negatives.sum(axis=0) * positives.sum(axis=0), 1)
        )
    differences = aurocs[0] - aurocs[1]
    ci_lower, ci_upper = np.quantile(differences[1:], INTERVAL)
    metrics = {
        "n_cases": int(negatives[:, 0].sum() + positives[:, 0].sum()),
        "n_positive": int(positives[:, 0].sum()),
        "auroc_a": aurocs[0][0],
        "auroc_b": aurocs[1][0],
        "difference": differences[0],
        "ci_lower": ci_lower,
        "ci_upper": ci_upper,
    }
    return pa.Table.from_pylist([ranges.select(PAIR_KEYS)[:1].to_pylist()[0] | metrics])


def auroc_differences(
    score_log_df: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute each model pair's AUROCs on shared cases, with a 95% CI for the difference.

    Uses each model's latest valid record per ``case_id``. A case is shared only if both models
    logged the same label for it. Pairs whose cases are all of one class are excluded, and a
    single-class resample has a difference of 0.
    """
    latest_record = max_by(
        struct("label", "score"), struct("scored_at", "score_id")
    ).alias("newest")
    latest_df = (
        score_log_df.filter(confusion.has_score())
        .groupBy("model", "case_id")
        .agg(latest_record)
    )
    latest_df = checkpoint(latest_df.select("model", "case_id", "newest.*"))
    weights_df = map_chunks(
        rank_at_random(_shared_cases(latest_df), PAIR_KEYS, "pairs", seed),
        PAIR_KEYS,
        col("rank"),
        partial(_bootstrap_weights, resamples=resamples),
        "side long, score double, size long, weights array<smallint>",
        seed,
    )
    key_schema = "model_a string, model_b string"
    return (
        with_range_buckets(weights_df, col("score"), latest_df)
        .withColumn(BUCKET, when(col("size") > CHUNK_ROWS, col(BUCKET)).otherwise(0.0))
        .groupBy(*PAIR_KEYS, "side", BUCKET)
        .applyInArrow(
            _aggregate_bucket,
            f"{key_schema}, side long, {BUCKET} double, totals array<double>",
        )
        .groupBy(*PAIR_KEYS)
        .applyInArrow(
            _compare_aurocs,
            f"{key_schema}, n_cases long, n_positive long, auroc_a double, auroc_b double, "
            "difference double, ci_lower double, ci_upper double",
        )
        .filter("n_positive BETWEEN 1 AND n_cases - 1")
    )
