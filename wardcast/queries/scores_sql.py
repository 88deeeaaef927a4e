"""DuckDB reference queries for the ``scores`` jobs."""

from wardcast.queries.common_sql import CONFUSION, HAS_SCORE, summary

_CONFUSION_COUNTS = f"""(SELECT model, split, {CONFUSION} FROM risk_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY model, split)"""
_RATES = """coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
    coalesce(tp / nullif(tp + fp, 0), 1) AS precision,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f_score"""
_CURVE_POINTS = f"""
WITH usable AS (FROM risk_scores WHERE {HAS_SCORE}),
ties AS (SELECT model, split, score AS threshold, sum(label) AS pos, sum(1 - label) AS neg
    FROM usable GROUP BY ALL),
counts AS (SELECT *, (sum(pos) OVER above)::BIGINT AS tp, (sum(neg) OVER above)::BIGINT AS fp,
        sum(pos) OVER whole - tp AS fn, sum(neg) OVER whole - fp AS tn
    FROM ties WINDOW whole AS (PARTITION BY model, split),
        above AS (PARTITION BY model, split ORDER BY threshold DESC)),
points AS (SELECT *, tp / (tp + fp) AS ppv, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        2 * ppv * recall / (ppv + recall + 1e-8) AS f1,
        coalesce((tp * tn - fp * fn)
            / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
    FROM counts),
best AS (SELECT model, split, threshold, tp, fp, ppv AS precision, recall, f1 FROM points
    QUALIFY row_number() OVER (PARTITION BY model, split ORDER BY f1 DESC, threshold) = 1)"""

BINARY_METRICS = f"SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, {_RATES} FROM {_CONFUSION_COUNTS}"

WEIGHTED_METRICS = f"""
SELECT model, split, tp + fp + tn + fn AS n_rows,
    ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / n_rows
        AS weighted_precision,
    (tp + tn) / n_rows AS weighted_recall,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
        + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / n_rows AS weighted_f1
FROM {_CONFUSION_COUNTS}"""

PROBABILITY_LOSSES = f"""{_CURVE_POINTS}
SELECT model, split, count(*) AS n_rows,
    avg(-ln(least(greatest(IF(label = 1, score, 1 - score), 1e-15), 1 - 1e-15))) AS log_loss,
    avg((score - label) ^ 2) AS brier
FROM usable GROUP BY model, split"""

CALIBRATION_CURVE = f"""{_CURVE_POINTS}
SELECT model, split, len([edge FOR edge IN [2e-1, 4e-1, 6e-1, 8e-1] IF edge < score])::INT bin_no,
    count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS observed_rate
FROM usable GROUP BY ALL"""

ROC_CURVE = f"""{_CURVE_POINTS},
kept AS (FROM points WINDOW falling AS (PARTITION BY model, split ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
        OR lead([pos, neg]) OVER falling IS DISTINCT FROM [pos, neg])
SELECT model, split, tp, fp, threshold, fp / nullif(fp + tn, 0) AS fpr,
    tp / nullif(tp + fn, 0) AS tpr
FROM kept
UNION ALL
SELECT model, split, 0, 0, NULL, 0 / nullif(max(fp), 0), 0 / nullif(max(tp), 0)
FROM points GROUP BY model, split"""

PR_CURVE = f"""{_CURVE_POINTS}
SELECT model, split, tp, fp, threshold, ppv AS precision, recall FROM points
UNION ALL SELECT DISTINCT model, split, 0, 0, NULL, 1, 0 FROM points"""

MCC_CURVE = f"{_CURVE_POINTS} SELECT model, split, tp, fp, threshold, mcc FROM points"

BEST_F1_THRESHOLD = f"{_CURVE_POINTS} FROM best"

AUROC = f"""{_CURVE_POINTS}
SELECT model, split, n_positive, n_negative, auroc FROM {summary("usable", "model, split")}"""

PR_AUC = f"""{_CURVE_POINTS}
SELECT model, split, max(tp + fp) AS n_rows, max(tp) AS n_positive, sum(area) AS pr_auc
FROM (SELECT *, (recall - lag(recall, 1, 0) OVER w) * (ppv + lag(ppv, 1, 1) OVER w) / 2 AS area
    FROM points WINDOW w AS (PARTITION BY model, split ORDER BY threshold DESC))
GROUP BY model, split"""

MAX_MCC = f"""{_CURVE_POINTS}
SELECT model, split, count(*) AS n_thresholds, max(mcc) AS max_mcc FROM points GROUP BY ALL"""

MODEL_LEADERBOARD = f"""{_CURVE_POINTS}
SELECT *, auroc_train - auroc_internal AS overfit_gap,
    auroc_internal - auroc_external AS transfer_gap,
    (row_number() OVER (ORDER BY auroc_external DESC NULLS LAST, model))::INT AS model_rank
FROM (SELECT model, max(auroc) FILTER (split = 'train') AS auroc_train,
        max(auroc) FILTER (split = 'internal') AS auroc_internal,
        max(auroc) FILTER (split = 'external') AS auroc_external
    FROM {summary("usable", "model, split")} GROUP BY model)"""

WARD_VALIDATION = f"""{_CURVE_POINTS},
held_out AS (FROM usable WHERE split IN ('internal', 'external') AND ward_id IS NOT NULL)
SELECT model, ward_id, n_rows, n_positive, auroc, mean_score, observed_rate, brier
FROM {summary("held_out", "model, ward_id")}"""

THRESHOLD_TRANSFER = f"""{_CURVE_POINTS},
relabelled AS (SELECT model, threshold, label, (score >= threshold)::INT AS prediction
    FROM usable JOIN best USING (model) WHERE usable.split = 'external' AND best.split = 'internal')
SELECT *, {_RATES} FROM (SELECT model, threshold, {CONFUSION} FROM relabelled GROUP BY ALL)"""
