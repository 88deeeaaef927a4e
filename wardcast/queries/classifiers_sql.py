"""DuckDB reference queries for the ``classifiers`` jobs that use closed-form models."""

from wardcast.queries.common_sql import PANELS

KNN_CLASSIFIER = f"""
WITH {PANELS}
SELECT own.panel_id, own.split, own.label,
    list_avg(min_by(train.label, (list_distance(own.x, train.x), train.panel_id), 5)) AS score,
    (score > 0.5)::INT AS prediction
FROM panels own, train GROUP BY own.panel_id, own.split, own.label"""

NAIVE_BAYES = f"""
WITH {PANELS},
classes AS (SELECT 2 * label - 1 AS side, feature, avg(reading) AS mean,
        var_pop(reading) + 1e-9 * (SELECT max(variance) FROM scaling) AS spread
    FROM readings WHERE split = 'train' GROUP BY label, feature),
odds AS (SELECT panel_id, split, label, (SELECT ln(sum(label) / sum(1 - label)) FROM train)
        - sum(side * (ln(spread) + (reading - mean) ^ 2 / spread)) / 2 AS log_odds
    FROM readings JOIN classes USING (feature) GROUP BY panel_id, split, label)
SELECT panel_id, split, label, 1 / (1 + exp(-log_odds)) AS score, (score > 0.5)::INT AS prediction
FROM odds"""
