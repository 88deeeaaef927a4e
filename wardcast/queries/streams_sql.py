"""DuckDB reference queries for the output of the ``streams`` jobs after all input is processed."""

from wardcast.queries.common_sql import (
    CONFUSION,
    HAS_SCORE,
    PACKED_RECORD,
    PARSED_LINES,
    SAVED_SCORES,
    STUDY,
)

STREAM_POSITIVE_RATE = f"""
SELECT source, coalesce(strftime(admitted_on, '%Y-%m'), 'unknown') AS admission_month,
    count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (label IS NULL) AS n_unlabelled, n_positive / n_rows AS positive_rate
FROM {STUDY} GROUP BY source, admission_month"""

STREAM_DAILY_METRICS = f"""
WITH entries AS (SELECT DISTINCT *, scored_at::DATE AS scored_on FROM risk_scores),
figures AS (SELECT model, scored_on, {CONFUSION}, avg((label = prediction)::INT) AS accuracy,
        avg(score) AS mean_score, avg(label) AS observed_rate, avg((score - label) ^ 2) AS brier
    FROM entries WHERE {HAS_SCORE} AND prediction IN (0, 1)
    GROUP BY model, scored_on)
SELECT * REPLACE (coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp,
    coalesce(tn, 0) AS tn, coalesce(fn, 0) AS fn)
FROM (SELECT model, scored_on, count(*) AS n_entries FROM entries GROUP BY ALL)
LEFT JOIN figures USING (model, scored_on)"""

STREAM_CSV_UPSERT = (
    f"WITH {PARSED_LINES} SELECT {PACKED_RECORD}, line_id, n_versions FROM newest"
)

STREAM_SCORE = f"""
WITH {SAVED_SCORES} SELECT model, panel_id, source, score, prediction FROM saved_scores"""
