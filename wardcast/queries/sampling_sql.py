"""DuckDB reference queries for the ``sampling`` jobs that do not use randomness."""

from wardcast.queries.common_sql import PACKED_FEATURES, PANELS

SITE_SPLIT = f"""
SELECT row_id, IF(source = 3, 'internal', 'external') AS cohort, label, {PACKED_FEATURES},
    x_blood_group, x_injury_cause
FROM admissions WHERE source IN (0, 1, 3)"""

STRATIFIED_FOLDS = f"WITH {PANELS} SELECT panel_id, label, fold FROM train"

OVERSAMPLE_TARGET = """
SELECT *, floor(n_train * external_rate)::BIGINT AS target,
    IF(external_rate > train_rate, greatest(target - n_train_positive, 0), 0) AS n_new,
    coalesce((n_train_positive + n_new) / nullif(n_train + n_new, 0), 0) AS final_rate
FROM (SELECT count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'train' AND label = 1) AS n_train_positive,
    coalesce(avg(label) FILTER (split = 'train'), 0) AS train_rate,
    coalesce(avg(label) FILTER (split = 'external'), 0) AS external_rate FROM lab_panels)"""
