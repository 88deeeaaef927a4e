"""DuckDB reference queries for the ``saved_models`` jobs."""

from wardcast.queries.common_sql import SAVED_NODES, SAVED_SCORES, summary
from wardcast.sources.tables import PANEL_FEATURES

BATCH_SCORE = f"""
WITH {SAVED_SCORES} SELECT model, panel_id, split, label, score, prediction FROM saved_scores"""

REVALIDATE_SAVED_MODELS = f"""
WITH {SAVED_SCORES}
SELECT model, source, n_rows, n_positive, auroc, brier, mean_score, sensitivity, specificity
FROM {summary("saved_scores", "model, source")}"""

IMPORTANT_FEATURES = f"""
WITH tree_nodes AS {SAVED_NODES},
gains AS (SELECT own.model, IF(own.kind = 'forest', own.tree_no, 0) AS pool, own.feature_no,
        sum(own.cover * own.impurity / 2 - child.cover * child.impurity) AS gain
    FROM tree_nodes own JOIN tree_nodes child USING (model, tree_no)
    WHERE child.node_no IN (own.left_no, own.right_no) GROUP BY ALL),
pools AS (SELECT model, pool, sum(gain) AS total, count(*) OVER (PARTITION BY model) AS n_pools
    FROM gains GROUP BY model, pool HAVING total > 0),
importances AS (
    SELECT model, feature_no + 1 AS place, sum(gain / total / n_pools) AS importance
    FROM gains JOIN pools USING (model, pool) GROUP BY ALL
    UNION ALL
    SELECT model, generate_subscripts(weights, 1), unnest(weights)
    FROM saved_models WHERE kind = 'linear')
SELECT model, {PANEL_FEATURES}[place] AS feature, importance
FROM importances WHERE importance > 5e-4"""
