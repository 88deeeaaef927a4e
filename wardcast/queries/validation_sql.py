"""DuckDB reference query for the k-NN grid search in ``validation``."""

from wardcast.queries.common_sql import PANELS

GRID_SEARCH_KNN = f"""
WITH {PANELS},
neighbours AS (SELECT own.panel_id, own.fold, own.label, other.label AS ballot,
        list_distance(own.x, other.x) AS distance,
        row_number() OVER nearest AS place, first(distance) OVER nearest = 0 AS has_copy
    FROM train own JOIN train other ON own.fold != other.fold
    WINDOW nearest AS (PARTITION BY own.panel_id ORDER BY distance, other.panel_id)
    QUALIFY place <= 9),
ballots AS (SELECT *, CASE WHEN weights = 'uniform' THEN 1
        WHEN has_copy THEN (distance = 0)::INT ELSE 1 / distance END AS weight
    FROM neighbours, unnest([3, 5, 7, 9]) sizes(k), unnest(['uniform', 'distance']) rules(weights)
    WHERE place <= k),
votes AS (SELECT k, weights, fold, (sum(weight * ballot) > sum(weight) / 2)::INT = label AS is_right
    FROM ballots GROUP BY k, weights, fold, panel_id, label),
folds AS (SELECT k, weights, avg(is_right::INT) AS accuracy FROM votes GROUP BY k, weights, fold)
SELECT k, weights, avg(accuracy) AS mean_accuracy,
    row_number() OVER (ORDER BY round(mean_accuracy, 12) DESC, k, weights DESC) = 1 AS is_best
FROM folds GROUP BY k, weights"""
