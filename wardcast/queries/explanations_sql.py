"""DuckDB reference query for the linear SHAP values in ``explanations``."""

from wardcast.queries.common_sql import PANELS

LINEAR_SHAP = f"""
WITH {PANELS}
SELECT model, panel_id, feature, reading AS feature_value, weights[place] * (reading - mean) AS phi,
    intercept + sum(weights[place] * mean) OVER (PARTITION BY model, panel_id) AS base_value
FROM saved_models, readings JOIN scaling USING (feature)
WHERE kind = 'linear' AND split = 'train'"""
