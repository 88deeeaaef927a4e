"""DuckDB reference queries for the ``features`` jobs."""

from wardcast.queries.common_sql import IS_FEATURE, IS_TEXT, PANELS, cells
from wardcast.sources.tables import PANEL_FEATURES

_SELECTION = f"""
WITH cells AS (FROM {cells("admissions")} WHERE {IS_FEATURE} AND NOT {IS_TEXT}),
correlations AS (SELECT column_name AS feature, place, count(num_value) AS n_rows,
        5 * (count(*) - n_rows) > 2 * count(*) AS too_sparse,
        nullif(corr(num_value, outcome), 'nan') AS r
    FROM cells WHERE source = 3 GROUP BY column_name, place),
selected AS (SELECT feature,
        (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, place))::INT AS feature_rank, r
    FROM correlations WHERE NOT too_sparse QUALIFY feature_rank <= 50)"""

LABEL_CORRELATION = f"{_SELECTION} SELECT feature, n_rows, r FROM correlations"

TOP_FEATURES = f"{_SELECTION} FROM selected"

FEATURE_PROJECTION = f"""{_SELECTION}
SELECT row_id, IF(source = 3, 'internal', 'external') AS cohort, outcome AS label,
    list(num_value ORDER BY feature_rank) AS features
FROM cells JOIN selected ON feature = column_name WHERE source IN (0, 1, 3) GROUP BY ALL"""

_SCALED = f"""WITH {PANELS},
scaled AS (SELECT *, (reading - mean) / deviation AS z
    FROM readings JOIN scaling USING (feature))"""

STANDARDIZE = f"""{_SCALED}
SELECT panel_id, split, label,
    {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in PANEL_FEATURES)}
FROM scaled GROUP BY ALL"""

CLIP_OUTLIERS = f"""{_SCALED}
SELECT panel_id, feature, z, 3::DOUBLE AS replaced_value, 3::DOUBLE * sign(z) AS signed_value
FROM scaled WHERE split = 'train' AND abs(z) > 3"""
