"""DuckDB reference queries for the ``cleaning`` jobs."""

from wardcast.queries.common_sql import (
    IS_FEATURE,
    IS_TEXT,
    PARSED_LINES,
    STUDY,
    cells,
    profile_sql,
    zero_fill_sql,
)


def _continuous_cells_sql(profile_source: str = "cells") -> str:
    return f"""(SELECT cells.*, num_value AS x FROM cells JOIN {profile_sql(profile_source)}
        USING (column_name) WHERE n_distinct >= 10 AND NOT too_sparse AND NOT {IS_TEXT})"""


def _ordinal_encode_sql(source: str) -> str:
    return f"""(SELECT own.*, CASE WHEN num_value IS NOT NULL OR text_value IS NOT NULL THEN
            dense_rank() OVER (PARTITION BY column_name ORDER BY num_value, text_value) - 1 END AS x
        FROM {source} own JOIN {profile_sql(source)} USING (column_name)
        WHERE n_distinct BETWEEN 4 AND 9 AND NOT too_sparse)"""


def _knn_impute_sql(
    subquery: str, recipient_filter: str = "true", donor_filter: str = "true"
) -> str:
    return f"""(WITH block AS {subquery},
        vectors AS (SELECT row_id, source, list(x ORDER BY place) AS v FROM block GROUP BY ALL),
        distances AS MATERIALIZED (SELECT own.row_id, other.row_id AS donor_id,
            list_avg([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(own.v, other.v)]) AS distance
            FROM (FROM vectors WHERE {recipient_filter}) own, (FROM vectors WHERE {donor_filter}) other),
        gaps AS (SELECT row_id, column_name FROM block WHERE x IS NULL AND {recipient_filter}),
        offers AS (SELECT row_id AS donor_id, column_name, x FROM block
            WHERE x IS NOT NULL AND {donor_filter}),
        donated AS (SELECT row_id, column_name, min_by(x, (distance, donor_id), 5) AS nearest
            FROM gaps JOIN distances USING (row_id) JOIN offers USING (donor_id, column_name)
            WHERE distance IS NOT NULL GROUP BY ALL)
        SELECT row_id, column_name, coalesce(len(nearest), 0)::INT AS n_donors,
            coalesce(list_avg(nearest), mean) AS filled_value
        FROM gaps LEFT JOIN donated USING (row_id, column_name)
        JOIN (SELECT column_name, avg(x) AS mean FROM offers GROUP BY ALL) USING (column_name))"""


_CATEGORIES = f"""filled AS {zero_fill_sql("cells")}, coded AS {_ordinal_encode_sql("filled")},
    categories AS (SELECT row_id, gaps.column_name, x::INT AS code, num_value, text_value
        FROM {_knn_impute_sql("(FROM coded)")} gaps
        JOIN (SELECT DISTINCT column_name, x, num_value, text_value FROM coded) codebook
            ON codebook.column_name = gaps.column_name AND x = floor(filled_value))"""

DROP_SPARSE_COLUMNS = f"""
SELECT column_name, (row_number() OVER (ORDER BY place))::INT AS feature_no, n_rows, n_present
FROM {profile_sql(cells(STUDY))} WHERE {IS_FEATURE} AND NOT too_sparse"""

FILL_BINARY = f"""
WITH cells AS {cells(STUDY)}
SELECT row_id, source, (max(num_value) FILTER (column_name = 'label'))::INT AS label,
    list(num_value ORDER BY place) FILTER ({IS_FEATURE} AND NOT {IS_TEXT}) AS numeric_features,
    max(text_value) FILTER (column_name = 'x_blood_group') AS x_blood_group,
    max(text_value) FILTER (column_name = 'x_injury_cause') AS x_injury_cause
FROM {zero_fill_sql("cells")} GROUP BY row_id, source"""

ORDINAL_ENCODE = f"""
WITH cells AS {cells(STUDY)}
SELECT row_id, column_name, x::INT AS code, num_value, text_value
FROM {_ordinal_encode_sql("cells")} WHERE {IS_FEATURE}"""

KNN_IMPUTE = (
    f"WITH cells AS {cells(STUDY)} FROM {_knn_impute_sql(_continuous_cells_sql())}"
)

KNN_IMPUTE_EXTERNAL = f"""
WITH cells AS {cells(STUDY)}
FROM {_knn_impute_sql(_continuous_cells_sql("(FROM cells WHERE source = 3)"), "source < 2", "source = 3")}"""

KNN_IMPUTE_CATEGORICAL = f"WITH cells AS {cells(STUDY)}, {_CATEGORIES} FROM categories"

CLEAN_COHORT = f"""
WITH {PARSED_LINES},
cells AS MATERIALIZED {cells("(FROM records WHERE source BETWEEN 0 AND 3)", key="line_id")},
{_CATEGORIES}
SELECT row_id AS line_id, column_name, num_value, text_value FROM filled WHERE was_filled
UNION ALL SELECT row_id, column_name, num_value, text_value FROM categories
UNION ALL SELECT row_id, column_name, filled_value, NULL FROM {_knn_impute_sql(_continuous_cells_sql())}"""
