"""DuckDB reference queries for the ``profiles`` jobs."""

from wardcast.queries.common_sql import (
    IS_FEATURE,
    IS_TEXT,
    STUDY,
    cells,
    profile_sql,
    role,
    zero_fill_sql,
)

POSITIVE_RATE = """
SELECT site::INT AS source, count(row_id) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    coalesce(n_positive / nullif(n_rows, 0), 0) AS positive_rate
FROM range(4) sites(site) LEFT JOIN admissions ON source = site GROUP BY site"""

MISSING_RATIO = f"""
SELECT column_name, n_rows, n_rows - n_present AS n_missing,
    n_missing / n_rows AS missing_ratio, too_sparse
FROM {profile_sql(cells(STUDY))}"""

COLUMN_ROLES = f"""
WITH cells AS {cells(STUDY)}
SELECT column_name, raw.n_distinct, {role("raw.n_distinct")} AS role,
    {role("filled.n_distinct")} AS role_after_fill
FROM {profile_sql("cells")} raw
JOIN {profile_sql(zero_fill_sql("cells", eligible="true"))} filled USING (column_name)"""

SITE_PROFILE = f"""
WITH sites AS (SELECT source, column_name, count(num_value) AS n_present,
        1 - n_present / count(*) AS missing_ratio,
        avg(num_value) AS mean_value, stddev_pop(num_value) AS deviation
    FROM {cells(STUDY)} WHERE {IS_FEATURE} AND NOT {IS_TEXT} GROUP BY source, column_name)
SELECT own.*, (own.mean_value - base.mean_value) / coalesce(nullif(base.deviation, 0), 1) AS shift
FROM sites own LEFT JOIN sites base ON base.column_name = own.column_name AND base.source = 3"""
