"""DuckDB reference queries for the ``deliveries`` jobs."""

from wardcast.queries.common_sql import (
    PACKED_RECORD,
    PARSED_LINES,
    SPLIT_LINES,
    STUDY,
    try_cast_sql,
)
from wardcast.sources.deliveries import MISSING_TOKENS
from wardcast.sources.tables import ADMISSIONS_SCHEMA

CSV_INGEST = f"WITH {PARSED_LINES} SELECT line_id, {PACKED_RECORD} FROM records"

CSV_DELIVERY_CHECK = f"""
WITH {PARSED_LINES}
SELECT file_name,
    coalesce(bool_and(regexp_replace(line_text, '^' || chr(65279), '')
        = '{",".join(ADMISSIONS_SCHEMA.names)}') FILTER (line_no = 1), false) AS header_ok,
    count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (verdict = 'no_id') AS n_no_id,
    count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
    count(*) FILTER (verdict = 'valid') AS n_valid
FROM parsed GROUP BY file_name"""

CSV_SCHEMA_INFERENCE = f"""
WITH split_lines AS MATERIALIZED {SPLIT_LINES},
contents AS (SELECT generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM split_lines WHERE line_no != 1 AND len(fields) = 66)
SELECT field_no, {ADMISSIONS_SCHEMA.names}[field_no] AS column_name,
    count(*) - count(field) AS n_missing,
    count({try_cast_sql("field", "bigint")}) AS n_integer,
    count({try_cast_sql("field", "double")}) - n_integer AS n_decimal,
    count(field) - n_integer - n_decimal AS n_text,
    IF(n_text > 0, 'string', IF(n_integer = count(*), 'bigint', 'double')) AS inferred_type
FROM contents GROUP BY field_no"""

CSV_EXPORT = f"""
SELECT * REPLACE (nullif(x_blood_group, '') AS x_blood_group,
    nullif(x_injury_cause, '') AS x_injury_cause, nullif(note, '') AS note)
FROM (SELECT {PACKED_RECORD} FROM {STUDY})"""

_NULLIFY_MISSING_TOKENS = ", ".join(
    f"IF({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}"
    for name in ("x_blood_group", "x_injury_cause", "note")
)
CSV_HANDOVER = f"SELECT * REPLACE ({_NULLIFY_MISSING_TOKENS}) FROM ({CSV_EXPORT})"

MERGE_DELIVERIES = f"""
WITH {PARSED_LINES}
SELECT {PACKED_RECORD}, IF(row_id IN (SELECT row_id FROM admissions), 'updated', 'inserted') status
FROM newest
UNION ALL
SELECT {PACKED_RECORD}, 'kept' FROM admissions ANTI JOIN newest USING (row_id)"""
