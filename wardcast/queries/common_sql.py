"""SQL fragments shared by the DuckDB reference queries.

The SQL is deliberately naive, comparing all pairs where that is simplest. It is only used to test
the Spark jobs on small tables.
"""

from __future__ import annotations

from wardcast.sources.tables import ADMISSIONS_SCHEMA, PANEL_FEATURES, STUDY_COLUMNS

TYPES = {field.name: field.dataType.simpleString() for field in ADMISSIONS_SCHEMA}
TEXT_FEATURES = [name for name in STUDY_COLUMNS if TYPES[name] == "string"]
NUMERIC_FEATURES = [name for name in STUDY_COLUMNS[2:] if name not in TEXT_FEATURES]
IS_FEATURE = "starts_with(column_name, 'x_')"
IS_TEXT = f"list_contains({TEXT_FEATURES}, column_name)"
# Parquet statistics ignore NaN, and DuckDB may optimize away a range check based on them.
HAS_SCORE = "label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1"
STUDY = "(SELECT * FROM admissions WHERE source BETWEEN 0 AND 3)"


def number(name: str) -> str:
    """Build SQL that casts a column to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


PACKED_FEATURES = f"[{', '.join(map(number, NUMERIC_FEATURES))}] AS numeric_features"
PACKED_RECORD = f"""row_id, ward_id, source, admitted_on, label, {PACKED_FEATURES},
    x_blood_group, x_injury_cause, note"""


def cells(table: str, key: str = "row_id") -> str:
    """Build SQL that unpivots a table to one row per record and study column."""
    numeric_exprs = ", ".join(
        "NULL" if name in TEXT_FEATURES else number(name) for name in STUDY_COLUMNS
    )
    text_exprs = ", ".join(
        name if name in TEXT_FEATURES else "NULL" for name in STUDY_COLUMNS
    )
    return f"""(SELECT {key} AS row_id, source, coalesce(label = 1, false)::INT AS outcome,
        unnest({STUDY_COLUMNS}) AS column_name, unnest(range({len(STUDY_COLUMNS)})) AS place,
        unnest([{numeric_exprs}]) AS num_value, unnest([{text_exprs}]) AS text_value FROM {table})"""


def profile_sql(source: str) -> str:
    """Build SQL that counts non-missing and distinct values per column in ``cells`` output."""
    return f"""(SELECT column_name, place, count(*) AS n_rows,
        count(num_value) + count(text_value) AS n_present,
        count(DISTINCT num_value) + count(DISTINCT text_value) AS n_distinct,
        5 * (n_rows - n_present) > 2 * n_rows AS too_sparse
        FROM {source} GROUP BY column_name, place)"""


def role(n_distinct: str) -> str:
    """Build SQL that infers a column's role from its distinct count."""
    return f"""CASE WHEN {n_distinct} < 4 THEN 'binary'
        WHEN {n_distinct} < 10 THEN 'categorical' ELSE 'continuous' END"""


def zero_fill_sql(source: str, eligible: str = "NOT too_sparse") -> str:
    """Build SQL that zero-fills missing binary values in ``cells`` and flags ``was_filled``."""
    return f"""(SELECT * REPLACE (
            CASE WHEN was_filled AND NOT {IS_TEXT} THEN 0 ELSE num_value END AS num_value,
            CASE WHEN was_filled AND {IS_TEXT} THEN '0' ELSE text_value END AS text_value)
        FROM (SELECT own.*, n_distinct < 4 AND {eligible}
                AND num_value IS NULL AND text_value IS NULL AS was_filled
              FROM {source} own JOIN {profile_sql(source)} USING (column_name)))"""


def try_cast_sql(field: str, dtype: str) -> str:
    """Build SQL that casts a CSV field to ``dtype``, returning null for invalid values."""
    patterns = {
        "int": r"[+-]?\d+",
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
    }
    if dtype == "string":
        return field
    cast_expr = f"try_cast(trim({field}) AS {dtype})"
    is_valid = (
        f"regexp_full_match({field}, ' *{patterns[dtype]} *') AND isfinite({cast_expr})"
    )
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


_FIELD = '("(?:[^"]|"")*"|[^",]*)'
SPLIT_LINES = f"""(SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN
    list_transform(
        list_transform(regexp_extract_all(line_text || ',', '{_FIELD},', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END),
        lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN f END)
    END AS fields FROM export_lines)"""
_TYPED_COLUMNS = ", ".join(
    f"{try_cast_sql(f'fields[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in enumerate(TYPES.items(), 1)
)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"fields[{i}] IS NOT NULL AND {name} IS NULL" for i, name in enumerate(TYPES, 1)
)
PARSED_LINES = f"""split_lines AS MATERIALIZED {SPLIT_LINES},
    parsed AS MATERIALIZED (SELECT *, CASE
        WHEN line_no = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
        WHEN fields IS NULL OR len(fields) != 66 THEN 'bad_shape'
        WHEN fields[1] IS NULL THEN 'no_id'
        WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_value' ELSE 'valid' END AS verdict
        FROM (SELECT *, {_TYPED_COLUMNS} FROM split_lines)),
    records AS (SELECT * FROM parsed WHERE verdict = 'valid'),
    newest AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS n_versions FROM records
        QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY exported_at DESC, line_id DESC))
"""

PANELS = f"""panels AS (SELECT panel_id, source, split, label, [{", ".join(PANEL_FEATURES)}] AS x
        FROM lab_panels),
    train AS (SELECT *, (5 * (row_number() OVER (PARTITION BY label ORDER BY panel_id) - 1)
        // count(*) OVER (PARTITION BY label))::INT AS fold FROM panels WHERE split = 'train'),
    readings AS (SELECT panel_id, split, label, unnest({PANEL_FEATURES}) AS feature,
        generate_subscripts(x, 1) AS place, unnest(x) AS reading FROM panels),
    scaling AS (SELECT feature, avg(reading) AS mean, var_pop(reading) AS variance,
        CASE WHEN min(reading) < max(reading) THEN stddev_pop(reading) ELSE 1 END AS deviation
        FROM readings WHERE split = 'train' GROUP BY feature)"""

SAVED_NODES = "(SELECT model, kind, unnest(nodes, recursive := true) FROM saved_models)"
SAVED_SCORES = f"""RECURSIVE {PANELS}, tree_nodes AS {SAVED_NODES},
    walks AS (
        SELECT panel_id, x, tree_nodes.* FROM panels, tree_nodes WHERE node_no = 0
        UNION ALL
        SELECT panel_id, x, child.* FROM walks JOIN tree_nodes child
            ON child.model = walks.model AND child.tree_no = walks.tree_no AND child.node_no =
                IF(x[walks.feature_no + 1] <= walks.threshold, walks.left_no, walks.right_no)),
    reached AS (SELECT model, panel_id, sum(leaf_value) AS total, avg(leaf_value) AS mean
        FROM walks GROUP BY ALL),
    outputs AS (SELECT saved.model, kind, panels.*, CASE kind
            WHEN 'forest' THEN mean
            WHEN 'boosted' THEN intercept + total
            WHEN 'linear' THEN intercept + list_sum([p[1] * p[2] FOR p IN list_zip(weights, x)])
            ELSE intercept + list_sum([u.out_weight
                * greatest(0, u.bias + list_dot_product(u.in_weights, x)) FOR u IN units])
            END AS raw
        FROM saved_models saved CROSS JOIN panels
        LEFT JOIN reached ON reached.model = saved.model AND reached.panel_id = panels.panel_id),
    saved_scores AS (SELECT *, IF(kind = 'forest', raw, 1 / (1 + exp(-raw))) AS score,
        (score > 0.5)::INT AS prediction FROM outputs)"""


def summary(scored_table: str, keys: str) -> str:
    """Build SQL for counts, calibration metrics and AUROC (from the positives' mid-ranks)."""
    return f"""(SELECT {keys}, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
        n_rows - n_positive AS n_negative,
        (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auroc,
        avg(score) AS mean_score, avg(label) AS observed_rate, avg((score - label) ^ 2) AS brier,
        coalesce(avg(prediction) FILTER (label = 1), 0) AS sensitivity,
        coalesce(avg(1 - prediction) FILTER (label = 0), 0) AS specificity
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank FROM {scored_table})
        GROUP BY {keys})"""


CONFUSION = """count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn"""
