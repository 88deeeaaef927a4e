"""Positive rates, missing values and column roles. Null, NaN and infinity count as missing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardcast.functions.columns import (
    cells,
    lookup_name,
    number_sql,
    outcome,
    quoted,
    safe_divide,
    get_string_columns,
)
from wardcast.operators.splitting import Sites
from wardcast.runtime import create_local_dataframe

MAX_MISSING = 0.40
# A column's distinct count determines its role; below both thresholds it is binary.
CATEGORICAL_MIN_DISTINCT = 4
CONTINUOUS_MIN_DISTINCT = 10

# Each row holds either one distinct value of a column or that column's row and missing counts.
_LEVELS_SCHEMA = pa.schema(
    {
        "position": pa.int32(),
        "number": pa.float64(),
        "text": pa.string(),
        "n_rows": pa.int64(),
        "n_missing": pa.int64(),
    }
)


@dataclass(frozen=True)
class ColumnProfile:
    """Column statistics used for data cleaning.

    ``levels`` lists the distinct values in ascending order, or is None if there are ten or more.
    """

    name: str
    is_text: bool
    missing_ratio: float
    levels: list | None

    @property
    def zero(self) -> str | float:
        """The fill value for missing entries in a binary column."""
        return "0" if self.is_text else 0.0

    @property
    def is_binary(self) -> bool:
        """Whether the column has fewer than four distinct values."""
        return self.levels is not None and len(self.levels) < CATEGORICAL_MIN_DISTINCT

    @property
    def is_categorical(self) -> bool:
        """Whether the column has four to nine distinct values."""
        return self.levels is not None and not self.is_binary

    @property
    def is_continuous(self) -> bool:
        """Whether the column is numeric with ten or more distinct values."""
        return self.levels is None and not self.is_text


def _infer_role(n_distinct: Column) -> Column:
    return (
        when(n_distinct < CATEGORICAL_MIN_DISTINCT, "binary")
        .when(n_distinct < CONTINUOUS_MIN_DISTINCT, "categorical")
        .otherwise("continuous")
    )


def _aggregate_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate all columns in one scan; ``{}`` in an aggregate is the column placeholder."""
    string_cols = get_string_columns(df)
    # Adding zero normalizes -0.0 to 0.0.
    exprs = [
        quoted(name) if name in string_cols else f"({number_sql(name)} + 0D)"
        for name in columns
    ]
    wide_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *(
            F.expr(
                f"array({', '.join(sql.replace('{}', expr) for expr in exprs)}) AS {metric}"
            )
            for metric, sql in aggregates.items()
        ),
    )
    long_df = wide_df.select(
        "*", posexplode(lit(list(columns))).alias("position", "column_name")
    )
    return long_df.withColumns(
        {metric: F.expr(f"{metric}[position]") for metric in aggregates}
    )


def positive_rates(
    df: DataFrame, sites: Sites = Sites(), label: str = "label"
) -> DataFrame:
    """Compute positive rates per study site, including empty sites. Null labels count as 0."""
    site_col = quoted(sites.column)
    study_df = df.where(sites.in_study()).select(
        site_col, outcome(label).alias("outcome")
    )
    site_codes = [(code,) for code in sites.study]
    sites_df = create_local_dataframe(
        df.sparkSession, site_codes, f"{site_col} {dict(df.dtypes)[sites.column]}"
    )
    return (
        study_df.unionByName(sites_df, allowMissingColumns=True)
        .groupBy(site_col)
        .agg(
            F.expr("count(outcome) AS n_rows"),
            F.expr("count_if(outcome = 1) AS n_positive"),
        )
        .withColumn("positive_rate", safe_divide(col("n_positive"), col("n_rows")))
    )


def missing_ratios(
    df: DataFrame, columns: Sequence[str], max_missing: float = MAX_MISSING
) -> DataFrame:
    """Compute missing ratios per column and flag ``too_sparse`` strictly above ``max_missing``."""
    return (
        _aggregate_columns(df, columns, [], n_present="count({})")
        .withColumn("n_missing", F.expr("n_rows - n_present"))
        .withColumn("missing_ratio", try_divide("n_missing", "n_rows"))
        .withColumn(
            "too_sparse", coalesce(col("missing_ratio") > max_missing, lit(False))
        )
    )


def column_roles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count and its role before and after zero filling."""
    positions_df = create_local_dataframe(
        df.sparkSession, [(i,) for i in range(len(columns))], "position int"
    )
    distinct_df = cells(df, columns).distinct()
    distinct_df = distinct_df.withColumn(
        "is_gap", F.expr("num_value IS NULL AND text_value IS NULL")
    )
    counts_df = (
        distinct_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.expr("count_if(NOT is_gap) AS n_distinct"),
            F.expr(
                "count_if(is_gap) > count_if(num_value = 0 OR text_value = '0') AS gains_zero"
            ),
        )
    )
    n_distinct = col("n_distinct")
    n_added_levels = ((n_distinct < CATEGORICAL_MIN_DISTINCT) & col("gains_zero")).cast(
        "int"
    )
    return counts_df.select(
        lookup_name(columns).alias("column_name"),
        n_distinct,
        _infer_role(n_distinct).alias("role"),
        _infer_role(n_distinct + n_added_levels).alias("role_after_fill"),
    )


def sketch_roles(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate distinct counts and infer roles in one scan that shuffles only sketches.

    A theta sketch retains every 64-bit hash until it has thousands of them, so counts near the
    role thresholds are exact. Larger counts have a standard error below 2%.
    """
    hash_sql = "IF({} IS NULL, NULL, xxhash64({}))"
    estimate_sql = f"bigint(theta_sketch_estimate(theta_sketch_agg({hash_sql})))"
    counts_df = _aggregate_columns(
        df, columns, group_cols, n_present="count({})", n_distinct=estimate_sql
    )
    return counts_df.withColumn("role", _infer_role(col("n_distinct")))


def _scan_levels(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's missing counts and distinct values, collected until a column has ten."""
    n_rows, n_missing, levels = 0, defaultdict(int), defaultdict(set)
    for batch in incoming:
        n_rows += len(batch)
        for position, column in enumerate(batch.columns):
            is_float = pa.types.is_floating(column.type)
            present = (
                column.filter(pc.is_finite(column)) if is_float else column.drop_null()
            )
            n_missing[position] += len(batch) - len(present)
            if len(levels[position]) < CONTINUOUS_MIN_DISTINCT:
                # Take one extra value: Arrow treats 0.0 and -0.0 as distinct, but a set does not.
                levels[position].update(
                    present.unique()[: CONTINUOUS_MIN_DISTINCT + 1].to_pylist()
                )
    records = [
        {"position": i, "n_rows": n_rows, "n_missing": n} for i, n in n_missing.items()
    ]
    records += [
        (
            {"position": i, "text": value}
            if isinstance(value, str)
            else {"position": i, "number": float(value)}
        )
        for i, values in levels.items()
        for value in values
    ]
    yield pa.RecordBatch.from_pylist(records, _LEVELS_SCHEMA)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> list[ColumnProfile]:
    """Compute exact column profiles in one scan, shuffling a few values per column and task."""
    selected_df = df.selectExpr(
        *(f"{quoted(name)} AS column_{i}" for i, name in enumerate(columns))
    )
    level_rank = row_number().over(
        Window.partitionBy("position").orderBy("number", "text")
    )
    merged_df = (
        selected_df.mapInArrow(_scan_levels, from_arrow_schema(_LEVELS_SCHEMA))
        .groupBy("position", "number", "text")
        .agg(F.expr("try_divide(sum(n_missing), sum(n_rows)) AS missing_ratio"))
        .withColumn("place", level_rank)
        .where(col("place") <= CONTINUOUS_MIN_DISTINCT + 1)
    )
    ratios = defaultdict(float)
    levels = defaultdict(list)
    for position, number, text, missing_ratio, _ in merged_df.collect():
        if missing_ratio is not None:
            ratios[position] = missing_ratio
        else:
            levels[position].append(text if number is None else number)
    text = get_string_columns(df)
    return [
        ColumnProfile(
            name,
            name in text,
            ratios[position],
            (
                sorted(levels[position])
                if len(levels[position]) < CONTINUOUS_MIN_DISTINCT
                else None
            ),
        )
        for position, name in enumerate(columns)
    ]


def moments(column: str) -> list[Column]:
    """Return ``mean_value`` and population stddev ``deviation``, exact for a constant column."""
    is_constant = F.min(column) == F.max(column)
    return [
        when(is_constant, F.min(column)).otherwise(avg(column)).alias("mean_value"),
        when(is_constant, 0.0).otherwise(stddev_pop(column)).alias("deviation"),
    ]


def site_shifts(
    df: DataFrame, columns: Sequence[str], site_col: str, baseline: int
) -> DataFrame:
    """Summarize numeric columns per site, with mean shifts in baseline standard deviations."""
    stats_df = (
        cells(df, columns, [site_col])
        .groupBy(site_col, "position")
        .agg(
            F.expr("count(num_value) AS n_present"),
            F.expr("count_if(num_value IS NULL) / count(*) AS missing_ratio"),
            *moments("num_value"),
        )
    )

    def get_baseline(metric: str) -> Column:
        baseline_value = when(col(site_col) == baseline, col(metric))
        return F.max(baseline_value).over(Window.partitionBy("position"))

    scale = when(get_baseline("deviation") > 0, get_baseline("deviation")).otherwise(
        1.0
    )
    return stats_df.select(
        site_col,
        lookup_name(columns).alias("column_name"),
        "n_present",
        "missing_ratio",
        "mean_value",
        "deviation",
        ((col("mean_value") - get_baseline("mean_value")) / scale).alias("shift"),
    )
