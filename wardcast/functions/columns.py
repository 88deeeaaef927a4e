"""Column expressions and helpers for wide cohort tables.

Expressions that span every column are built as SQL strings, so they need only one JVM call.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

FEATURE_PREFIX = "x_"


def quoted(name: str) -> str:
    """Quote a column name for use in SQL expressions and ``col``."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal_sql(value: float) -> str:
    """Return SQL for a double literal at full precision."""
    return f"double('{float(value)!r}')"


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinities with null; Spark orders NaN above infinity."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, with non-finite values as null."""
    return finite_or_null_sql(f"double({quoted(name)})")


def to_double_array(expressions: Iterable[str]) -> Column:
    """Combine numeric SQL expressions into an array of doubles."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def assemble_vector(columns: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles, with non-finite values as null."""
    return to_double_array(map(number_sql, columns))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown, so it is evaluated once.

    The optimizer would otherwise inline the expression into each filter on it. Besides repeating
    the work, a filter that spans many columns makes constraint inference take exponential time.
    """
    return explode(array(column))


def lookup_name(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the name at a zero-based position."""
    return lit(list(names)).cast("array<string>")[col(position_col)]


def outcome(label_col: str = "label") -> Column:
    """Return the binary outcome: 1 if the label is 1, otherwise 0 (including for null)."""
    return col(quoted(label_col)).eqNullSafe(1).cast("int")


def safe_divide(
    numerator: Column, denominator: Column, undefined: float = 0.0
) -> Column:
    """Divide two columns, returning ``undefined`` for a zero denominator or a null operand."""
    return coalesce(try_divide(numerator, denominator), lit(undefined))


def deterministic_mean(name: str) -> Column:
    """Average values in [0, 1], summing as decimals so the result is independent of row order."""
    return expr(f"double(avg(CAST({quoted(name)} AS decimal(22, 20))))")


def random_bits(key_col: str, salt: str, seed: int) -> Column:
    """Return a seeded 64-bit hash per key, independent across salts and of row order."""
    return xxhash64(lit(seed), lit(salt), col(key_col))


def random_fraction(key_col: str, salt: str, seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1) per key."""
    return shiftrightunsigned(random_bits(key_col, salt, seed), 11) / float(2**53)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in df.columns if name.startswith(FEATURE_PREFIX)]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric (non-string) feature column names in schema order."""
    string_cols = get_string_columns(df)
    return [name for name in get_feature_columns(df) if name not in string_cols]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null_sql(quoted(name))} AS {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def pack_numeric_features(df: DataFrame) -> DataFrame:
    """Replace the numeric features with a ``numeric_features`` array at the first one's position."""
    numeric_cols = numeric_features(df)
    columns = [quoted(name) for name in df.columns if name not in numeric_cols]
    columns.insert(
        df.columns.index(numeric_cols[0]),
        assemble_vector(numeric_cols).alias("numeric_features"),
    )
    return df.select(*columns)


def unpack_features(names: Sequence[str]) -> list[Column]:
    """Return one named column per element of the ``features`` array."""
    return [expr(f"features[{i}] AS {quoted(name)}") for i, name in enumerate(names)]


def cells(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``position``, ``num_value`` and ``text_value``.

    Both value columns are null for a missing value.
    """
    string_cols = get_string_columns(df)
    num_values = to_double_array(
        "NULL" if name in string_cols else number_sql(name) for name in value_cols
    )
    cases = [
        f"WHEN {i} THEN {quoted(name)}"
        for i, name in enumerate(value_cols)
        if name in string_cols
    ]
    text_value = f"CASE _position {' '.join(cases)} END" if cases else "string(NULL)"
    return df.select(
        "*", posexplode(num_values).alias("_position", "_number")
    ).selectExpr(
        *map(quoted, id_cols),
        "_position AS position",
        "_number AS num_value",
        f"{text_value} AS text_value",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
