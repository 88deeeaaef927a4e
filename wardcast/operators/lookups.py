"""Skew-aware lookup joins, for data where a few hot keys may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, col, count, lit
from pyspark.sql.types import ArrayType, StructType

from wardcast.functions.columns import quoted

BROADCAST_KEYS = 200_000
BROADCAST_VALUES = 250_000
HOT_KEYS = 10_000


def _count_array_elements(table: DataFrame) -> Column:
    """Count the values in a row's array columns, counting each struct field separately."""
    n_values = lit(0)
    for field in table.schema:
        if isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            values_per_element = (
                len(element_type) if isinstance(element_type, StructType) else 1
            )
            n_values += values_per_element * coalesce(
                array_size(quoted(field.name)), lit(0)
            )
    return n_values


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    row_count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialised lookup table with one row per key; ``how`` may be "left".

    The table's ``row_count_col`` holds the number of rows per key. A table with at most
    ``BROADCAST_KEYS`` keys and ``BROADCAST_VALUES`` array values is broadcast in full. Otherwise
    only the hot keys are broadcast: each has more than ``1 / HOT_KEYS`` of the rows, so there are
    fewer than ``HOT_KEYS`` of them. Only the remaining rows are shuffled, which avoids skew.
    """
    join_keys = list(join_keys)
    size_aggs = count("*"), F.sum(row_count_col), F.sum(_count_array_elements(table))
    n_keys, n_rows, n_array_values = table.agg(*size_aggs).first()
    if n_keys <= BROADCAST_KEYS and (n_array_values or 0) <= BROADCAST_VALUES:
        return rows.join(broadcast(table), join_keys, how)
    hot_lookup_df = table.filter(col(row_count_col) > n_rows / HOT_KEYS)
    non_skewed_df = rows.join(
        broadcast(hot_lookup_df.select(*join_keys)), join_keys, "left_anti"
    )
    return rows.join(broadcast(hot_lookup_df), join_keys).unionByName(
        non_skewed_df.join(table.hint("merge"), join_keys, how)
    )
