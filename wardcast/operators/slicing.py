"""Salted cogroup of arbitrarily large left-side groups with bounded right-side groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wardcast.runtime import broadcast_if_small, checkpoint, compute_partitions


def salted_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    bucket_size: int,
) -> DataFrame:
    """Apply ``func(left, right)`` per key, in salt buckets of about ``bucket_size`` left rows.

    A hot key is salted by ``row_id`` into as many buckets as needed, and only its right rows are
    replicated to each. Right rows with no matching left key are dropped before the cogroup shuffle.
    """
    salt_counts_df = left_df.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).alias("_slices")
    )
    salt_counts_df = broadcast_if_small(checkpoint(salt_counts_df))
    salted_df = left_df.join(salt_counts_df, list(keys)).withColumn(
        "_slice", pmod(xxhash64(lit("slice"), "row_id"), "_slices")
    )
    replicated_df = right_df.join(salt_counts_df, list(keys)).withColumn(
        "_slice", expr("explode(sequence(0L, _slices - 1))")
    )
    n_partitions = compute_partitions(left_df.sparkSession)
    left_groups, right_groups = (
        df.drop("_slices")
        .repartition(n_partitions, *keys, "_slice")
        .groupBy(*keys, "_slice")
        for df in (salted_df, replicated_df)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: func(left, right), schema
    )
