"""Running sums and ranks within arbitrarily large groups.

A window partitioned by model or by class would sort most of a table in one task. Instead, the sort
key is range-partitioned into buckets, each bucket is summed independently, and one offset row per
bucket carries the total of the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    when,
)

from wardcast.functions.columns import random_bits
from wardcast.runtime import shuffle_partitions

BUCKET = "_bucket"
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 1 << 16
TIE_TOLERANCE = 1e-12


def bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets to use for a sort key."""
    return min(BUCKETS_PER_PARTITION * shuffle_partitions(spark), MAX_BUCKETS)


def with_range_buckets(
    rows: DataFrame, order: Column, like: DataFrame | None = None
) -> DataFrame:
    """Assign rows to roughly equal-sized range buckets, ascending by the numeric ``order``.

    The boundaries are quantiles of ``like``, which defaults to ``rows``. They only affect load
    balancing: running sums are the same for any boundaries.
    """
    # Import lazily: executors also load this module, and MLlib takes seconds to import.
    from pyspark.ml.feature import Bucketizer

    n_buckets = bucket_count(rows.sparkSession)
    probabilities = expr(
        f"from_json('{[i / n_buckets for i in range(1, n_buckets)]}', 'array<double>')"
    )
    quantiles = percentile_approx(order.cast("double"), probabilities, 4 * n_buckets)
    boundaries = (rows if like is None else like).agg(quantiles).first()[0] or []
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol=BUCKET)
    # Adding zero keeps -0.0 and 0.0, which sort as equal, in one bucket.
    return bucketizer.transform(rows.withColumn("_place", order + 0.0)).drop("_place")


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    sum_cols: Sequence[str],
    peek: Column | None = None,
) -> DataFrame:
    """Add per-group ``<col>_running`` and ``<col>_total`` for ``sum_cols``, in ascending ``order``.

    ``rows`` must have a ``BUCKET`` column that is non-decreasing in ``order``, and ``order`` must
    not be null. If ``peek`` is given, ``following`` holds its value in the group's next row.
    """
    rows = rows.withColumn("_order", order)
    # This window covers one summary row per bucket, so its size does not depend on the data.
    summary_window = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = Window.partitionBy(BUCKET, *keys).orderBy("_order")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    bucket_aggs = [F.sum(name).alias(name) for name in sum_cols]
    offset_cols = {name: F.sum(name).over(preceding_window) for name in sum_cols}
    offset_cols |= {
        f"{name}_total": F.sum(name).over(total_window) for name in sum_cols
    }
    output_cols = {
        f"{name}_running": F.sum(name).over(running_window) for name in sum_cols
    }
    output_cols |= {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    if peek is not None:
        bucket_aggs.append(min_by(peek, "_order").alias("following"))
        offset_cols["following"] = lead("following").over(summary_window)
        next_bucket_value = first("following").over(running_window)
        output_cols["following"] = coalesce(
            lead(peek).over(bucket_window), next_bucket_value
        )

    # An offset row has a null sort key, so it sorts first in its bucket.
    offsets_df = rows.groupBy(BUCKET, *keys).agg(*bucket_aggs).withColumns(offset_cols)
    return (
        rows.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(output_cols)
        .filter(col("_order").isNotNull())
        .drop("_order", BUCKET)
    )


def _rank_bucketed(
    bucketed_df: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    counts_df = running_sums(
        bucketed_df.withColumn("_one", lit(1)), keys, order, ["_one"]
    )
    rank_cols = {"rank": col("_one_running") - 1, "group_size": col("_one_total")}
    return counts_df.withColumns(rank_cols).drop("_one", "_one_running", "_one_total")


def rank_by_id(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` by ascending ``row_id`` within each group."""
    return _rank_bucketed(with_range_buckets(rows, col("row_id")), keys, col("row_id"))


def rank_at_random(
    rows: DataFrame, keys: Sequence[str], purpose: str, seed: int
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` in reproducible random order within each group."""
    bits = random_bits("row_id", purpose, seed)
    leading_bits = shiftright(bits, 64 - bucket_count(rows.sparkSession).bit_length())
    order = struct(bits.alias("bits"), "row_id")
    return _rank_bucketed(rows.withColumn(BUCKET, leading_bits), keys, order)


def rank_report(
    report_df: DataFrame,
    value: Column,
    tie_break_col: str,
    rank_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of a per-feature or per-model report from 1, by descending ``value``.

    Nulls come last. Values within ``TIE_TOLERANCE`` of each other are ordered by ``tie_break_col``,
    so rounding in a distributed sum cannot change the ranking.
    """
    group_window = Window.partitionBy(*keys)
    desc_window = group_window.orderBy(value.desc_nulls_last(), tie_break_col)
    is_tied_with_previous = lag(value).over(desc_window) - value <= TIE_TOLERANCE
    return (
        report_df.withColumn("_step", when(is_tied_with_previous, 0).otherwise(1))
        .withColumn("_tier", F.sum("_step").over(desc_window))
        .withColumn(
            rank_col, row_number().over(group_window.orderBy("_tier", tie_break_col))
        )
        .drop("_step", "_tier")
    )
