"""Partition a corpus with a k-d tree into equal-size shards that co-locate similar documents.

Each node is split along its widest metadata dimension at the byte-weighted median. All medians of
a level are found together by iteratively refining histograms over a table of sizes and coordinates,
so rows are never sorted or shuffled, and the texts are read once for the whole tree.

Each leaf is a shard, and a node's id is that of its first shard. Within a node, a row's split key
has three axes: its coordinate in the split dimension, a text hash and an id hash. The hashes break
ties when rows with the same coordinate or text would overflow a shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardcast.functions.arrays import to_matrix
from wardcast.functions.columns import quoted
from wardcast.llm.frames import staged, text_or_empty
from wardcast.operators.ordering import rank_at_random
from wardcast.runtime import SEED, create_local_dataframe

RECORD_OVERHEAD = 8
MAX_SHARDS = 1 << 20
HISTOGRAM_CELLS = 1 << 14
MIN_BINS = 8
# Hashes with this many bits are exactly representable as doubles.
HASH_BITS = 52
AXES = range(3)
ID_AXIS = 2


class KdSplit(NamedTuple):
    """A split that sends rows of node ``shard`` with key >= ``bound`` to node ``upper``."""

    shard: int
    dimension: int
    bound: list[float]
    upper: int


class _SplitSearch(NamedTuple):
    """Search state for a split at byte offset ``wanted`` among the rows in a key bounding box."""

    shard: int
    dimension: int
    upper: int
    wanted: float
    low: list[float]
    high: list[float]

    @property
    def axis(self) -> int | None:
        """The first axis on which the bounding box has nonzero width, if any."""
        return next((axis for axis in AXES if self.low[axis] < self.high[axis]), None)


def _hash_to_double(value: Column) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - HASH_BITS).cast("double")


def _to_coordinate(value: Column, kind: str) -> Column:
    """Convert a value to a finite double. Numbers are halved so differences cannot overflow."""
    if kind == "string":
        return _hash_to_double(value)
    if kind in ("date", "timestamp_ntz"):
        value = value.cast("timestamp")
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number / 2).otherwise(0.0)


def _build_points(
    documents: DataFrame, dimensions: Sequence[Column], *extra_columns: Column
) -> DataFrame:
    dtypes = [dtype for _, dtype in documents.select(*dimensions).dtypes]
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    return documents.select(
        *extra_columns,
        # The root is node 0. A literal would be constant-folded out of the first join key.
        least(size, lit(0)).cast("int").alias("shard"),
        size.alias("size"),
        array(*map(_to_coordinate, dimensions, dtypes)).alias("coordinates"),
        _hash_to_double(text_or_empty()).alias("text_hash"),
        _hash_to_double(col("doc_id")).alias("id_hash"),
    )


def _split_key() -> Column:
    return array(col("coordinates")[col("dimension")], "text_hash", "id_hash")


def _compute_bounding_boxes(
    points: DataFrame, group_keys: list[str], vector_column: str, num_dims: int
) -> tuple:
    """Return each group's shard, total bytes and per-component min and max, sorted by group key."""
    components = [col(vector_column)[i] for i in range(num_dims)]
    table = (
        points.groupBy(*group_keys)
        .agg(
            F.sum("size").alias("size"),
            array(*map(F.min, components)).alias("low"),
            array(*map(F.max, components)).alias("high"),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in group_keys])
    )
    shards = table["shard"].to_numpy()
    sizes = table["size"].to_numpy()
    return shards, sizes, to_matrix(table["low"]), to_matrix(table["high"])


def _compute_histograms(points: DataFrame, searches: list[_SplitSearch]) -> tuple:
    """Compute the sizes and bounding boxes of equal-width bins along each search's current axis."""
    boxes = create_local_dataframe(
        points.sparkSession,
        [(s.shard, s.dimension, s.axis, s.low, s.high) for s in searches],
        "shard int, dimension int, axis int, low array<double>, high array<double>",
    )
    key, low, high, axis = map(col, ["key", "low", "high", "axis"])
    candidates = points.join(broadcast(boxes), "shard").withColumn("key", _split_key())
    for i in AXES:
        candidates = candidates.filter(key[i].between(low[i], high[i]))
    num_bins = max(HISTOGRAM_CELLS // len(searches), MIN_BINS)
    bin_index = floor((key[axis] - low[axis]) / (high[axis] - low[axis]) * num_bins)
    return _compute_bounding_boxes(
        candidates.withColumn("bin", bin_index), ["shard", "bin"], "key", len(AXES)
    )


def _find_median_splits(
    points: DataFrame,
    searches: list[_SplitSearch],
    tolerance_bytes: float,
    max_row_bytes: int,
) -> list[KdSplit]:
    """Repeatedly narrow each search to its median bin until a bin edge is within tolerance."""
    splits = []
    while searches:
        shards, sizes, lows, highs = _compute_histograms(points, searches)
        pending, searches = searches, []
        for search in pending:
            start, end = np.searchsorted(shards, [search.shard, search.shard + 1])
            median_bin = start + np.searchsorted(
                np.cumsum(sizes[start : end - 1]), search.wanted
            )
            bytes_below = search.wanted - sizes[start:median_bin].sum()
            bytes_above = sizes[median_bin] - bytes_below
            search = search._replace(
                wanted=bytes_below,
                low=lows[median_bin].tolist(),
                high=highs[median_bin].tolist(),
            )
            max_error = (
                max(tolerance_bytes, max_row_bytes / 2)
                if search.axis == ID_AXIS
                else tolerance_bytes
            )
            if search.axis is not None and min(bytes_below, bytes_above) > max_error:
                searches.append(search)
            else:
                bound = (
                    lows[median_bin]
                    if bytes_below <= bytes_above
                    else highs[median_bin] + [0, 0, 1]
                )
                splits.append(
                    KdSplit(
                        search.shard, search.dimension, bound.tolist(), search.upper
                    )
                )
    return splits


def _descend(points: DataFrame, splits: list[KdSplit]) -> DataFrame:
    schema = "shard int, dimension int, bound array<double>, upper int"
    level = broadcast(create_local_dataframe(points.sparkSession, splits, schema))
    shard = when(_split_key() >= col("bound"), col("upper")).otherwise(col("shard"))
    return (
        points.join(level, "shard", "left")
        .withColumn("shard", shard)
        .select(*points.columns)
    )


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that assigns documents to shards, stored as a list of splits per level."""

    dimensions: list[Column]
    shards: int
    levels: list[list[KdSplit]]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        dimensions: Sequence[Column | str],
        target_bytes: int = 1 << 30,
        shards: int | None = None,
        tolerance: float = 0.002,
    ) -> KdTree:
        """Fit a tree with leaves of about ``target_bytes``, or with ``shards`` leaves if given.

        Requires ``doc_id`` and ``text`` columns. A row's size is the UTF-8 byte length of its text
        plus ``RECORD_OVERHEAD``. A leaf's size differs from the mean by at most ``tolerance`` times
        the mean or the largest row size, whichever is greater; duplicate rows stay together and
        count as one row. A node with an odd number of leaves is split at the matching quantile.
        Rows with identical text and coordinates are separated only when needed for balance. With
        too few rows, or none, some shards are empty. Other columns are ignored regardless of name.

        Dimensions can be numbers, dates, timestamps or strings; strings are hashed. Null and
        non-finite numbers are treated as 0. Ranges are normalised by those of the whole corpus.
        """
        dimensions = [col(dim) if isinstance(dim, str) else dim for dim in dimensions]
        points = staged(_build_points(documents, dimensions))
        total_bytes, max_row_bytes = points.agg(F.sum("size"), F.max("size")).first()
        shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
        if shards > MAX_SHARDS:
            raise ValueError(
                f"{shards} shards are more than {MAX_SHARDS}; raise the target bytes"
            )

        levels = []
        leaf_counts = {0: shards}
        global_ranges = None
        for _ in range((shards - 1).bit_length() if total_bytes else 0):
            if levels:
                points = staged(_descend(points, levels[-1]))
            nodes, sizes, lows, highs = _compute_bounding_boxes(
                points, ["shard"], "coordinates", len(dimensions)
            )
            if global_ranges is None:
                global_ranges = np.where(highs[0] > lows[0], highs[0] - lows[0], 1)
            searches = []
            for node, node_offset, low, high in zip(
                nodes.tolist(), sizes.cumsum() - sizes, lows, highs
            ):
                if (count := leaf_counts[node]) > 1:
                    split_dim = int(np.argmax((high - low) / global_ranges))
                    upper = node + count // 2
                    leaf_counts |= {node: count // 2, upper: count - count // 2}
                    box = [low[split_dim], 0.0, 0.0], [
                        high[split_dim],
                        2.0**HASH_BITS,
                        2.0**HASH_BITS,
                    ]
                    target_offset = total_bytes * upper / shards - node_offset
                    searches.append(
                        _SplitSearch(node, split_dim, upper, target_offset, *box)
                    )
            levels.append(
                _find_median_splits(
                    points,
                    searches,
                    tolerance * total_bytes / shards / 2,
                    max_row_bytes,
                )
            )
        return cls(dimensions, shards, levels)

    def _placed(
        self, documents: DataFrame, columns: Sequence[Column | str]
    ) -> DataFrame:
        points = _build_points(
            documents, self.dimensions, struct(*columns).alias("row")
        )
        for splits in self.levels:
            points = _descend(points, splits)
        return points

    def manifest(
        self,
        documents: DataFrame,
        columns: Sequence[Column | str] = ("doc_id",),
        seed: int = SEED,
    ) -> DataFrame:
        """Return the given columns of every row, plus its ``size``, ``shard`` and ``slot``.

        ``slot`` is a contiguous zero-based index within the shard, in a reproducible random order.
        """
        assigned = self._placed(documents, columns).withColumnRenamed(
            "id_hash", "row_id"
        )
        projected = staged(assigned.select("row", "row_id", "size", "shard"))
        ranked = rank_at_random(projected, ["shard"], "slot", seed)
        return ranked.select("row.*", "size", "shard", col("rank").alias("slot"))

    def write(self, documents: DataFrame, path: str) -> None:
        """Write all columns to a new Parquet table partitioned by ``shard``.

        Any existing ``shard`` column is replaced.
        """
        columns = [quoted(name) for name in documents.drop("shard").columns]
        sharded = self._placed(documents, columns).select("row.*", "shard")
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
