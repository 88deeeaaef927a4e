"""Partition feature space into cells to prune the candidates in a nearest-neighbour search.

The cells are the leaves of a k-d tree. Each split has a third branch for missing values, so the
distance to a split threshold remains a valid lower bound even for incomplete rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, expr, lit

from wardcast.functions.arrays import index_within_run, to_matrix
from wardcast.functions.columns import random_fraction
from wardcast.runtime import create_local_dataframe

LOW, HIGH, MISSING = BRANCHES = np.arange(3)
# Cell n has children 3n + 1 to 3n + 3, whose IDs must fit in 64 bits.
LAST_SPLITTABLE_CELL = 2**61
# Size limits for the broadcast tree and for the sample that each task uses to plan splits.
MAX_SPLITS = 1_000_000
PLANNING_ROWS = 100_000
PLANNING_ROWS_PER_CELL = 32
PLANNING_PASSES = 4
SPLITS_SCHEMA = "cell long, column long, cut double"


@dataclass(frozen=True)
class CellTree:
    """A k-d tree stored as parallel node arrays, sorted by ``cell`` ID.

    Leaves have ``column`` -1. ``lower`` and ``upper`` are the bounds that a node's ancestors impose
    on its split column. ``size`` is the row count of the node's subtree.
    """

    cell: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    size: np.ndarray | None = None

    @classmethod
    def from_splits(cls, splits: list[tuple[int, int, float]]) -> CellTree:
        """Build the tree from (cell, column, cut) tuples."""
        parents = np.array([split[0] for split in splits], np.int64)
        cell = np.union1d([0], 3 * parents[:, None] + 1 + BRANCHES)
        column = np.full(len(cell), -1)
        cut = np.zeros(len(cell))
        column[cell.searchsorted(parents)] = [split[1] for split in splits]
        cut[cell.searchsorted(parents)] = [split[2] for split in splits]

        lower = np.full(len(cell), -np.inf)
        upper = np.full(len(cell), np.inf)
        current = cell
        while current.any():
            parent, branch = np.divmod(np.maximum(current - 1, 0), 3)
            parent_idx = cell.searchsorted(parent)
            same_column = (current > 0) & (column[parent_idx] == column)
            np.minimum(
                upper, cut[parent_idx], out=upper, where=same_column & (branch == LOW)
            )
            np.maximum(
                lower, cut[parent_idx], out=lower, where=same_column & (branch == HIGH)
            )
            current = parent
        return cls(cell, column, cut, cell.searchsorted(3 * cell + 1), lower, upper)

    def with_sizes(self, leaf_sizes: dict[int, int]) -> CellTree:
        """Return a copy with the row counts of non-empty leaves rolled up to their ancestors."""
        size = np.zeros(len(self.cell), np.int64)
        cell_ids, counts = np.array(list(leaf_sizes.items())).T
        while len(cell_ids):
            np.add.at(size, self.cell.searchsorted(cell_ids), counts)
            cell_ids, counts = (cell_ids[cell_ids > 0] - 1) // 3, counts[cell_ids > 0]
        return replace(self, size=size)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf cell containing each point."""
        node = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.column[node] >= 0)):
            current = node[active]
            value = points[active, self.column[current]]
            node[active] = self.first_child[current] + _branch_index(
                value, self.cut[current]
            )
        return self.cell[node]

    def reachable(
        self, points: np.ndarray, sq_radius: np.ndarray, max_cells: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with the cells that may contain a row within its search radius.

        ``sq_radius`` is a sum of squared differences. ``max_cells`` limits each point to its
        closest cells. Returns point indexes in ascending order and the matching cell IDs.
        """
        point = np.arange(len(points))
        node = np.zeros_like(point)
        bound = np.zeros(len(points))
        while (self.column[node] >= 0).any():
            inner = self.column[node] >= 0
            value = points[point, self.column[node]]
            cut = self.cut[node]
            prev_offset = value - np.clip(value, self.lower[node], self.upper[node])
            far_bound = bound + ((value - cut) ** 2 - prev_offset**2)
            is_far = (
                np.column_stack([value > cut, value <= cut, ~inner]) & inner[:, None]
            )
            bounds = np.where(is_far, far_bound[:, None], bound[:, None])
            nodes = np.where(
                inner[:, None], self.first_child[node, None] + BRANCHES, node[:, None]
            )
            exists = (self.size[nodes] > 0) & (inner[:, None] | (BRANCHES == 0))
            in_range = exists & ~(bounds > sq_radius[point, None])
            point = point[in_range.nonzero()[0]]
            node = nodes[in_range]
            bound = bounds[in_range]
            if max_cells:
                order = np.lexsort((-self.size[node], bound, point))[
                    index_within_run(point) < max_cells
                ]
                point = point[order]
                node = node[order]
                bound = bound[order]
        return point, self.cell[node]


def _branch_index(values: np.ndarray, cut: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), MISSING, values > cut)


def _median_splits(cell: int, points: np.ndarray, limit: float) -> Iterator[dict]:
    """Split on the column with the largest spread until no cell exceeds ``limit`` sampled points."""
    if len(points) <= limit or cell > LAST_SPLITTABLE_CELL:
        return
    varying_cols = np.flatnonzero(np.fmax.reduce(points) > np.fmin.reduce(points))
    if not len(varying_cols):
        return
    medians = np.nanmedian(points[:, varying_cols], axis=0)
    best = np.nansum(np.abs(points[:, varying_cols] - medians), axis=0).argmax()
    values = points[:, varying_cols[best]]
    cut = min(medians[best], values[values < np.nanmax(values)].max())
    yield {"cell": cell, "column": int(varying_cols[best]), "cut": float(cut)}
    branches = _branch_index(values, cut)
    for branch in BRANCHES:
        yield from _median_splits(
            3 * cell + 1 + int(branch), points[branches == branch], limit
        )


def _plan_splits(sample: pa.Table, leaf_size: int) -> pa.Table:
    limit = max(
        leaf_size * sample["rate"][0].as_py(), min(leaf_size, PLANNING_ROWS_PER_CELL)
    )
    points = to_matrix(sample.sort_by("row_id")["features"])
    splits = _median_splits(sample["cell"][0].as_py(), points, limit)
    schema = pa.schema({"cell": pa.int64(), "column": pa.int64(), "cut": pa.float64()})
    return pa.Table.from_pylist(list(splits), schema)


def assign_cell(
    spark: SparkSession, tree: CellTree, points: Column | str = "features"
) -> Column:
    """Return a column with the ID of the cell containing each point."""
    broadcast_tree = spark.sparkContext.broadcast(tree)

    @arrow_udf("long")
    def find_cell(features: pa.Array) -> pa.Array:
        return pa.array(broadcast_tree.value.home(to_matrix(features)))

    # Spark null-checks a nullable join key first, which would rerun the UDF in a second worker.
    return coalesce(find_cell(points), lit(0))


def partition_space(
    df: DataFrame, n_rows: int, leaf_size: int
) -> tuple[CellTree, DataFrame]:
    """Build a k-d tree whose cells hold up to about ``leaf_size`` rows.

    Each pass samples the cells that are still oversized, and one task per cell plans further
    splits. Returns the tree with its row counts, and ``df`` with a ``cell`` column.
    """
    spark = df.sparkSession
    leaf_size = max(leaf_size, 4 * n_rows // MAX_SPLITS)
    splits, sizes = [], {0: n_rows}
    tree = CellTree.from_splits(splits)
    assigned_df = df.withColumn("cell", expr("0L"))
    for _ in range(PLANNING_PASSES):
        oversized = {cell: size for cell, size in sizes.items() if size > 2 * leaf_size}
        if not oversized:
            break
        rates = [
            (cell, min(1.0, PLANNING_ROWS / size)) for cell, size in oversized.items()
        ]
        new_splits = (
            assigned_df.join(
                broadcast(
                    create_local_dataframe(spark, rates, "cell long, rate double")
                ),
                "cell",
            )
            .filter(random_fraction("row_id", "cells", 0) < col("rate"))
            .select("cell", "rate", "row_id", "features")
            .groupBy("cell")
            .applyInArrow(lambda sample: _plan_splits(sample, leaf_size), SPLITS_SCHEMA)
            .orderBy("cell")
            .take(MAX_SPLITS - len(splits))
        )
        if not new_splits:
            break
        splits += new_splits
        tree = CellTree.from_splits(splits)
        assigned_df = df.withColumn("cell", assign_cell(spark, tree))
        sizes = dict(assigned_df.groupBy("cell").count().collect())
    return tree.with_sizes(sizes), assigned_df
