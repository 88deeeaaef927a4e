"""Grow the top levels of trees, where nodes have too many rows for a single task.

Each round aggregates rows by tree, node, feature and bin. A bin's class counts give an upper bound
on the gain of any split inside it. Only bins that could match the best split at a bin boundary are
then aggregated by distinct value (Alsabti et al., 1998), so binning saves work without changing
the chosen split.

All trees share one copy of the training blocks, and only counts are shuffled. The splits are
broadcast; there is one per node that is too large for a task. The result is a list of split
tables, one per level, which are joined to rows to route them down the trees.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardcast.models.cuts import ValueSketch, to_bins
from wardcast.models.subtrees import GrowthRule, feature_order
from wardcast.models.training import (
    Block,
    Sample,
    TrainingSet,
    parts_per_task,
    deserialize_blocks,
)
from wardcast.models.trees import (
    LEAF,
    NODE,
    POSITION_BITS,
    Trees,
    child_keys,
    node_position,
)
from wardcast.operators.ordering import BUCKET, running_sums
from wardcast.operators.tiles import iter_rows, serialize_row, deserialize_field
from wardcast.runtime import broadcast_if_small, checkpoint, task_slots

BINS = 128
NODE_KEYS = ["grove", "node"]
# Target number of feature values per batch of concatenated blocks.
SHEET_VALUES = 1 << 20
# Stop adding trees to a round once it has this many nodes to split.
ROUND_NODES = 4096
BATCH_NODES = 64
# ``failures`` counts the candidate feature subsets that were entirely constant within a node.
TOP = np.dtype([*NODE.descr, ("positives", "<i8"), ("failures", "<i4")])


class BinnedBatch(NamedTuple):
    """A batch of blocks in columnar layout. Each cell is encoded as ``2 * bin + label``."""

    blocks: list[Block]
    labels: np.ndarray
    columns: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, blocks: Sequence[Block], cuts: np.ndarray) -> BinnedBatch:
        """Concatenate the blocks and bin their feature values."""
        x = np.concatenate([block.features for block in blocks])
        labels = np.concatenate([block.labels for block in blocks]).astype(np.uint8)
        block_metadata = [replace(block, features=None) for block in blocks]
        return cls(block_metadata, labels, x.T.copy(), 2 * to_bins(x, cuts) + labels)


class NodeRows(NamedTuple):
    """The rows of a binned batch that reach a node, with their sample weights for its tree."""

    node: int
    sheet: BinnedBatch
    rows: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TopTrees:
    """The top levels of ``trees`` trees per weight function, stored as sorted ``TOP`` records.

    The high bits of a node's key hold its tree ID (``grove``). A node's ID is its index in ``nodes``.
    """

    sheets: DataFrame
    weighings: Sequence[Callable[[Block], np.ndarray]]
    trees: int
    nodes: np.ndarray

    def map_cases(
        self,
        wanted: np.ndarray,
        func: Callable[[Iterator[NodeRows]], Iterator],
        schema: str,
    ) -> DataFrame:
        """Route rows to the ``wanted`` leaves and map them to Arrow batches with ``func``."""
        on_path = np.zeros(len(self.nodes), bool)
        top_trees = Trees.from_nodes(self.nodes)
        on_path[wanted] = True
        for internal in reversed(top_trees.levels()):
            on_path[internal] = (
                on_path[top_trees.left[internal]] | on_path[top_trees.right[internal]]
            )
        sc = self.sheets.sparkSession.sparkContext
        broadcast_state = sc.broadcast((top_trees, on_path, self.weighings, self.trees))

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[NodeRows]:
            for row in iter_rows(batches):
                yield from _iter_node_rows(
                    deserialize_field(row["sheet"]), *broadcast_state.value
                )

        return self.sheets.mapInArrow(lambda batches: func(route_rows(batches)), schema)

    def levels(self) -> list[DataFrame]:
        """Return one split table per level, for use with ``route_to_frontier``."""
        tables = []
        for internal in Trees.from_nodes(self.nodes).levels():
            keys = self.nodes["key"][internal]
            splits = {
                name: self.nodes[name][internal] for name in ("feature", "threshold")
            }
            tables.append(
                pa.table(
                    {"grove": keys >> POSITION_BITS, "node": node_position(keys)}
                    | splits
                )
            )
        return list(map(self.sheets.sparkSession.createDataFrame, tables))


def _iter_node_rows(
    sheet: BinnedBatch,
    top_trees: Trees,
    on_path: np.ndarray,
    weight_fns: Sequence[Callable],
    trees: int,
) -> Iterator[NodeRows]:
    for fit, tree_ids in groupby(
        np.flatnonzero(on_path[top_trees.roots]), lambda tree_id: tree_id // trees
    ):
        block_weights = [
            np.atleast_2d(weight_fns[fit](block)).astype(np.int8)
            for block in sheet.blocks
        ]
        for tree_id in tree_ids:
            weights = np.concatenate([w[tree_id % trees] for w in block_weights])
            stack = [(top_trees.roots[tree_id], np.flatnonzero(weights > 0))]
            while stack:
                node, rows = stack.pop()
                if not len(rows):
                    continue
                if top_trees.feature[node] == LEAF:
                    yield NodeRows(int(node), sheet, rows, weights.take(rows))
                    continue
                is_right = (
                    sheet.columns[top_trees.feature[node]].take(rows)
                    > top_trees.threshold[node]
                )
                branches = (top_trees.left[node], ~is_right), (
                    top_trees.right[node],
                    is_right,
                )
                stack += [
                    (child, rows.compress(mask))
                    for child, mask in branches
                    if on_path[child]
                ]


def route_to_frontier(
    rows: DataFrame, split_tables: Iterable[DataFrame] = ()
) -> DataFrame:
    """Add a ``node`` column with the frontier node each row reaches in its tree (``grove``)."""
    rows = rows.withColumn("node", expr("1L"))
    for splits in split_tables:
        rows = _apply_splits(rows, splits)
    return rows


def _apply_splits(rows: DataFrame, splits: DataFrame) -> DataFrame:
    splits = splits.selectExpr(
        *NODE_KEYS, "feature AS _feature", "threshold AS _threshold"
    )
    child = expr("coalesce(2 * node + int(features[_feature] > _threshold), node)")
    routed_df = rows.join(broadcast_if_small(splits), NODE_KEYS, "left").withColumn(
        "node", child
    )
    return routed_df.drop("_feature", "_threshold")


def grow_top_trees(
    train: TrainingSet,
    weight_fns: Sequence[Callable[[Block], np.ndarray]],
    trees: int,
    rule: GrowthRule,
    subtree_rows: int,
    seed: int,
) -> TopTrees:
    """Grow the trees until every splittable leaf has at most ``subtree_rows`` rows.

    Each weight function returns a block's sample weights for each of its ``trees`` trees. A large
    node that cannot be split, such as one containing only duplicate rows, remains a leaf.
    """
    pilot = np.sort(train.pilot(Sample()), axis=0)
    top_trees = _init_roots(
        _build_binned_batches(train, ValueSketch.of(pilot).cut_points(BINS)),
        weight_fns,
        trees,
    )
    while len(
        active_ids := _splittable_nodes(
            top_trees.nodes, rule, train.n_features, subtree_rows
        )
    ):
        active_nodes = top_trees.nodes[active_ids]
        orders = feature_order(
            active_nodes["key"] % (trees << POSITION_BITS), train.n_features, seed
        )
        # If a node's candidate features were all constant, retry with the next subset.
        candidate_features = {
            node: order[start : start + rule.offered].tolist()
            for node, order, start in zip(
                active_ids.tolist(), orders, active_nodes["failures"] * rule.offered
            )
        }
        splits = _best_splits(
            _value_counts(
                top_trees, _find_candidate_bins(top_trees, candidate_features), pilot
            )
        )
        top_trees = replace(
            top_trees, nodes=_with_splits(top_trees.nodes, active_ids, splits.toArrow())
        )
    return top_trees


def _build_binned_batches(train: TrainingSet, cuts: np.ndarray) -> DataFrame:
    blocks_per_batch = max(
        SHEET_VALUES * train.n_blocks // (train.n_rows * train.n_features), 1
    )

    def bin_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in batched(
            (block for *_, block in deserialize_blocks(batches)), blocks_per_batch
        ):
            yield serialize_row(sheet=BinnedBatch.of(blocks, cuts))

    blocks = train.blocks(
        train.n_blocks, for_resampling=True, span=parts_per_task(train.n_blocks)
    )
    return checkpoint(blocks.mapInArrow(bin_blocks, "sheet binary"))


def _make_leaves(
    keys: np.ndarray, cover: np.ndarray | int, positives: np.ndarray | int
) -> np.ndarray:
    nodes = np.zeros(len(keys), TOP)
    nodes["key"], nodes["feature"], nodes["positives"] = keys, LEAF, positives
    nodes["cover"], nodes["value"] = cover, positives / np.maximum(cover, 1)
    return nodes


def _init_roots(
    binned_df: DataFrame, weight_fns: Sequence[Callable], trees: int
) -> TopTrees:
    def sum_weights(row_groups: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        cover, positives = np.zeros((2, len(tree_ids)), np.int64)
        for node, sheet, rows, weights in row_groups:
            cover[node] += weights.sum()
            positives[node] += (weights * sheet.labels.take(rows)).sum()
        yield pa.record_batch(
            {"node": tree_ids, "cover": cover, "positives": positives}
        )

    tree_ids = np.arange(len(weight_fns) * trees)
    keys = tree_ids << POSITION_BITS | 1
    top_trees = TopTrees(binned_df, weight_fns, trees, _make_leaves(keys, 0, 0))
    partial_sums = top_trees.map_cases(
        tree_ids, sum_weights, "node long, cover long, positives long"
    )
    totals = np.array(
        sorted(partial_sums.groupBy("node").sum("cover", "positives").collect())
    )
    return replace(top_trees, nodes=_make_leaves(keys, *totals.T[1:]))


def _splittable_nodes(
    nodes: np.ndarray, rule: GrowthRule, n_features: int, rows: int
) -> np.ndarray:
    """Return the IDs of the nodes to try splitting in the next round."""
    is_active = (nodes["feature"] == LEAF) & (
        nodes["cover"] >= max(rows + 1, rule.min_split)
    )
    is_active &= (0 < nodes["positives"]) & (nodes["positives"] < nodes["cover"])
    is_active &= nodes["failures"] * rule.offered < n_features
    active_ids = np.flatnonzero(
        is_active & (node_position(nodes["key"]) < 1 << rule.depth)
    )
    tree_ids = nodes["key"][active_ids] >> POSITION_BITS
    return active_ids[tree_ids <= tree_ids[:ROUND_NODES].max(initial=0)]


def _find_candidate_bins(
    top_trees: TopTrees, candidate_features: dict[int, list[int]]
) -> dict[int, list[tuple]]:
    """Aggregate each node's histogram and select its bins with ``_select_node_candidates``."""
    spark = top_trees.sheets.sparkSession

    def build_sparse_histogram(
        node: int, sheet: BinnedBatch, rows: np.ndarray, weights: np.ndarray
    ) -> dict:
        float_weights = weights.astype(float)
        cells = (sheet.cells[i].take(rows) for i in candidate_features[node])
        counts = np.concatenate(
            [np.bincount(column, float_weights, 2 * BINS) for column in cells]
        )
        nonzero = np.flatnonzero(counts)
        sparse = nonzero, counts[nonzero]
        downcast = [
            array.astype(np.min_scalar_type(int(array.max()))) for array in sparse
        ]
        return {"node": node, "counts": pickle.dumps(downcast)}

    def build_histograms(row_groups: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        for batch in batched(
            (build_sparse_histogram(*group) for group in row_groups), BATCH_NODES
        ):
            yield pa.RecordBatch.from_pylist(batch)

    def merge_and_select_bins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for row in iter_rows(batches):
            if (node := row["node"].as_py()) not in histograms:
                histograms[node] = np.zeros(
                    (len(candidate_features[node]), BINS, 2), np.int64
                )
            nonzero, counts = deserialize_field(row["counts"])
            histograms[node].ravel()[nonzero] += counts
        for node, histogram in histograms.items():
            yield serialize_row(
                node=node,
                bins=_select_node_candidates(histogram, candidate_features[node]),
            )

    counts = top_trees.map_cases(
        np.array(list(candidate_features)), build_histograms, "node long, counts binary"
    )
    candidates_df = counts.repartition(
        min(len(candidate_features), task_slots(spark)), "node"
    ).mapInArrow(merge_and_select_bins, "node long, bins binary")
    return {row.node: pickle.loads(row.bins) for row in candidates_df.collect()}


def _select_node_candidates(histogram: np.ndarray, features: list[int]) -> list[tuple]:
    """Return the slots, features and bins that may contain or border a node's best split.

    Each selected bin includes the cumulative row and positive counts of the pruned bins before it.
    """
    rows = histogram.sum(axis=2)
    positives = histogram[..., 1]
    rows_before = rows.cumsum(axis=1) - rows
    positives_before = positives.cumsum(axis=1) - positives

    def score_split(
        extra_rows: np.ndarray | int, extra_positives: np.ndarray | int
    ) -> np.ndarray:
        left_rows = rows_before + extra_rows
        left_positives = (positives_before + extra_positives).astype(float)
        child_stats = (left_rows, left_positives), (
            rows[0].sum() - left_rows,
            positives[0].sum() - left_positives,
        )
        return sum(
            n_positives**2 / np.maximum(n_rows, 1)
            for n_rows, n_positives in child_stats
        )

    # The score is convex, so it peaks where all of a bin's positives or negatives come first.
    corner_scores = [
        score_split(rows, positives),
        score_split(0, 0),
        score_split(positives, positives),
        score_split(rows - positives, 0),
    ]
    is_candidate = (rows > 0) & (
        np.max(corner_scores, axis=0) >= corner_scores[0].max() * (1 - 1e-12)
    )
    skipped = (np.stack([rows, positives], axis=2) * ~is_candidate[..., None]).cumsum(
        axis=1
    )
    return [
        (slot, features[slot], np.flatnonzero(mask), skipped[slot, mask])
        for slot, mask in enumerate(is_candidate)
        if mask.any()
    ]


def _value_counts(
    top_trees: TopTrees, candidate_bins: dict[int, list], pilot: np.ndarray
) -> DataFrame:
    """Count the ``rows`` and positives (``hits``) for each distinct value in the candidate bins.

    The sorted ``pilot`` sample range-partitions each bin into buckets, so no task sorts a whole bin.
    """
    node_stats = (
        top_trees.nodes["cover"].astype(np.int64),
        top_trees.nodes["positives"].copy(),
    )
    broadcast_state = top_trees.sheets.sparkSession.sparkContext.broadcast(
        (candidate_bins, pilot.T.copy(), *node_stats)
    )
    keys = [
        "node",
        "slot",
        "feature",
        "cover",
        "positives",
        "rows_skipped",
        "hits_skipped",
        BUCKET,
    ]

    def count_feature_values(
        node: int, sheet: BinnedBatch, rows: np.ndarray, weights: np.ndarray
    ) -> Iterator:
        candidates, bucket_edges, cover, positives = broadcast_state.value
        for slot, feature, bins, skipped in candidates[node]:
            bin_positions = np.full(BINS, -1, np.int8)
            bin_positions[bins] = np.arange(len(bins))
            cells = sheet.cells[feature].take(rows)
            selected = np.flatnonzero(bin_positions.take(cells >> 1) >= 0)
            values = sheet.columns[feature].take(rows[selected])
            values, first_idx, inverse = np.unique(
                values, return_index=True, return_inverse=True
            )
            metadata = node, slot, feature, cover[node], positives[node]
            row_stats = weights[selected], weights[selected] * (cells[selected] & 1)
            yield (
                *(np.full(len(values), field) for field in metadata),
                *skipped[bin_positions[cells[selected[first_idx]] >> 1]].T,
                bucket_edges[feature].searchsorted(values),
                *(np.bincount(inverse, stat).astype(np.int64) for stat in row_stats),
                values,
            )

    def build_count_batches(row_groups: Iterator[NodeRows]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            counts for group in row_groups for counts in count_feature_values(*group)
        )
        for batch in batched(partial_counts, BATCH_NODES):
            columns = list(map(np.concatenate, zip(*batch)))
            yield pa.record_batch(columns, [*keys, "rows", "hits", "value"])

    schema = (
        "".join(f"{name} long, " for name in keys)
        + "rows long, hits long, value double"
    )
    return (
        top_trees.map_cases(np.array(list(candidate_bins)), build_count_batches, schema)
        .groupBy(*keys, "value")
        .agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    )


def _best_splits(counts: DataFrame) -> DataFrame:
    """Return each node's best split, breaking ties by candidate feature order, then lowest value.

    The score (``worth``) is the sum of positives^2 / rows over both children, and increases as
    impurity decreases. The bins on both sides of a best split are candidates, so the next value
    after the split is always present in ``counts``.
    """
    value = col("value")
    midpoint_sql = "value / 2 + following / 2"
    split_exprs = {
        "left_rows": "rows_skipped + rows_running",
        "left_hits": "hits_skipped + hits_running",
        "threshold": f"IF(value <= {midpoint_sql} AND {midpoint_sql} < following, {midpoint_sql}, value)",
    }
    child_exprs = [
        ("left_rows", "left_hits"),
        ("cover - left_rows", "positives - left_hits"),
    ]
    score_sql = " + ".join(
        f"double({positives}) * ({positives}) / greatest({rows}, 1)"
        for rows, positives in child_exprs
    )
    split_sql = """struct(feature, threshold, left_rows, left_hits,
        greatest(worth - double(positives) * positives / cover, 0) AS gain)"""
    return (
        running_sums(counts, ["node", "slot"], value, ["rows", "hits"], peek=value)
        .filter("following IS NOT NULL")
        .withColumns({name: expr(sql) for name, sql in split_exprs.items()})
        .withColumn("worth", expr(score_sql))
        .groupBy("node")
        .agg(expr(f"max_by({split_sql}, (worth, -slot, -value)) AS best"))
        .select("node", "best.*")
    )


def _with_splits(
    nodes: np.ndarray, active_ids: np.ndarray, splits: pa.Table
) -> np.ndarray:
    """Add two children to each split node and increment ``failures`` for the other active nodes."""
    nodes, parents = nodes.copy(), splits["node"].to_numpy()
    nodes["failures"][np.setdiff1d(active_ids, parents)] += 1
    for name in ("feature", "threshold", "gain"):
        nodes[name][parents] = splits[name].to_numpy()
    left_stats = {
        "cover": splits["left_rows"].to_numpy(),
        "positives": splits["left_hits"].to_numpy(),
    }
    child_stats = [
        np.column_stack([left, nodes[name][parents] - left])
        for name, left in left_stats.items()
    ]
    children = _make_leaves(
        child_keys(nodes["key"][parents]), *map(np.ravel, child_stats)
    )
    nodes = np.concatenate([nodes, children])
    return nodes[nodes["key"].argsort()]
