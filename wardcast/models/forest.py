"""Fully grown classification trees and random forests (Breiman, 2001).

Large nodes are split using distributed histograms (``crowns``), which produces the top tree. Once
a node is small enough, its rows are shuffled to one task that grows the remaining subtree
(``subtrees``), as in Panda et al., 2009. Both phases find the exact best split, so the tree does
not depend on where the handoff happens. Tree size scales with the data, so a forest is stored as
a DataFrame of subtrees, which are streamed over row partitions or joined to the rows for scoring.
It is converted to a broadcast model only if its measured size is small enough.

A tree group (the ``grove`` column) is a range of one fit's trees that are processed together: a
single tree if it needs a top tree, otherwise several that share one copy of the rows. Forests that
need no top tree and are trained only for evaluation, as in tuning and refitting, are scored in the
tasks that train them and are never stored.
"""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from wardcast.functions.arrays import iter_batch_slices, to_matrix
from wardcast.functions.columns import union_all
from wardcast.models import crowns
from wardcast.models.base import Classifier, Model, Trial
from wardcast.models.crowns import NODE_KEYS
from wardcast.models.cuts import ValueSketch
from wardcast.models.subtrees import MAX_SUBTREE_ROWS, GrowthRule, grow_subtrees
from wardcast.models.training import Block, Sample, TrainingSet, deserialize_blocks
from wardcast.models.trees import (
    LEAF,
    MAX_DEPTH,
    NODE,
    POSITION_BITS,
    SingleTreeModel,
    TreeModel,
    Trees,
    node_position,
    normalize_gains,
)
from wardcast.operators.slicing import salted_cogroup
from wardcast.operators.tiles import (
    repartition_round_robin,
    iter_rows,
    serialize_row,
    tiles,
    deserialize_field,
    partition_as_table,
)
from wardcast.runtime import SEED, checkpoint, compute_partitions, task_slots

SUBTREE_ROWS = 1 << 18
# Upper bounds on rows times trees per tree group, and on the size in bytes of a broadcast forest.
GROVE_CASES = 1 << 21
COMPACT_BYTES = 64 << 20
SLICE_ROWS = 100_000
# Up to this size, reading a tree group once per row slice is cheaper than shuffling the rows to it.
TILED_GROVE_BYTES = 128 << 20
BUNDLE_BYTES = 16 << 20
PIECES = "grove long, node long, nodes binary"
# Placeholder for a branch stored in another subtree. Its value is 0, so subtrees sum to the tree.
STUB = -2
# Fixed-point scale for leaf values. Summing integers makes the result independent of subtree order.
VOTE_UNIT = 2**48


@dataclass(frozen=True)
class _BaggedTrees(Classifier):
    """Base class for decision trees and random forests.

    Splitting stops when a node is pure, reaches ``depth`` (None for the maximum, 30) or has fewer
    than ``min_split`` rows. Nodes with at most ``subtree_rows`` rows are grown in a single task.
    Subclasses define the number of ``trees``.
    """

    depth: int | None = None
    min_split: int = 2
    seed: int = SEED
    subtree_rows: int = SUBTREE_ROWS

    def __post_init__(self) -> None:
        if (self.depth or 0) > MAX_DEPTH or self.subtree_rows > MAX_SUBTREE_ROWS:
            raise ValueError(
                f"depth is at most {MAX_DEPTH} and subtree_rows {MAX_SUBTREE_ROWS}"
            )

    @abstractmethod
    def _offered(self, n_features: int) -> int:
        """Return the number of candidate features per split."""

    @abstractmethod
    def _weigh(self, sample: Sample, trees: int, block: Block) -> np.ndarray:
        """Return the per-tree sample weights of the block's rows."""

    @property
    def _pruning(self) -> _PruningRule:
        return _PruningRule(
            self.trees, MAX_DEPTH if self.depth is None else self.depth, self.min_split
        )

    def fit(self, train: TrainingSet) -> Model:
        return self.fit_table(train).compact_if_small()

    def fit_table(self, train: TrainingSet) -> ForestTable:
        """Fit on all training rows and return a DataFrame-backed model, regardless of its size."""
        return self._grow(train, [Sample()], [self._pruning])

    @classmethod
    def score_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> DataFrame:
        """Grow one forest per sample and score each trial with a pruned variant of it."""
        grouped_trials = defaultdict(lambda: defaultdict(dict))
        for trial_id, trial in enumerate(trials):
            estimator = cls(
                seed=trial.settings.seed, subtree_rows=trial.settings.subtree_rows
            )
            grouped_trials[estimator][trial.sample][trial_id] = trial.settings._pruning

        def score_group(
            estimator: _BaggedTrees, variants: dict[Sample, dict[int, _PruningRule]]
        ) -> DataFrame:
            if train.n_rows <= estimator.subtree_rows:
                return _aggregate_votes(
                    estimator._vote_in_place(train, variants), ["row_id", "label"]
                )
            pruning_rules = [
                pruning for rules in variants.values() for pruning in rules.values()
            ]
            forest = estimator._grow(train, list(variants), pruning_rules)
            held_out = lit([sample.held_out for sample in variants]).cast("array<int>")
            exploded_df = train.rows.select(
                "*", posexplode(held_out).alias("fit", "held_out")
            )
            eval_df = exploded_df.filter("held_out IS NULL OR held_out = fold").drop(
                "held_out", "fold"
            )
            return forest.score_variants(eval_df, list(variants.values()))

        scored_df = union_all(score_group(*group) for group in grouped_trials.items())
        return scored_df.select("trial", "label", "score", "prediction")

    def _covering(
        self, pruning_rules: Collection[_PruningRule], n_features: int
    ) -> tuple[int, GrowthRule]:
        """Return the tree count and growth rule of a forest that covers every pruning rule."""
        rule = GrowthRule(
            max(pruning.depth for pruning in pruning_rules),
            min(pruning.min_split for pruning in pruning_rules),
            self._offered(n_features),
        )
        return max(pruning.trees for pruning in pruning_rules), rule

    def _vote_in_place(
        self, train: TrainingSet, variants: dict[Sample, dict[int, _PruningRule]]
    ) -> DataFrame:
        """Train and score forest shards in the same task, assigning them to lanes round-robin.

        Each lane draws its bootstrap samples from one copy of the rows, so shuffle size does not
        grow with the number of trees.
        """
        n_partitions = compute_partitions(train.spark)
        max_trees = max(
            pruning.trees for rules in variants.values() for pruning in rules.values()
        )
        n_shards = min(ceil(n_partitions / len(variants)), max_trees)
        shards = [
            (*fit, slice(i, None, n_shards))
            for fit in variants.items()
            for i in range(n_shards)
        ]
        lanes = min(len(shards), n_partitions)

        def train_and_score(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lane, lane_entries in groupby(
                deserialize_blocks(batches), itemgetter(1)
            ):
                blocks = [block for *_, block in lane_entries]
                for shard in shards[lane::lanes]:
                    yield from self._ballots(blocks, *shard)

        return (
            train.blocks(train.n_blocks, for_resampling=True)
            .withColumn("lane", expr(f"explode(sequence(0, {lanes - 1}))"))
            .repartitionById(lanes, "lane")
            .mapInArrow(
                train_and_score,
                "row_id long, label int, trial int, votes long, voters long",
            )
        )

    def _ballots(
        self,
        blocks: list[Block],
        sample: Sample,
        variants: dict[int, _PruningRule],
        tree_slice: slice,
    ) -> Iterator[pa.RecordBatch]:
        """Grow a slice of a sample's trees in groups and sum their votes per evaluation row."""
        row_ids, labels, folds, x = (
            np.concatenate([getattr(block, name) for block in blocks])
            for name in ("row_ids", "labels", "folds", "features")
        )
        trees, rule = self._covering(variants.values(), x.shape[1])
        bags = (
            np.atleast_2d(self._weigh(sample, trees, block))[tree_slice]
            for block in blocks
        )
        weights = np.hstack([bag.astype(np.int8) for bag in bags])
        roots = np.arange(trees)[tree_slice] << POSITION_BITS | 1
        eval_idx = np.flatnonzero(
            (folds == sample.held_out) | (sample.held_out is None)
        )
        totals = defaultdict(lambda: np.zeros((2, len(eval_idx)), np.int64))
        for group in iter_batch_slices(
            len(roots) if len(eval_idx) else 0, len(x), GROVE_CASES
        ):
            nodes = grow_subtrees(
                x, labels, weights[group], roots[group], rule, self.seed
            )
            for trial, result in zip(
                variants, _compute_votes(x[eval_idx], _serialize_nodes(nodes), variants)
            ):
                totals[trial] += result["votes"], result["voters"]
        key_columns = {"row_id": row_ids[eval_idx], "label": labels[eval_idx]}
        for trial, (votes, voters) in totals.items():
            trial_ids = np.full(len(eval_idx), trial, np.int32)
            yield pa.record_batch(
                key_columns | {"trial": trial_ids, "votes": votes, "voters": voters}
            )

    def _grow(
        self,
        train: TrainingSet,
        samples: list[Sample],
        pruning_rules: list[_PruningRule],
    ) -> ForestTable:
        """Grow one forest per sample, large enough to cover every pruning rule."""
        trees, rule = self._covering(pruning_rules, train.n_features)
        weight_fns = [partial(self._weigh, sample, trees) for sample in samples]
        if train.n_rows > self.subtree_rows:
            top_trees = crowns.grow_top_trees(
                train, weight_fns, trees, rule, self.subtree_rows, self.seed
            )
            subtrees_df = _grow_frontier_subtrees(
                top_trees, rule, self.subtree_rows, self.seed
            )
            return ForestTable(
                checkpoint(subtrees_df), top_trees.levels(), trees, trees
            )

        trees_per_slot = ceil(trees / ceil(task_slots(train.spark) / len(samples)))
        group_size = max(1, min(GROVE_CASES // train.n_rows, trees_per_slot))
        routed_df = crowns.route_to_frontier(
            _explode_tree_groups(train.weighted(weight_fns), trees, group_size)
        )
        groups_per_fit = ceil(trees / group_size)
        subtrees_df = _grow_tree_groups(
            routed_df, groups_per_fit * len(samples), rule, self.seed
        )
        return ForestTable(checkpoint(subtrees_df), [], trees, groups_per_fit)


@dataclass(frozen=True)
class DecisionTree(_BaggedTrees):
    """A single decision tree, trained without bagging or feature subsampling."""

    trees = 1

    # Smaller subtrees than a forest's, because a single tree has no other source of parallelism.
    subtree_rows: int = SUBTREE_ROWS // 16

    def _offered(self, n_features: int) -> int:
        return n_features

    def _weigh(self, sample: Sample, trees: int, block: Block) -> np.ndarray:
        return sample.weights(block)


@dataclass(frozen=True)
class RandomForest(_BaggedTrees):
    """Trees trained on bootstrap samples, with ``sqrt(n_features)`` candidates per split."""

    trees: int = 100

    def _offered(self, n_features: int) -> int:
        return isqrt(n_features)

    def _weigh(self, sample: Sample, trees: int, block: Block) -> np.ndarray:
        return sample.bags(block, trees, self.seed)


@dataclass(frozen=True)
class _PruningRule:
    """Limits that reduce a forest to the one stricter hyperparameters would have produced."""

    trees: int
    depth: int = MAX_DEPTH
    min_split: int = 2

    def values(self, trees: Trees) -> np.ndarray:
        """Return node values, with pruned nodes taking their nearest remaining ancestor's value."""
        value = trees.value.copy()
        for depth, splits in enumerate(trees.levels()):
            pruned = (
                splits
                if depth >= self.depth
                else splits[trees.cover[splits] < self.min_split]
            )
            value[trees.left[pruned]] = value[trees.right[pruned]] = value[pruned]
        return value


@dataclass(frozen=True)
class ForestTable(Model):
    """DataFrame-backed forests, each with ``trees`` trees in ``groves`` tree groups.

    ``pieces`` has one row per tree group and frontier node, holding the serialized ``NODE``
    records of its subtrees and of the path from the root to them.
    """

    pieces: DataFrame
    crown: list[DataFrame]
    trees: int
    groves: int

    def _bytes(self) -> int:
        return self.pieces.agg(F.sum(length("nodes"))).first()[0]

    def compact_if_small(self) -> Model:
        """Merge the subtrees into a broadcast model if they total at most ``COMPACT_BYTES``."""
        if self._bytes() > COMPACT_BYTES:
            return self
        node_bytes = b"".join(
            row.nodes for row in self.pieces.select("nodes").collect()
        )
        nodes = np.frombuffer(node_bytes, NODE)
        nodes = nodes[nodes["feature"] != STUB]
        _, first_idx, inverse_idx = np.unique(
            nodes["key"], return_index=True, return_inverse=True
        )
        merged = nodes[first_idx]
        merged["gain"] = np.bincount(inverse_idx, nodes["gain"])
        model_cls = SingleTreeModel if self.trees == 1 else TreeModel
        return model_cls(Trees.from_nodes(merged), is_boosted=False)

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = self.score_variants(
            rows.withColumn("fit", lit(0)), [{0: _PruningRule(self.trees)}]
        )
        return (
            scored_df.drop("trial")
            if self.trees == 1
            else scored_df.drop("trial", "leaf_id")
        )

    def score_variants(
        self, rows: DataFrame, variants: list[dict[int, _PruningRule]]
    ) -> DataFrame:
        """Score each row under every pruning rule of its ``fit``; rules are keyed by ``trial``."""
        n_groups = self.groves * len(variants)
        if (
            self.groves > 1
            and (n_bytes := self._bytes()) <= TILED_GROVE_BYTES * n_groups
        ):
            return self._score_in_tiles(
                rows, variants, ceil(n_bytes / len(variants) / BUNDLE_BYTES)
            )
        return self._score_by_join(rows, variants)

    def _score_in_tiles(
        self,
        rows: DataFrame,
        variants: list[dict[int, _PruningRule]],
        bundles_per_fit: int,
    ) -> DataFrame:
        """Stream bundles of subtrees over row partitions to avoid shuffling rows once per tree."""
        passthrough_schema = rows.drop("fit", "features").schema

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in partition_as_table(batches):
                part = table["_part"][0].as_py()
                fit = table["fit"][0].as_py()
                columns = to_matrix(table["features"]), table.select(
                    passthrough_schema.names
                )
                yield serialize_row(part=part, fit=fit, rows=columns)

        def serialize_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in partition_as_table(batches):
                subtrees = list(
                    zip(table["node"].to_pylist(), table["nodes"].to_pylist())
                )
                yield serialize_row(forest=table["forest"][0].as_py(), pieces=subtrees)

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            accumulators = {}
            for tile in iter_rows(batches):
                if (part := tile["part"].as_py()) not in accumulators:
                    accumulators[part] = _VoteAccumulator(
                        *deserialize_field(tile["rows"]), variants[tile["fit"].as_py()]
                    )
                for subtree in deserialize_field(tile["pieces"]):
                    accumulators[part].ask(*subtree)
            for accumulator in accumulators.values():
                yield from accumulator.ballots()

        row_counts = dict(sorted(rows.groupBy("fit").count().collect())) or {0: 1}
        max_rows = min(
            SLICE_ROWS, ceil(sum(row_counts.values()) / task_slots(rows.sparkSession))
        )
        parts_df = repartition_round_robin(
            rows,
            "fit",
            {fit: ceil(n / max_rows) for fit, n in row_counts.items()},
            "_part",
        )
        parts_df = checkpoint(
            parts_df.mapInArrow(serialize_partition, "part long, fit long, rows binary")
        )
        subtrees_df = self.pieces.selectExpr(
            "xxhash64(grove, node) AS row_id",
            f"grove div {self.groves} AS forest",
            "node",
            "nodes",
        )
        bundle_counts = dict.fromkeys(range(len(variants)), bundles_per_fit)
        bundles_df = repartition_round_robin(
            subtrees_df, "forest", bundle_counts, "bundle"
        )
        bundles_df = checkpoint(
            bundles_df.mapInArrow(serialize_subtrees, "forest long, pieces binary")
        )
        vote_schema = StructType.fromDDL("trial int, votes long, voters long")
        schema = StructType(passthrough_schema.fields + vote_schema.fields)
        votes_df = (
            tiles(bundles_df, parts_df)
            .filter("forest = fit")
            .mapInArrow(score_tiles, schema)
        )
        return _aggregate_votes(votes_df, passthrough_schema.names)

    def _score_by_join(
        self, rows: DataFrame, variants: list[dict[int, _PruningRule]]
    ) -> DataFrame:
        """Score each row by joining it to the subtree it reaches in each tree group."""
        passthrough_schema = rows.drop("fit", "features").schema
        first_group = f"bigint(fit) * {self.groves}"
        groups_per_fit = self.groves
        exploded_df = rows.withColumn(
            "grove",
            expr(
                f"explode(sequence({first_group}, {first_group} + {groups_per_fit - 1}))"
            ),
        )

        def score_group(group: pa.Table, subtree: pa.Table) -> pa.Table:
            rules = variants[group["fit"][0].as_py()]
            results = _compute_votes(
                to_matrix(group["features"]), subtree["nodes"][0].as_py(), rules
            )
            passthrough = {name: group[name] for name in passthrough_schema.names}
            return pa.concat_tables(
                pa.table(passthrough | result) for result in results
            )

        vote_schema = StructType.fromDDL(
            "trial int, votes long, voters long, leaf_id long"
        )
        schema = StructType(passthrough_schema.fields + vote_schema.fields)
        routed_df = crowns.route_to_frontier(exploded_df, self.crown)
        votes_df = salted_cogroup(
            routed_df, self.pieces, NODE_KEYS, score_group, schema, SLICE_ROWS
        )
        return _aggregate_votes(
            votes_df, passthrough_schema.names, F.max("leaf_id").alias("leaf_id")
        )

    def importances(self, n_features: int) -> np.ndarray:
        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for trees in unpack_subtrees(batches):
                columns = {
                    "feature": np.arange(n_features),
                    "gain": trees.gains(n_features),
                }
                yield pa.record_batch(columns)

        gains_df = self.pieces.mapInArrow(compute_gains, "feature long, gain double")
        totals = sorted(gains_df.groupBy("feature").sum("gain").collect())
        return normalize_gains(np.array([gain for _, gain in totals]))


class _VoteAccumulator:
    """Running vote totals for a partition of rows, accumulated over one forest's subtrees."""

    def __init__(
        self, x: np.ndarray, passthrough: pa.Table, variants: dict[int, _PruningRule]
    ) -> None:
        self.x = x
        self.columns = x.T.copy()
        self.carried = passthrough
        self.variants = variants
        self.votes, self.voters = np.zeros((2, len(variants), len(x)), np.int64)

    def ask(self, position: int, node_bytes: bytes) -> None:
        """Add a subtree's votes for the rows that reach its frontier node at ``position``."""
        path_nodes = np.frombuffer(node_bytes, NODE)[: 2 * position.bit_length() - 1]
        reaches_node = np.ones(len(self.x), bool)
        while position > 1:
            position, side = divmod(position, 2)
            split = path_nodes[node_position(path_nodes["key"]).searchsorted(position)]
            reaches_node &= (
                self.columns[split["feature"]] <= split["threshold"]
            ) != bool(side)
        if len(row_idx := np.flatnonzero(reaches_node)):
            for i, result in enumerate(
                _compute_votes(self.x[row_idx], node_bytes, self.variants)
            ):
                self.votes[i, row_idx] += result["votes"]
                self.voters[i, row_idx] += result["voters"]

    def ballots(self) -> Iterator[pa.RecordBatch]:
        """Yield the passthrough columns and vote totals for each trial."""
        passthrough = dict(zip(self.carried.column_names, self.carried.columns))
        for trial, votes, voters in zip(self.variants, self.votes, self.voters):
            totals = {
                "trial": np.full(len(votes), trial, np.int32),
                "votes": votes,
                "voters": voters,
            }
            yield from pa.table(passthrough | totals).to_batches()


def unpack_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Trees]:
    """Deserialize the trees in each row of ``ForestTable.pieces``."""
    for batch in batches:
        for node_bytes in batch["nodes"]:
            yield Trees.from_nodes(np.frombuffer(node_bytes.as_py(), NODE))


def _explode_tree_groups(rows: DataFrame, trees: int, size: int) -> DataFrame:
    """Emit each weighted row once per tree group using it; ``tree`` is the group's first tree."""
    return (
        rows.withColumn("tree", expr(f"explode(sequence(0, {trees - 1}, {size}))"))
        .withColumn("grove", expr(f"fit * {ceil(trees / size)} + tree div {size}"))
        .withColumn("weights", expr(f"slice(weights, tree + 1, {size})"))
        .filter("array_max(weights) > 0")
        .drop("fit", "row_id")
    )


def _grow_tree_groups(
    routed_df: DataFrame, n_groups: int, rule: GrowthRule, seed: int
) -> DataFrame:
    """Grow subtrees per tree group and node, partitioning groups round-robin to balance load."""
    n_partitions = max(compute_partitions(routed_df.sparkSession), n_groups)
    partition_id = pmod(
        col("grove") + pmod(xxhash64("node"), n_partitions), n_partitions
    ).cast("int")
    return (
        routed_df.withColumn("spot", partition_id)
        .repartitionById(n_partitions, "spot")
        .groupBy("spot", *NODE_KEYS)
        .applyInArrow(lambda group: _grow_tree_group(group, rule, seed), PIECES)
    )


def _grow_tree_group(group: pa.Table, rule: GrowthRule, seed: int) -> pa.Table:
    """Grow a tree group's subtrees rooted at one node."""
    group_id, node, first_tree = (
        group[name][0].as_py() for name in ("grove", "node", "tree")
    )
    weights = to_matrix(group["weights"]).T
    keys = (first_tree + np.arange(len(weights))) << POSITION_BITS | node
    x = to_matrix(group["features"])
    labels = group["label"].to_numpy()
    nodes = grow_subtrees(x, labels, weights, keys, rule, seed)
    return pa.table(
        {"grove": [group_id], "node": [node], "nodes": [_serialize_nodes(nodes)]}
    )


def _grow_frontier_subtrees(
    top_trees: crowns.TopTrees, rule: GrowthRule, subtree_rows: int, seed: int
) -> DataFrame:
    """Grow one subtree per frontier node, shuffling its rows as one payload per columnar block.

    Rows of large nodes that could not be split are not shuffled.
    """
    spark = top_trees.sheets.sparkSession
    trees = top_trees.trees
    frontier = np.flatnonzero(
        (top_trees.nodes["feature"] == LEAF) & (top_trees.nodes["cover"] > 0)
    )
    row_counts = top_trees.nodes["cover"][frontier] * (
        top_trees.nodes["cover"][frontier] <= subtree_rows
    )
    rows_per_task = min(SUBTREE_ROWS, row_counts.sum() // compute_partitions(spark) + 1)
    partition_ids = ((row_counts.cumsum() - row_counts) // rows_per_task).astype(
        np.int32
    )
    broadcast_nodes = spark.sparkContext.broadcast(
        (top_trees.nodes, top_trees.nodes["key"].copy())
    )

    def serialize_node_rows(
        node_rows: Iterator[crowns.NodeRows],
    ) -> Iterator[pa.RecordBatch]:
        for node_idx, block, rows, weights in node_rows:
            payload = (
                block.columns.take(rows, axis=1),
                block.labels.take(rows),
                weights[None],
            )
            yield serialize_row(
                spot=int(partition_ids[frontier.searchsorted(node_idx)]),
                edge=node_idx,
                parcel=payload,
            )

    def build_subtree(group: pa.Table) -> pa.Table:
        (nodes, keys), node_idx = broadcast_nodes.value, group["edge"][0].as_py()
        payloads = [
            deserialize_field(payload)
            for payload in group["parcel"]
            if payload.is_valid
        ]
        subtree = _ancestor_nodes(nodes, keys, node_idx, is_leaf=not payloads)
        subtree["key"] %= trees << POSITION_BITS
        if payloads:
            columns, labels, weights = map(np.hstack, zip(*payloads))
            root = keys[[node_idx]] % (trees << POSITION_BITS)
            subtree = np.append(
                subtree, grow_subtrees(columns.T, labels, weights, root, rule, seed)
            )
        group_id, position = divmod(keys[node_idx], 1 << POSITION_BITS)
        return pa.table(
            {
                "grove": [group_id],
                "node": [position],
                "nodes": [_serialize_nodes(subtree)],
            }
        )

    frontier_df = spark.createDataFrame(
        pa.table({"spot": partition_ids, "edge": frontier})
    )
    return (
        top_trees.map_cases(
            frontier[row_counts > 0],
            serialize_node_rows,
            "spot long, edge long, parcel binary",
        )
        .withColumn("spot", col("spot").cast("int"))
        .unionByName(frontier_df, allowMissingColumns=True)
        .repartitionById(int(partition_ids.max(initial=0)) + 1, "spot")
        .groupBy("spot", "edge")
        .applyInArrow(build_subtree, PIECES)
    )


def _serialize_nodes(nodes: np.ndarray) -> bytes:
    return nodes[nodes["key"].argsort()].tobytes()


def _ancestor_nodes(
    top_nodes: np.ndarray, keys: np.ndarray, edge: int, is_leaf: bool
) -> np.ndarray:
    """Return the splits above frontier node ``edge``, with stubs for the sibling branches.

    A split's gain is assigned only to its leftmost subtree, so it is counted once.
    """
    top_nodes = top_nodes[list(NODE.names)]
    key = keys[edge]
    is_leftmost = True
    records = [top_nodes[edge].item()] if is_leaf else []
    while (position := node_position(key)) > 1:
        records.append(
            (key ^ 1, STUB, 0, 0, top_nodes["cover"][keys.searchsorted(key ^ 1)], 0)
        )
        is_leftmost &= position % 2 == 0
        key += position // 2 - position
        *split, gain = top_nodes[keys.searchsorted(key)].item()
        records.append((*split, gain * is_leftmost))
    return np.array(records, NODE)


def _aggregate_votes(
    votes_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate all tree groups' votes into ``score`` and ``prediction`` per row and ``trial``."""
    return votes_df.groupBy(*keys, "trial").agg(
        expr(f"sum(votes) / (sum(voters) * {VOTE_UNIT}) AS score"),
        expr(f"int(2 * sum(votes) > sum(voters) * {VOTE_UNIT}) AS prediction"),
        *extra_aggs,
    )


def _compute_votes(
    x: np.ndarray, node_bytes: bytes, variants: dict[int, _PruningRule]
) -> Iterator[dict]:
    """Traverse the subtrees once and sum leaf values per variant, caching equivalent variants."""
    nodes = np.frombuffer(node_bytes, NODE)
    trees = Trees.from_nodes(nodes)
    tree_ids = nodes["key"][trees.roots] >> POSITION_BITS
    leaves = np.vstack(
        [
            trees.leaves(x[batch])
            for batch in iter_batch_slices(len(x), 4 * len(tree_ids))
        ]
    )

    @cache
    def sum_votes(pruning: _PruningRule) -> np.ndarray:
        if not pruning.trees:
            return np.zeros(len(x), np.int64)
        scaled_values = np.rint(pruning.values(trees) * VOTE_UNIT).astype(np.int64)
        return scaled_values[leaves[:, : pruning.trees]].sum(axis=1)

    for trial, pruning in variants.items():
        voters = int((tree_ids < pruning.trees).sum())
        yield {
            "trial": np.full(len(x), trial, np.int32),
            "votes": sum_votes(replace(pruning, trees=voters)),
            "voters": np.full(len(x), voters),
            "leaf_id": nodes["key"][leaves[:, 0]],
        }
