"""Boosted trees: gradient boosting, its regularised second-order form, and AdaBoost.

All three grow trees level-wise. Each level takes one aggregation over the blocks to build a
histogram of row statistics by node, feature and bin. The families differ only in those statistics
and in their leaf values. Bin edges come from a quantile sketch of all rows, regardless of dataset
size. Margins are cached per block to avoid re-evaluating earlier trees.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from typing import ClassVar, NamedTuple

import numpy as np

from wardcast.functions.arrays import iter_batch_slices, logistic
from wardcast.models.base import CompactClassifier, Trial, any_resampled
from wardcast.models.cuts import ValueSketch, to_bins
from wardcast.models.passes import CacheRequest, SumRequest, run_fits
from wardcast.models.training import Block, Sample, TrainingSet
from wardcast.models.trees import (
    LEAF,
    NODE,
    POSITION_BITS,
    StumpEnsemble,
    TreeModel,
    Trees,
    child_keys,
)

BINS = 32
# Cached margins are refreshed after this many trees.
TREES_PER_REFRESH = 10
# Maximum number of fits whose margins are cached with one copy of a block.
FITS_PER_LANE = 32
MIN_RELATIVE_GAIN = 1e-10
# Evaluating every split on all rows is faster than traversal for small trees with many rows per node.
SWEPT_NODES, SWEPT_ROWS_PER_NODE = 255, 32
# Histograms are built one feature at a time, unless several fit in a batch of this many values.
COUNTED_CELLS = 1 << 13


class _Booster(CompactClassifier):
    """Base class for boosted trees. Subclasses define ``rounds``, ``rate`` and ``depth``.

    Splits maximise the gain in ``G^2 / (H + ridge)``, where G and H are the sums of the first two
    row statistics, subject to H being at least ``min_child`` in both children.
    """

    ridge: ClassVar[float] = 0.0
    min_child: ClassVar[float] = 1.0
    model_type: ClassVar[type[TreeModel]] = TreeModel

    @abstractmethod
    def _statistics(self, margin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the per-row statistics to aggregate by node."""

    @abstractmethod
    def _set_values(self, nodes: np.ndarray, node_stats: np.ndarray) -> bool:
        """Set a tree's node values in place and return whether boosting should continue."""

    def _first_margin(self, negatives: float, positives: float) -> float:
        return float(np.log(max(positives, 1e-9) / max(negatives, 1e-9)))

    @classmethod
    def fit_trials(
        cls, train: TrainingSet, trials: Sequence[Trial], labels_only: bool = False
    ) -> list[TreeModel]:
        """Fit all trials. Those that differ only in ``rounds`` use prefixes of one shared fit."""
        configs = [
            Trial(replace(trial.settings, rounds=0), trial.sample) for trial in trials
        ]
        max_rounds = dict.fromkeys(
            sorted(configs, key=lambda config: config.settings.depth), 0
        )
        for config, trial in zip(configs, trials):
            max_rounds[config] = max(max_rounds[config], trial.settings.rounds)
        fits = [
            _BoostingFit(config.settings, config.sample, rounds).run
            for config, rounds in max_rounds.items()
        ]
        n_lanes = ceil(len(fits) / FITS_PER_LANE)
        fitted = run_fits(train, fits, any_resampled(trials), min_lanes=n_lanes)
        models = dict(zip(max_rounds, fitted))
        return [
            models[config].first(trial.settings.rounds)
            for config, trial in zip(configs, trials)
        ]


@dataclass(frozen=True)
class GradientBoosting(_Booster):
    """Regression trees on the residuals of the log loss, with Newton leaves (Friedman, 2001)."""

    rounds: int = 100
    rate: float = 0.1
    depth: int = 3

    def _statistics(self, margin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        p = logistic(margin)
        return [labels - p, np.ones_like(p), p * (1 - p)]

    def _set_values(self, nodes: np.ndarray, node_stats: np.ndarray) -> bool:
        nodes["value"] = (
            self.rate
            * node_stats[0]
            / np.maximum(node_stats[2], 1e-12 * np.maximum(node_stats[1], 1))
        )
        return True


@dataclass(frozen=True)
class NewtonBoosting(_Booster):
    """Second-order splits and leaves with an L2 penalty of 1 (Chen and Guestrin, 2016)."""

    ridge = 1.0

    rounds: int = 100
    rate: float = 0.3
    depth: int = 6

    def _statistics(self, margin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        p = logistic(margin)
        return [labels - p, p * (1 - p)]

    def _set_values(self, nodes: np.ndarray, node_stats: np.ndarray) -> bool:
        nodes["value"] = self.rate * node_stats[0] / (node_stats[1] + self.ridge)
        return True


@dataclass(frozen=True)
class AdaBoost(_Booster):
    """Gini stumps on reweighted rows (Freund and Schapire, 1997); votes are treated as log-odds."""

    min_child = 1e-300
    model_type = StumpEnsemble
    depth = 1

    rounds: int = 50
    rate: float = 1.0

    def _first_margin(self, negatives: float, positives: float) -> float:
        return 0.0

    def _statistics(self, margin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        signs = 2.0 * labels - 1
        weights = np.exp(-signs * margin / 2)
        return [signs * weights, weights]

    def _set_values(self, nodes: np.ndarray, node_stats: np.ndarray) -> bool:
        edge = np.abs(node_stats[0, nodes["feature"] == LEAF]).sum() / max(
            node_stats[1, 0], self.min_child
        )
        error = max((1 - edge) / 2, 1e-12)
        alpha = self.rate * np.log((1 - error) / error)
        nodes["value"], nodes["gain"] = (
            np.where(node_stats[0] > 0, alpha, -alpha),
            alpha,
        )
        return 1e-12 < error < 0.5


class _LevelRouting(NamedTuple):
    """Row routing for one tree level: the split and both child slots of each active node.

    A slot is an active node's index within its level. Slot -1 means the row has reached a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    slots: np.ndarray


class _HistogramPlan(NamedTuple):
    """Histogram subtraction plan: aggregate ``counted`` nodes; others are parent minus sibling."""

    counted: np.ndarray
    siblings: np.ndarray
    parents: np.ndarray | float

    @classmethod
    def below(
        cls, histogram: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> _HistogramPlan:
        """Plan the next level, aggregating only the lower-weight child when both are active."""
        both_active = np.flatnonzero((slots >= 0).all(axis=1))
        heavier = weights[both_active].argmax(axis=1)
        counted = np.ones(slots.max() + 1, bool)
        counted[slots[both_active, heavier]] = False
        return cls(counted, slots[both_active, 1 - heavier], histogram[:, both_active])

    def complete(self, counts: np.ndarray) -> np.ndarray:
        """Derive the histogram of all active nodes from that of the ``counted`` nodes."""
        histogram = np.empty((len(counts), len(self.counted), *counts.shape[2:]))
        histogram[:, self.counted] = counts
        derived = self.parents - histogram[:, self.siblings]
        # Zero out rounding error in empty bins, which would break ties between splits arbitrarily.
        histogram[:, ~self.counted] = derived * (
            np.abs(derived) > 1e-10 * np.abs(self.parents)
        )
        return histogram


_ROOT = _HistogramPlan(np.array([True]), np.empty(0, int), 0.0)


@dataclass(frozen=True)
class _BoostingFit:
    """A single boosting fit. Thresholds are stored as bin indices during training."""

    settings: _Booster
    sample: Sample
    rounds: int

    def run(self) -> Generator:
        class_weights = yield SumRequest(
            lambda block, cache: self.sample.class_weights(block)
        )
        intercept = self.settings._first_margin(*class_weights)
        cuts = yield SumRequest(
            self._sketch, partial(ValueSketch.cut_points, bins=BINS), is_lossy=True
        )
        yield CacheRequest(partial(self._begin, cuts, intercept))
        trees = []
        recent_trees = {}
        should_continue = True
        while should_continue and len(trees) < self.rounds:
            if len(recent_trees) == TREES_PER_REFRESH:
                yield CacheRequest(partial(self._add_trees, recent_trees))
                recent_trees = {}
            nodes, node_stats = yield from self._grow(len(trees), recent_trees)
            should_continue = self.settings._set_values(nodes, node_stats)
            recent_trees = recent_trees | {len(trees): nodes}
            trees.append(nodes)

        nodes = np.concatenate(trees)
        is_internal = nodes["feature"] != LEAF
        bins = nodes["threshold"][is_internal].astype(int)
        nodes["threshold"][is_internal] = cuts[nodes["feature"][is_internal], bins]
        return self.settings.model_type(Trees.from_nodes(nodes), True, intercept)

    def _grow(self, number: int, recent_trees: dict[int, np.ndarray]) -> Generator:
        """Grow one tree and return its nodes with their aggregated statistics.

        A node is active if it has not reached the maximum depth and has enough weight to split.
        """
        keys = np.array([number << POSITION_BITS | 1])
        is_active = np.array([True])
        levels = []
        node_stats = []
        routings = ()
        plan = _ROOT
        while len(keys):
            nodes = np.zeros(len(keys), NODE)
            nodes["key"], nodes["feature"] = keys, LEAF
            levels.append(nodes)
            if not is_active.any():
                break
            is_last = len(levels) >= self.settings.depth
            build_histogram = partial(
                self._histogram, recent_trees, routings, plan.counted
            )
            best_splits, histogram = yield SumRequest(
                build_histogram, partial(self._split_level, plan, is_last)
            )
            feature, cut, gain, child_stats = best_splits
            has_split = gain > 0
            parents = np.flatnonzero(is_active)[has_split]
            for name, values in (
                ("feature", feature),
                ("threshold", cut),
                ("gain", gain),
            ):
                nodes[name][parents] = values[has_split]
            if not routings:
                node_stats.append(child_stats.sum(axis=2))
            node_stats.append(child_stats[:, has_split].reshape(len(child_stats), -1))

            keys = child_keys(keys[parents])
            is_active = (node_stats[-1][1] >= 2 * self.settings.min_child) & (
                not is_last
            )
            slots = np.full((len(has_split), 2), -1)
            slots[has_split] = np.where(is_active, is_active.cumsum() - 1, -1).reshape(
                -1, 2
            )
            routings += (_LevelRouting(feature, cut, slots),)
            if is_active.any():
                plan = _HistogramPlan.below(histogram, slots, child_stats[1])
        nodes = np.concatenate(levels, dtype=NODE)
        node_stats = np.hstack(node_stats)
        nodes["cover"] = node_stats[1]
        return nodes, node_stats

    def _sketch(self, block: Block, cache: dict) -> ValueSketch:
        """Sketch all of the block's rows outside the held-out fold, caching the result across fits."""
        cache_key = ("sketch", self.sample.held_out)
        if cache_key not in block.shared:
            train_mask = block.folds != self.sample.held_out
            block.shared[cache_key] = ValueSketch.of(block.features[train_mask])
        return block.shared[cache_key]

    def _begin(
        self, cuts: np.ndarray, intercept: float, block: Block, cache: dict
    ) -> None:
        """Bin the block, once for all fits with the same cut points, and initialise the margins."""
        cache_key = ("bins", self.sample.held_out)
        if cache_key not in block.shared:
            block.shared[cache_key] = to_bins(block.features, cuts)
        weights = self.sample.weights(block).astype(np.int8)
        margin = np.full(np.count_nonzero(weights), intercept)
        cache.update(
            bins=block.shared[cache_key], weights=weights, margin=margin, trees=0
        )

    def _add_trees(
        self, recent_trees: dict[int, np.ndarray], block: Block, cache: dict
    ) -> None:
        """Update the cached margins with any recent trees that have not been applied yet."""
        if pending := [
            nodes for number, nodes in recent_trees.items() if number >= cache["trees"]
        ]:
            trees = Trees.from_nodes(np.concatenate(pending, dtype=NODE))
            cache["margin"] += _total(trees, cache["bins"])[cache["weights"] > 0]
            cache["trees"] += len(pending)
            cache.pop("open", None)

    def _histogram(
        self,
        recent_trees: dict,
        routings: tuple[_LevelRouting, ...],
        counted: np.ndarray,
        block: Block,
        cache: dict,
    ) -> np.ndarray:
        """Aggregate the block's row statistics by ``counted`` node, feature and bin."""
        self._add_trees(recent_trees, block, cache)
        if "open" not in cache:
            rows = np.flatnonzero(cache["weights"] > 0)
            row_stats = self.settings._statistics(cache["margin"], block.labels[rows])
            row_stats = np.array(row_stats) * cache["weights"][rows]
            cache["open"] = (0, rows, np.zeros_like(rows), row_stats)
        depth, rows, slot, row_stats = cache["open"]
        for routing in routings[depth:]:
            offsets = routing.feature * cache["bins"].shape[1]
            goes_right = cache["bins"].take(
                offsets.take(slot) + rows
            ) > routing.cut.take(slot)
            slot = routing.slots.take(2 * slot + goes_right)
            if len(active := np.flatnonzero(slot >= 0)) < len(slot):
                rows = rows[active]
                slot = slot[active]
                row_stats = row_stats.take(active, axis=1)
        cache["open"] = (len(routings), rows, slot, row_stats)
        selected = np.flatnonzero(counted[slot])
        counted_slots = (counted.cumsum() - 1)[slot[selected]]
        return _count(
            cache["bins"],
            rows[selected],
            counted_slots,
            row_stats.take(selected, axis=1),
            counted.sum(),
        )

    def _split_level(
        self, plan: _HistogramPlan, is_last: bool, counts: np.ndarray
    ) -> tuple:
        """Return the level's best splits and its histogram (``None`` for the last level)."""
        histogram = plan.complete(counts)
        return self._best_splits(histogram), None if is_last else histogram

    def _best_splits(self, histogram: np.ndarray) -> tuple:
        """Return each active node's feature, last left bin, gain (0 if no split) and child sums."""
        ridge = self.settings.ridge
        min_child = self.settings.min_child
        left = histogram.cumsum(axis=3)
        right = left[..., -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (
                right[1] + ridge
            )
        scores[np.minimum(left[1], right[1]) < min_child] = 0
        feature, cut = np.divmod(scores.reshape(len(scores), -1).argmax(axis=1), BINS)
        best_idx = (..., np.arange(len(scores)), feature, cut)
        child_stats = np.stack([left[best_idx], right[best_idx]], axis=2)
        parent_stats = child_stats.sum(axis=2)
        gain = scores[best_idx] - parent_stats[0] ** 2 / np.maximum(
            parent_stats[1] + ridge, min_child
        )
        return (
            feature,
            cut,
            np.where(gain > MIN_RELATIVE_GAIN * scores[best_idx], gain, 0),
            child_stats,
        )


def _total(trees: Trees, bins: np.ndarray) -> np.ndarray:
    """Compute ``Trees.total`` for a features-by-rows matrix of bin indices.

    Each node's rows are stored as a bitset, so one operation splits every node in a level. A leaf
    is treated as both of its own children, so a row's branch decisions encode its index in the
    last level.
    """
    depth, n_rows = len(trees.levels()), bins.shape[1]
    if 2 ** (depth + 1) - 1 > min(SWEPT_NODES, n_rows // SWEPT_ROWS_PER_NODE):
        return trees.total(bins.T)
    is_internal = trees.feature != LEAF
    children = np.where(
        is_internal, [trees.left, trees.right], np.arange(len(is_internal))
    )
    splits = is_internal * (trees.feature * BINS + trees.threshold.astype(int))
    splits, split_idx = np.unique(splits, return_inverse=True)
    split_masks = _rows_above(bins, *np.divmod(splits, BINS))
    values = np.empty((n_rows, len(trees.roots)))
    for tree, nodes in enumerate(trees.roots[:, None]):
        node_masks = np.full_like(split_masks[:1], 255)
        leaf_idx = np.zeros(n_rows, np.uint8)
        for _ in range(depth):
            right = node_masks & split_masks.take(split_idx.take(nodes), axis=0)
            leaf_idx += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows) * len(
                nodes
            )
            node_masks = np.concatenate([node_masks ^ right, right])
            nodes = children.take(nodes, axis=1).ravel()
        values[:, tree] = trees.value.take(nodes).take(leaf_idx)
    return values.sum(axis=1)


def _rows_above(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return a packed bitmask of the rows that go right for each (feature, cut) pair."""
    cuts, batches = cuts.astype(np.uint8)[:, None], iter_batch_slices(
        len(cuts), bins.shape[1] // 4
    )
    masks = (bins.take(features[batch], axis=0) > cuts[batch] for batch in batches)
    return np.concatenate([np.packbits(mask, axis=1) for mask in masks])


def _count(
    bins: np.ndarray,
    rows: np.ndarray,
    slot: np.ndarray,
    row_stats: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Build a histogram of row statistics by node, feature and bin."""
    histogram = np.empty((len(row_stats), len(bins), n_nodes, BINS))
    stride = n_nodes * BINS
    for batch in iter_batch_slices(len(bins), len(rows), COUNTED_CELLS):
        batch_size = batch.stop - batch.start
        cells = BINS * slot + stride * np.arange(batch_size)[:, None]
        cells += bins[batch].take(rows, axis=1)
        for sums, weights in zip(
            histogram, np.tile(row_stats, batch_size) if batch_size > 1 else row_stats
        ):
            sums[batch].flat = np.bincount(cells.ravel(), weights, batch_size * stride)
    return histogram.swapaxes(1, 2)
