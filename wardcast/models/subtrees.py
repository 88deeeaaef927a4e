"""Task-local stage of forest training: grow subtrees whose rows fit in a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardcast.functions.arrays import iter_batch_slices
from wardcast.models.trees import LEAF, NODE, child_keys, midpoint, node_position

# Sort key layout, from high to low bits: node and candidate feature, value rank, weight, label.
RANK_BITS, CASE_BITS = 22, 8
RUN_SHIFT = RANK_BITS + CASE_BITS
MAX_SUBTREE_ROWS = 1 << RANK_BITS
# Pack the row count (high bits) with the positive count (low bits) so one sum aggregates both.
COUNT_BITS = 32
_PACKED_CASE_COUNTS = np.outer(
    np.arange(1 << CASE_BITS - 1), (1 << COUNT_BITS) + np.arange(2)
).ravel()


@dataclass(frozen=True)
class GrowthRule:
    """Maximum ``depth``, rows needed to split (``min_split``) and features tried (``offered``)."""

    depth: int
    min_split: int
    offered: int


def grow_subtrees(
    x: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    root_keys: np.ndarray,
    rule: GrowthRule,
    seed: int,
) -> np.ndarray:
    """Grow one exact Gini subtree per row of ``weights`` and return all their ``NODE`` records."""
    sorted_values, ranks = _dense_rank_features(x)
    levels, flat_x = [], x.ravel()
    for batch in iter_batch_slices(len(weights), len(x) * rule.offered, 1 << 17):
        node, row = weights[batch].nonzero()
        cases = weights[batch][node, row].astype(np.int64) << 1 | labels[row]
        keys = root_keys[batch]
        offsets = row * len(sorted_values)
        while len(keys):
            nodes = _split_level(
                keys, node, offsets, cases, ranks, sorted_values, rule, seed
            )
            levels.append(nodes)
            feature = nodes["feature"].copy()
            threshold = nodes["threshold"].copy()
            is_split = feature != LEAF
            if len(active := np.flatnonzero(is_split.take(node))) < len(node):
                node = node.take(active)
                offsets = offsets.take(active)
                cases = cases.take(active)
            goes_right = flat_x.take(offsets + feature.take(node)) > threshold.take(
                node
            )
            node = (2 * is_split.cumsum() - 2).take(node) + goes_right
            keys = child_keys(keys[is_split])
    return np.concatenate(levels, dtype=NODE)


def _dense_rank_features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's sorted distinct values, zero-padded, and the dense ranks of ``x``."""
    sorted_values = np.zeros(x.T.shape)
    ranks = np.empty(x.T.shape, np.int32)
    for feature, column in enumerate(x.T):
        values, ranks[feature] = np.unique(column, return_inverse=True)
        sorted_values[feature, : len(values)] = values
    return sorted_values, ranks.T.copy()


def feature_order(keys: np.ndarray, n_features: int, seed: int) -> np.ndarray:
    """Return a random feature permutation per node, determined only by its key and the seed."""
    hashes = (keys[:, None] * n_features + np.arange(n_features)).astype(np.uint64)
    for multiplier in (
        np.random.SeedSequence(seed % 2**64).generate_state(3, np.uint64) | 1
    ):
        hashes = (hashes ^ (hashes >> 31)) * multiplier
    return hashes.argsort(axis=1)


def _split_level(
    keys: np.ndarray,
    node: np.ndarray,
    offsets: np.ndarray,
    cases: np.ndarray,
    ranks: np.ndarray,
    sorted_values: np.ndarray,
    rule: GrowthRule,
    seed: int,
) -> np.ndarray:
    """Build the ``NODE`` records for one level, choosing the best split for each eligible node.

    For each row in these nodes, ``node`` holds its node index, ``offsets`` its offset in the
    flattened feature matrix, and ``cases`` its packed weight and label. ``ranks`` maps each
    feature value to its index in ``sorted_values``.
    """
    packed_counts = np.zeros(len(keys), np.int64)
    np.add.at(packed_counts, node, _PACKED_CASE_COUNTS.take(cases))
    cover, positives = _unpack_counts(packed_counts)
    nodes = np.zeros(len(keys), NODE)
    nodes["key"], nodes["feature"] = keys, LEAF
    nodes["cover"], nodes["value"] = cover, positives / np.maximum(cover, 1)

    pending = (0 < positives) & (positives < cover) & (cover >= rule.min_split)
    pending &= node_position(keys) < 1 << rule.depth
    order = np.zeros((len(keys), len(sorted_values)), int)
    order[pending] = feature_order(keys[pending], len(sorted_values), seed)
    # Try more features only for nodes where every candidate so far was constant.
    for start in range(0, len(sorted_values), rule.offered):
        if not pending.any():
            break
        candidates = order[:, start : start + rule.offered]
        pending_rows = np.flatnonzero(pending.take(node))
        row_nodes = node.take(pending_rows)
        flat_idx = candidates.T.take(row_nodes, axis=1)
        flat_idx += offsets.take(pending_rows)
        idx, slot, lo, hi, scores = _find_best_splits(
            row_nodes, ranks.take(flat_idx), cases.take(pending_rows), packed_counts
        )
        feature = nodes["feature"][idx] = candidates[idx, slot]
        nodes["threshold"][idx] = midpoint(
            sorted_values[feature, lo], sorted_values[feature, hi]
        )
        nodes["gain"][idx] = np.maximum(scores - positives[idx] ** 2 / cover[idx], 0)
        pending[idx] = False
    return nodes


def _unpack_counts(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed counts into row counts and positive counts."""
    return (packed >> COUNT_BITS).astype(float), packed.astype(np.int32).astype(float)


def _purity_score(packed_counts: np.ndarray) -> np.ndarray:
    row_counts, positives = _unpack_counts(packed_counts)
    positives *= positives
    return np.divide(positives, row_counts, out=positives)


def _find_best_splits(
    node: np.ndarray, ranks: np.ndarray, cases: np.ndarray, packed_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (node, candidate slot, lower rank, upper rank, score) for each splittable node.

    The score is the sum of positives^2 / rows over both children, which rises as Gini impurity
    falls. Sorting yields one run per node and slot, so run boundaries follow from the node sizes.
    """
    n_slots, sizes = len(ranks), np.bincount(node)
    nonempty = np.flatnonzero(sizes)
    packed = (node * n_slots << RUN_SHIFT | cases) + (
        np.arange(n_slots)[:, None] << RUN_SHIFT
    )
    packed += ranks << CASE_BITS
    packed = packed.ravel()
    packed.sort()
    running_counts = _PACKED_CASE_COUNTS.take(packed & (1 << CASE_BITS) - 1)
    np.cumsum(running_counts, out=running_counts)
    packed >>= CASE_BITS

    run_ends = sizes[nonempty].repeat(n_slots).cumsum() - 1
    is_cut = packed[1:] != packed[:-1]
    is_cut[run_ends[:-1]] = False
    cuts = np.flatnonzero(is_cut)
    cut_offsets = np.append(0, cuts.searchsorted(run_ends))
    n_cuts = np.diff(cut_offsets[::n_slots])
    right = running_counts.take(run_ends).repeat(
        np.diff(cut_offsets)
    ) - running_counts.take(cuts)
    scores = _purity_score(
        packed_counts[nonempty].repeat(n_cuts) - right
    ) + _purity_score(right)

    splittable = np.flatnonzero(n_cuts)
    best_scores = np.maximum.reduceat(scores, cut_offsets[splittable * n_slots])
    best_idx = np.flatnonzero(scores == best_scores.repeat(n_cuts[splittable]))
    best_cuts = cuts[best_idx[best_idx.searchsorted(cut_offsets[splittable * n_slots])]]
    lo, hi = (packed[best_cuts + side] % MAX_SUBTREE_ROWS for side in (0, 1))
    return (
        nonempty[splittable],
        (packed[best_cuts] >> RANK_BITS) % n_slots,
        lo,
        hi,
        best_scores,
    )
