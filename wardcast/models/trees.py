"""Decision trees stored as flat arrays, and the compact models built on them."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from wardcast.functions.arrays import iter_batch_slices, logistic
from wardcast.models.base import OUTPUTS, CompactModel

# A node key packs the tree index (high 32 bits) and the node position (low 32 bits). The root is
# at position 1, and position p has children 2p and 2p + 1. Leaves have a negative feature index.
NODE = np.dtype(
    [
        ("key", "<i8"),
        ("feature", "<i4"),
        ("threshold", "<f8"),
        ("value", "<f8"),
        ("cover", "<f8"),
        ("gain", "<f8"),
    ]
)
POSITION_BITS = 32
MAX_DEPTH = 30
LEAF = -1


def node_position(keys: np.ndarray) -> np.ndarray:
    """Extract each node's position within its tree from its key."""
    return keys & ((1 << POSITION_BITS) - 1)


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the left and right child keys, interleaved."""
    return ((keys + node_position(keys))[:, None] + np.arange(2)).ravel()


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold with ``lower <= threshold < upper``, even for adjacent doubles."""
    middle = lower / 2 + upper / 2
    return np.where((lower <= middle) & (middle < upper), middle, lower)


@dataclass(frozen=True)
class Trees:
    """Parallel node arrays for several trees. A value equal to the threshold goes left."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: np.ndarray) -> Trees:
        """Build trees from ``NODE`` records, which must be sorted by key."""
        keys = np.ascontiguousarray(nodes["key"])
        left = keys.searchsorted(keys + node_position(keys))
        fields = (np.ascontiguousarray(nodes[name]) for name in NODE.names[1:])
        return cls(np.flatnonzero(node_position(keys) == 1), left, left + 1, *fields)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row in each tree."""
        leaf_ids = np.tile(self.roots, len(x))
        active = np.flatnonzero(self.feature[leaf_ids] >= 0)
        node, flat_x = leaf_ids[active], x.ravel()
        offsets = active // max(len(self.roots), 1) * x.shape[1]
        while len(active):
            goes_left = flat_x[offsets + self.feature[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
            is_internal = self.feature[node] >= 0
            if not is_internal.all():
                leaf_ids[active] = node
                active = active[is_internal]
                node = node[is_internal]
                offsets = offsets[is_internal]
        return leaf_ids.reshape(len(x), len(self.roots))

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        totals = np.zeros(len(x))
        for batch in iter_batch_slices(len(x), 4 * len(self.roots)):
            totals[batch] = self.value[self.leaves(x[batch])].sum(axis=1)
        return totals

    def levels(self) -> list[np.ndarray]:
        """Return the internal nodes grouped by depth."""
        levels, nodes = [], self.roots
        while len(internal := nodes[self.feature[nodes] >= 0]):
            levels.append(internal)
            nodes = np.concatenate([self.left[internal], self.right[internal]])
        return levels

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain for each feature."""
        internal = np.concatenate([np.empty(0, int), *self.levels()])
        return np.bincount(
            self.feature[internal], self.gain[internal], n_features
        ).astype(float)


def normalize_gains(gains: np.ndarray) -> np.ndarray:
    """Scale gains to sum to 1, or return zeros if there is no gain."""
    return gains / gains.sum() if gains.sum() > 0 else np.zeros_like(gains)


@dataclass(frozen=True)
class TreeModel(CompactModel):
    """A tree ensemble: a forest that averages probabilities, or boosted trees that sum log-odds."""

    trees: Trees
    is_boosted: bool
    intercept: float = 0.0

    @property
    def divisor(self) -> int:
        """The divisor applied to the summed leaf values in the raw output."""
        return 1 if self.is_boosted else len(self.trees.roots)

    def first(self, n_trees: int) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(
            self, trees=replace(self.trees, roots=self.trees.roots[:n_trees])
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        raw = self.intercept + self.trees.total(x) / self.divisor
        return logistic(raw) if self.is_boosted else raw

    def importances(self, n_features: int) -> np.ndarray:
        return normalize_gains(self.trees.gains(n_features))


@dataclass(frozen=True)
class SingleTreeModel(TreeModel):
    """A single decision tree that also outputs each row's ``leaf_id``."""

    output_schema = f"{OUTPUTS}, leaf_id long"

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        return super().outputs(x) | {"leaf_id": self.trees.leaves(x)[:, 0]}


@dataclass(frozen=True)
class StumpEnsemble(TreeModel):
    """Decision stumps fitted on reweighted rows, so node covers do not reflect the population."""
