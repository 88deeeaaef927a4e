"""Task-local step of the exact k-NN join: prune a block's distant donors with a k-d tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from wardcast.functions.arrays import (
    iter_batch_slices,
    index_within_run,
    to_list_array,
    to_matrix,
)
from wardcast.functions.distances import (
    CLIP,
    FLOAT32_INFO,
    DonorBlock,
    DonorMatches,
    QueryBatch,
    SearchRequests,
    pair_distances,
)

LEAF_ROWS = 512
# A request's initial radius comes from a node of up to this many donors around its query point.
HOME_ROWS = 4096
PLANNING_ROWS = 128
SCREEN_CELLS = 1 << 18


class NearestCandidates:
    """The running top ``k`` donors and current search radius for each request."""

    def __init__(self, points: np.ndarray, requests: SearchRequests, k: int) -> None:
        self.points, self.k = points, k
        self.owner = requests.owner
        self.need = requests.need
        self.radius = requests.radius.copy()
        self.firsts = self.owner.searchsorted(np.arange(len(points) + 1))
        self.n_present = (~np.isnan(points)).sum(axis=1)
        self._parts, self._pending = [], 0
        self.settle()

    def add(self, found: DonorMatches) -> None:
        """Buffer candidates, and rank them once there are enough to amortize the sort."""
        self._parts.append(found)
        self._pending += len(found.request)
        if self._pending > self.k * len(self.need):
            self.settle()

    def settle(self) -> DonorMatches:
        """Reduce the buffer to the top ``k`` matches per request and return them.

        Also tightens each request's radius and each point's ``reach`` (its largest radius).
        """
        top_k = DonorMatches.best(self._parts, self.k)
        self._parts, self._pending = [top_k], 0
        is_kth = index_within_run(top_k.request) == self.k - 1
        self.radius[top_k.request[is_kth]] = top_k.distance[is_kth]
        self.reach = np.zeros(len(self.points))
        np.maximum.at(self.reach, self.owner, self.radius)
        return top_k

    def requests_of(self, point_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points' request indices and, for each, its point's position in ``point_idx``."""
        counts = self.firsts[point_idx + 1] - self.firsts[point_idx]
        positions = np.repeat(np.arange(len(point_idx)), counts)
        return (self.firsts[point_idx + 1] - counts.cumsum())[positions] + np.arange(
            len(positions)
        ), positions


@dataclass(frozen=True)
class _Node:
    """A k-d tree node covering a contiguous slice of donors.

    Its children hold the donors whose ``column`` value is at most ``cut``, above it, and missing.
    """

    rows: slice
    column: int = -1
    cut: float = 0.0
    children: list[_Node] = field(default_factory=list)

    def __len__(self) -> int:
        return self.rows.stop - self.rows.start


def _find_median_split(sample: np.ndarray) -> tuple[int, float] | None:
    """Return the column with the largest spread and its split value, or None if all are constant."""
    sorted_values = np.sort(sample.T)
    counts = (~np.isnan(sample)).sum(axis=0)
    medians, maxima = (
        sorted_values[np.arange(len(counts)), idx] for idx in (counts // 2, counts - 1)
    )
    spreads = np.where(
        sorted_values[:, 0] < maxima, np.nansum(np.abs(sample - medians), axis=0), -1
    )
    if spreads.max(initial=-1) < 0:
        return None
    column = int(spreads.argmax())
    return column, min(
        medians[column],
        sorted_values[column, sorted_values[column] < maxima[column]][-1],
    )


class _DistancePrefilter:
    """A float32 matrix-product prefilter for pairs within the query point's search radius.

    It sums the squared difference minus the radius over the shared columns, which is negative for
    pairs in range. Squares are reduced and the radius is increased by the worst-case rounding
    error, so it may give false positives but never false negatives.
    """

    def __init__(
        self, lists: NearestCandidates, centre: np.ndarray, has_missing: np.ndarray
    ) -> None:
        self.lists = lists
        self.centre = centre
        self.reach = None
        self.gappy = has_missing | np.isnan(lists.points).any(axis=0)
        self.rounding = 4 * float(FLOAT32_INFO.eps) * (3 * len(centre) + 10)

    def _rough(self, points: np.ndarray) -> tuple[np.ndarray, ...]:
        present = ~np.isnan(points)
        values = np.where(present, (points - self.centre).clip(-CLIP, CLIP), 0).astype(
            np.float32
        )
        return values, values**2 * (1 - self.rounding), present.astype(np.float32)

    def _point_terms(self) -> np.ndarray:
        if self.reach is not self.lists.reach:
            self.reach, has_missing = self.lists.reach, self.gappy
            values, squares, present = self._rough(self.lists.points)
            padded_radius = (
                np.minimum(self.reach, 100 * CLIP**2) * (1 + self.rounding) + 1e-30
            )
            squares -= present * padded_radius.astype(np.float32)[:, None]
            complete_sum = squares[:, ~has_missing].sum(axis=1)
            terms = [
                values,
                np.ones_like(complete_sum),
                complete_sum,
                present[:, has_missing],
                squares[:, has_missing],
            ]
            self._terms = np.ascontiguousarray(np.column_stack(terms))
        return self._terms

    def pairs(
        self, point_idx: np.ndarray, donors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of point and donor indices for pairs that may be within the search radius."""
        values, squares, present = self._rough(donors)
        has_missing = self.gappy
        complete_sum = squares[:, ~self.gappy].sum(axis=1)
        terms = [
            -2 * values,
            complete_sum,
            np.ones_like(complete_sum),
            squares[:, has_missing],
            present[:, has_missing],
        ]
        terms, pair_buffer = np.column_stack(terms), []
        for batch in iter_batch_slices(len(point_idx), max(terms.shape), SCREEN_CELLS):
            excess = terms @ self._point_terms().take(point_idx[batch], axis=0).T
            # Most points have no match in a leaf; their minimum excess rules them out in one pass.
            matched = np.flatnonzero(np.fmin.reduce(excess, axis=0, initial=0) < 0)
            donor_idx, positions = np.divmod(
                np.flatnonzero(excess.take(matched, axis=1) < 0), len(matched) or 1
            )
            pair_buffer.append(
                (batch.start + matched[positions]) * len(donors) + donor_idx
            )
            if (
                batch.stop == len(point_idx)
                or sum(map(len, pair_buffer)) > SCREEN_CELLS
            ):
                positions, donor_idx = np.divmod(
                    np.concatenate(pair_buffer), len(donors)
                )
                pair_buffer = []
                for chunk in iter_batch_slices(len(positions), donors.shape[1]):
                    yield point_idx[positions[chunk]], donor_idx[chunk]


class DonorTree:
    """A bounded block of donors, stored once in k-d tree order with no wider derived matrices."""

    def __init__(self, donors: pa.Table) -> None:
        points = to_matrix(donors["features"])
        order = np.arange(len(donors))
        with np.errstate(over="ignore", invalid="ignore"):
            self.root = self._grow(points, order, slice(0, len(donors)))
        self.ids = donors["row_id"].to_numpy()[order]
        self.points = points[order]
        has_offers = "offers" in donors.schema.names
        self.offers = to_matrix(donors["offers"])[order] if has_offers else self.points

    @classmethod
    def _grow(cls, points: np.ndarray, order: np.ndarray, rows: slice) -> _Node:
        donor_idx = order[rows]
        if len(donor_idx) <= LEAF_ROWS:
            return _Node(rows)
        split = _find_median_split(
            points[donor_idx[:: -(-len(donor_idx) // PLANNING_ROWS)]]
        )
        if split is None:
            return _Node(rows)
        values = points[donor_idx, split[0]]
        branch = np.where(np.isnan(values), 2, values > split[1]).astype(np.int8)
        order[rows] = donor_idx[branch.argsort(kind="stable")]
        ends = (rows.start + np.bincount(branch, minlength=3).cumsum()).tolist()
        child_slices = map(slice, [rows.start, *ends], ends)
        return _Node(
            rows,
            *split,
            [cls._grow(points, order, child_slice) for child_slice in child_slices],
        )

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the same results as ``DonorBlock.search`` without computing every distance."""
        batch = QueryBatch.of(queries)
        candidates = NearestCandidates(batch.points, batch.requests, k)
        self.offer_to(candidates)
        return batch.form.filled(candidates.settle())

    def offer_to(self, lists: NearestCandidates) -> None:
        """Update each request's candidates with the eligible donors within its radius."""
        if not len(self.ids) or not len(lists.need):
            return
        is_searchable = ~np.isnan(self.offers).all(axis=0)[lists.need]
        is_searchable &= lists.n_present[lists.owner] > 0
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            if len(self.ids) <= HOME_ROWS and np.isinf(lists.radius).all():
                lists.add(
                    self._rank_all(self.root, np.flatnonzero(is_searchable), lists)
                )
                return
            if len(unbounded := np.flatnonzero(is_searchable & np.isinf(lists.radius))):
                self._limit(self.root, unbounded, lists)
                lists.settle()
            self._sweep(np.flatnonzero(np.bincount(lists.owner[is_searchable])), lists)

    def _rank_all(
        self, node: _Node, request: np.ndarray, lists: NearestCandidates
    ) -> DonorMatches:
        rows = slice(node.rows.start, node.rows.start + min(len(node), HOME_ROWS))
        columns = [
            self.ids[rows],
            to_list_array(self.points[rows]),
            to_list_array(self.offers[rows]),
        ]
        block = DonorBlock(pa.table(columns, ["row_id", "features", "offers"]))
        point_idx, inverse = np.unique(lists.owner[request], return_inverse=True)
        block_requests = SearchRequests(
            inverse, lists.need[request], lists.radius[request]
        )
        matches = block.neighbours(lists.points[point_idx], block_requests, lists.k)
        return matches._replace(request=request[matches.request])

    def _limit(
        self, node: _Node, request: np.ndarray, lists: NearestCandidates
    ) -> None:
        """Initialize each request's radius to the distance of its k-th donor in a nearby node."""
        if not len(request):
            return
        if node.children and len(node) > HOME_ROWS:
            is_above_split = lists.points[lists.owner[request], node.column] > node.cut
            self._limit(node.children[0], request[~is_above_split], lists)
            self._limit(node.children[1], request[is_above_split], lists)
            return
        matches = self._rank_all(node, request, lists)
        is_kth = index_within_run(matches.request) == lists.k - 1
        lists.radius[matches.request[is_kth]] = np.fmin(
            matches.distance[is_kth], np.inf
        )

    def _sweep(self, point_idx: np.ndarray, lists: NearestCandidates) -> None:
        """Search the leaves in range of each point, pruning by a lower bound on squared distance."""
        sample = self.points[:: -(-len(self.points) // PLANNING_ROWS)]
        lower = self.points.min(axis=0)
        upper = self.points.max(axis=0)
        has_missing = np.isnan(lower)
        prefilter = _DistancePrefilter(
            lists, np.median(np.nan_to_num(sample), axis=0), has_missing
        )
        lower[has_missing], upper[has_missing] = -np.inf, np.inf
        columns = np.ascontiguousarray(lists.points.T)
        bound = np.zeros(len(lists.points))
        for i in np.flatnonzero(~has_missing):
            bound += np.fmax((columns[i] - columns[i].clip(lower[i], upper[i])) ** 2, 0)

        stack = [(self.root, point_idx, bound[point_idx], lower, upper)]
        max_radius = None
        while stack:
            node, point_idx, bound, lower, upper = stack.pop()
            if max_radius is not lists.reach:
                max_radius = lists.reach
                cutoff = lists.reach * lists.n_present * (1 + 1e-9) + 1e-300
            in_range = np.flatnonzero(bound <= cutoff[point_idx])
            if not len(in_range):
                continue
            point_idx = point_idx[in_range]
            bound = bound[in_range]
            if not node.children:
                self._measure(node, point_idx, prefilter, lists)
                continue
            values = columns[node.column][point_idx]
            box_offset = values - values.clip(lower[node.column], upper[node.column])
            far_bound = bound + np.fmax((values - node.cut) ** 2 - box_offset**2, 0)
            left_upper = upper.copy()
            right_lower = lower.copy()
            left_upper[node.column] = right_lower[node.column] = node.cut
            left, right, missing = node.children
            stack.append(
                (
                    right,
                    point_idx,
                    np.where(values > node.cut, bound, far_bound),
                    right_lower,
                    upper,
                )
            )
            stack.append(
                (
                    left,
                    point_idx,
                    np.where(values > node.cut, far_bound, bound),
                    lower,
                    left_upper,
                )
            )
            if len(missing):
                stack.append((missing, point_idx, bound, lower, upper))

    def _measure(
        self,
        leaf: _Node,
        active_idx: np.ndarray,
        prefilter: _DistancePrefilter,
        lists: NearestCandidates,
    ) -> None:
        for point_idx, donor_idx in prefilter.pairs(active_idx, self.points[leaf.rows]):
            donor_idx = donor_idx + leaf.rows.start
            request_idx, pair_idx = lists.requests_of(point_idx)
            values = self.offers[donor_idx[pair_idx], lists.need[request_idx]]
            eligible = np.flatnonzero(~np.isnan(values))
            unique_pairs, inverse = np.unique(pair_idx[eligible], return_inverse=True)
            distances = pair_distances(
                lists.points,
                self.points,
                point_idx[unique_pairs],
                donor_idx[unique_pairs],
            )
            is_in_range = distances[inverse] <= lists.radius[request_idx[eligible]]
            matched = eligible[is_in_range]
            distances = distances[inverse[is_in_range]]
            lists.add(
                DonorMatches(
                    request_idx[matched],
                    distances,
                    self.ids[donor_idx[pair_idx[matched]]],
                    values[matched],
                )
            )
