"""Task-local step of the k-NN join: search one bounded block of donors for a batch of queries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.functions.arrays import (
    iter_batch_slices,
    index_within_run,
    to_ragged_list_array,
    to_matrix,
)

NEIGHBOURS_TYPE = "array<struct<distance: double, donor_id: long, value: double>>"
SEARCH_COLUMNS = ("features", "needs", "radius")
TILE_CELLS = 1 << 21
MIN_TILE_ROWS = 64
# Donors are prefiltered in groups of this size, using each group's minimum distance.
DONOR_GROUP_SIZE = 16
# Approximate distances use float32. Values are clipped so that their squares stay finite, and
# a cutoff large enough to have been affected by clipping accepts every donor.
CLIP, TRUSTED_CUTOFF = 1e15, 1e22
FLOAT32_INFO = np.finfo(np.float32)


def _deduplicate_rows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse indices."""
    as_bytes = np.ascontiguousarray(points).view(
        f"V{points.itemsize * points.shape[1]}"
    )
    return np.unique(as_bytes.ravel(), return_index=True, return_inverse=True)[1:]


class SearchRequests(NamedTuple):
    """Parallel arrays of query point index (``owner``), target index (``need``) and radius."""

    owner: np.ndarray
    need: np.ndarray
    radius: np.ndarray


class DonorMatches(NamedTuple):
    """Parallel arrays of request index, distance, donor id and donor value, one entry per match."""

    request: np.ndarray
    distance: np.ndarray
    donor_id: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[DonorMatches]) -> DonorMatches:
        """Concatenate batches of matches."""
        empty = (np.empty(0, int), np.empty(0), np.empty(0, int), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *batches)))

    @classmethod
    def best(cls, batches: Iterable[DonorMatches], k: int) -> DonorMatches:
        """Return each request's ``k`` nearest matches in order, breaking ties by lowest id."""
        matches = cls.joined(batches)
        order = np.lexsort((matches.donor_id, matches.distance, matches.request))
        order = order[index_within_run(matches.request[order]) < k]
        return cls(*(values[order] for values in matches))


class ResultTemplate(NamedTuple):
    """One output row per query and target, with the index of the corresponding request."""

    rows: pa.Table
    request_of: np.ndarray
    is_limited: bool

    def filled(self, matches: DonorMatches) -> pa.Table:
        """Append the ``neighbours`` column. A radius search drops rows with no matches."""
        entries = pa.StructArray.from_arrays(matches[1:], matches._fields[1:])
        counts = np.bincount(
            matches.request, minlength=self.request_of.max(initial=-1) + 1
        )
        neighbours = to_ragged_list_array(entries, counts).take(self.request_of)
        results = self.rows.append_column("neighbours", neighbours)
        return (
            results.filter(counts[self.request_of] > 0) if self.is_limited else results
        )


class QueryBatch(NamedTuple):
    """The deduplicated points and requests of a batch of queries, with its result template."""

    points: np.ndarray
    requests: SearchRequests
    form: ResultTemplate

    @classmethod
    def of(cls, queries: pa.Table) -> QueryBatch:
        """Build a batch in which duplicate queries share requests, sorted by ``owner``."""
        points = to_matrix(queries["features"])
        query_idx = pc.list_parent_indices(queries["needs"].combine_chunks()).to_numpy()
        targets = pc.list_flatten(queries["needs"]).to_numpy()
        has_radius = "radius" in queries.schema.names

        unique_idx, inverse = _deduplicate_rows(points)
        n_targets = targets.max(initial=0) + 1
        request_keys, request_idx = np.unique(
            inverse[query_idx] * n_targets + targets, return_inverse=True
        )
        radius = np.full(len(request_keys), 0.0 if has_radius else np.inf)
        if has_radius:
            np.maximum.at(radius, request_idx, queries["radius"].to_numpy()[query_idx])

        passthrough_cols = [
            name for name in queries.schema.names if name not in SEARCH_COLUMNS
        ]
        rows = (
            queries.select(passthrough_cols)
            .take(query_idx)
            .append_column("need", [targets])
        )
        template = ResultTemplate(rows, request_idx, has_radius)
        return cls(
            points[unique_idx],
            SearchRequests(*np.divmod(request_keys, n_targets), radius),
            template,
        )


def pair_distances(
    points, donors, point_idx: np.ndarray, donor_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's mean squared difference over the columns present in both.

    Sums use double precision and are accumulated in column order.
    """
    distances = np.empty(len(donor_idx))
    for batch in iter_batch_slices(len(donor_idx), points.shape[1]):
        squares = (points[point_idx[batch]] - donors[donor_idx[batch]]) ** 2
        distances[batch] = np.nancumsum(squares, axis=1)[:, -1] / (
            ~np.isnan(squares)
        ).sum(1)
    return distances


class DonorBlock:
    """A block of donors laid out for distance computation by matrix multiplication.

    A matrix product gives approximate distances to all donors. Candidates that could be among the
    nearest, allowing for worst-case rounding error, are re-ranked by exact distance, so the
    approximation never affects results or tie-breaking.
    """

    def __init__(self, donors: pa.Table) -> None:
        target_values = to_matrix(
            donors["offers" if "offers" in donors.schema.names else "features"]
        )
        # Group donors by available targets. Pad the last group with duplicates marked ineligible.
        order = (
            np.argsort(_deduplicate_rows(np.isnan(target_values))[1])
            if len(donors)
            else np.empty(0, int)
        )
        n_groups = -(-len(donors) // DONOR_GROUP_SIZE)
        self.bundles = np.arange(n_groups)[:, None] + n_groups * np.arange(
            DONOR_GROUP_SIZE
        )
        slot_rank = self.bundles.argsort(axis=None)
        donor_idx = order[slot_rank % max(len(donors), 1)]
        self.ids = donors["row_id"].to_numpy()[donor_idx]
        self.offers = target_values[donor_idx]
        self.points = to_matrix(donors["features"])[donor_idx]
        self.serves = np.ascontiguousarray(
            ~np.isnan(self.offers.T) & (slot_rank < len(donors))
        )
        has_eligible_donor = self.serves[:, self.bundles].any(axis=2)
        self.bundle_bars = np.where(has_eligible_donor, 0, np.inf).astype(
            np.float32, order="C"
        )
        self._lookalikes = {}

        self.centre = (
            np.median(np.nan_to_num(self.points[:64]), axis=0) if len(donors) else 0.0
        )
        values, present = self._rough(self.points)
        self.is_complete = bool(present.all())
        self.present = present.T
        ones = np.ones((len(values), 1), np.float32)
        self.with_gaps = np.hstack([-2 * values, values**2, present, ones]).T
        self.without_gaps = np.hstack(
            [-2 * values, (values**2).sum(1, keepdims=True), ones]
        ).T

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Find the ``k`` nearest donors per query and target, passing other columns through.

        Queries with a ``radius`` produce no row if this block has no donor within it. Duplicate
        queries are searched only once.
        """
        points, requests, template = QueryBatch.of(queries)
        return template.filled(self.neighbours(points, requests, k))

    def neighbours(
        self, points: np.ndarray, requests: SearchRequests, k: int
    ) -> DonorMatches:
        """Return each request's ``k`` nearest donors. Requests must be sorted by ``owner``."""
        point_idx, targets, radius = requests
        matches = []
        tile_cells = max(TILE_CELLS, MIN_TILE_ROWS * len(self.ids))
        for tile in iter_batch_slices(
            len(points) if len(self.ids) else 0, len(self.ids), tile_cells
        ):
            span = slice(*point_idx.searchsorted([tile.start, tile.stop]))
            with np.errstate(divide="ignore", over="ignore"):
                tile_requests = SearchRequests(
                    point_idx[span] - tile.start, targets[span], radius[span]
                )
                request_idx, donor_idx = self._shortlist(points[tile], tile_requests, k)
                request_idx += span.start
                distances = pair_distances(
                    points, self.points, point_idx[request_idx], donor_idx
                )
            values = self.offers[donor_idx, targets[request_idx]]
            matches.append(
                DonorMatches.best(
                    [DonorMatches(request_idx, distances, self.ids[donor_idx], values)],
                    k,
                )
            )
        return DonorMatches.joined(matches)

    def _cutoffs(
        self, requests: SearchRequests, approx_distances, group_minima, norms, k: int
    ) -> np.ndarray:
        """Return an upper bound on the approximate distance of each request's true ``k`` nearest.

        The bound is the distance to the k-th eligible donor in the nearest few groups, capped at
        the request's radius, plus a tolerance for rounding error.
        """
        point_idx, targets, radius = requests
        n_probe = min(2 * k, len(self.bundles))
        donors = self.bundles[
            group_minima.argpartition(n_probe - 1)[:, :n_probe]
        ].reshape(-1, n_probe * DONOR_GROUP_SIZE)
        is_eligible = self.serves[targets[:, None], donors]
        distances = np.where(
            is_eligible, approx_distances[point_idx[:, None], donors], np.inf
        )
        kth_distance = (
            np.sort(distances)[:, k - 1] if distances.shape[1] >= k else np.inf
        )
        cutoff = np.minimum(kth_distance, radius)
        tolerance = 8 * FLOAT32_INFO.eps * (len(self.with_gaps) + 4)
        cutoff += tolerance * (norms[point_idx] + np.abs(cutoff)) + 1e-30
        return np.where(cutoff > TRUSTED_CUTOFF, FLOAT32_INFO.max, cutoff).astype(
            np.float32
        )

    def _shortlist(
        self, points: np.ndarray, requests: SearchRequests, k: int
    ) -> tuple[np.ndarray, ...]:
        """Pair each request with every donor that may be among its ``k`` nearest."""
        point_idx, targets, _ = requests
        approx_distances, norms = self._rough_distances(points)
        group_minima = approx_distances.reshape(len(points), DONOR_GROUP_SIZE, -1).min(
            axis=1
        )[point_idx]
        group_minima += self.bundle_bars[targets]
        cutoff = self._cutoffs(requests, approx_distances, group_minima, norms, k)[
            :, None
        ]

        is_candidate = group_minima <= cutoff
        # A large share of groups passing the cutoff indicates that many donors are tied.
        has_many_ties = is_candidate.sum(axis=1) > max(len(self.bundles) // 8, 4 * k)
        is_candidate[has_many_ties] = False
        request_idx, group_idx = np.divmod(
            np.flatnonzero(is_candidate), len(self.bundles)
        )
        candidates = [(request_idx, self.bundles[group_idx])]
        requests_by_pattern = defaultdict(list)
        for request_idx in np.flatnonzero(has_many_ties):
            requests_by_pattern[
                np.isnan(points[point_idx[request_idx]]).tobytes(), targets[request_idx]
            ].append(request_idx)
        for (missing_mask, target), requests in requests_by_pattern.items():
            candidates.append(
                (np.array(requests), self._contenders(missing_mask, target, k)[None])
            )

        pairs = []
        for request_idx, donors in candidates:
            is_match = (
                approx_distances[point_idx[request_idx, None], donors]
                <= cutoff[request_idx]
            )
            is_match &= self.serves[targets[request_idx, None], donors]
            donor_idx = np.broadcast_to(donors, is_match.shape)[is_match]
            pairs.append((request_idx.repeat(is_match.sum(axis=1)), donor_idx))
        return tuple(map(np.concatenate, zip(*pairs)))

    def _contenders(self, missing_mask: bytes, target: int, k: int) -> np.ndarray:
        """Return the ``k`` eligible donors with the lowest ids from each group of tied donors.

        Donors that differ only in the columns flagged by ``missing_mask`` tie for every query with
        that missingness pattern, and there may be thousands of them.
        """
        if missing_mask not in self._lookalikes:
            tie_group = _deduplicate_rows(
                self.points[:, ~np.frombuffer(missing_mask, bool)]
            )[1]
            order = np.lexsort((self.ids, tie_group))
            self._lookalikes[missing_mask] = order.astype(np.int32), tie_group[
                order
            ].astype(np.int32)
        donors, tie_group = self._lookalikes[missing_mask]
        is_eligible = self.serves[target, donors]
        donors = donors[is_eligible]
        tie_group = tie_group[is_eligible]
        return np.concatenate([donors[:k], donors[k:][tie_group[k:] != tie_group[:-k]]])

    def _rough(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = np.clip(points - self.centre, -CLIP, CLIP)
        return np.nan_to_num(centred).astype(np.float32), (~np.isnan(points)).astype(
            np.float32
        )

    def _rough_distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate mean squared differences to all donors, and squared point norms.

        The distance is infinite for a pair with no column present in both.
        """
        values, present = self._rough(points)
        norms = (values**2).sum(1)
        if self.is_complete and present.all():
            terms = (
                np.column_stack([values, np.ones_like(norms), norms]) / points.shape[1]
            )
            return terms @ self.without_gaps, norms
        terms = np.column_stack(
            [values, present, values**2, np.full_like(norms, 1e-32)]
        )
        distances = terms @ self.with_gaps
        distances /= present @ self.present
        return distances, norms
