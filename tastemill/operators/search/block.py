"""Per-task search: match a batch of queries against a bounded-size block of vectors.

Pairs are stored as a two-row array: query row indices in the batch and vector indices in the
block. Vectors are sorted by id, so ties are broken by the lower index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions import arrays
from tastemill.operators.search.regions import ROUNDING_MARGIN, Regions

REGION_SIZE = 384
MAX_RUN = 640
ENTRIES_PER_PASS = 1 << 22


class SearchBlock:
    """Vectors ``(match_id, features)`` partitioned into short runs, each within one region."""

    def __init__(self, vectors: pa.Table, space: type[Regions]):
        vectors = vectors.sort_by("match_id")
        self.ids = vectors["match_id"].to_numpy()
        self.points = arrays.to_matrix(vectors["features"])
        self.space = space(self.points, max(len(self.ids) // REGION_SIZE, 1))
        self.copy_no = _count_prior_duplicates(self.points)

        region_ids, radii = self.space.locate(self.points)
        order = np.lexsort((self.copy_no, region_ids))
        starts = np.flatnonzero(
            arrays.positions_within_runs(region_ids[order]) % MAX_RUN == 0
        )
        self.runs = [np.sort(run) for run in np.split(order, starts[1:])]
        self.run_of = np.searchsorted(starts, np.argsort(order), side="right") - 1
        self.run_region, self.run_copy_no = (
            region_ids[order[starts]],
            self.copy_no[order[starts]],
        )
        self.run_reach = np.maximum.reduceat(radii[order], starts)

    def answer(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield ``query_id, k, rank, match_id, cost`` for each query's top ``k`` matches."""
        for k in pc.unique(queries["k"]).to_pylist():
            query_group = queries.filter(pc.equal(queries["k"], k))
            effective_k = min(k, len(self.ids))
            batch_size = max(
                ENTRIES_PER_PASS // max(effective_k, len(self.runs), MAX_RUN), 1
            )
            for start in range(0, query_group.num_rows, batch_size):
                yield self._best(query_group.slice(start, batch_size), effective_k)

    def _best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        vectors = arrays.to_matrix(queries["features"])
        rows, indices = self._finalists(queries, vectors, k)
        costs = self.space.cost(vectors[rows], self.points[indices])
        order = np.lexsort((indices, costs, rows))
        ranks = arrays.positions_within_runs(rows[order]).astype(np.int32) + 1
        top_k = order[ranks <= k]
        matches = queries.select(["query_id", "k"]).take(rows[top_k])
        matches = matches.append_column("rank", ranks[ranks <= k])
        matches = matches.append_column("match_id", self.ids[indices[top_k]])
        return matches.append_column("cost", costs[top_k])

    def _finalists(
        self, queries: pa.RecordBatch, vectors: np.ndarray, k: int
    ) -> np.ndarray:
        """Return candidate pairs for each query's top ``k``, allowing for rounding error.

        Each query first scans the run with the smallest lower bound, then the remaining runs whose
        bound is within its cost limit.
        """
        augmented = self.space.lift_queries(vectors)
        effort = queries["effort"].to_numpy()
        bounds = np.empty((len(self.runs), len(vectors)))
        best_run = np.empty(len(vectors), int)
        for rows in arrays.iter_row_blocks(len(vectors), len(self.runs)):
            row_bounds = self.space.bounds(
                vectors[rows], effort[rows], self.run_region, self.run_reach
            )
            bounds[:, rows], best_run[rows] = row_bounds.T, row_bounds.argmin(axis=1)
        excluded = self._excluded_pairs(queries)
        offsets = np.searchsorted(
            self.run_of[excluded[1]], np.arange(len(self.runs) + 1)
        )

        # Among tied vectors, only the lowest ids can qualify: k of them plus one per exclusion.
        # Duplicate vectors always tie, as do all dot products with a zero query.
        n_needed = k + np.bincount(excluded[0], minlength=len(vectors))
        all_tied = ~augmented.any(axis=1)
        limits = np.where(
            all_tied, -np.inf, self.space.rough_cost(queries["limit"].to_numpy())
        )

        candidate_filter = _CandidateFilter(augmented, limits, k)
        for is_first_pass in (True, False):
            for run_id, run in reversed(list(enumerate(self.runs))):
                should_scan = ((best_run == run_id) == is_first_pass) & (
                    self.run_copy_no[run_id] < n_needed
                )
                should_scan &= bounds[run_id] <= candidate_filter.limits
                if should_scan.any():
                    run_excluded = excluded[:, offsets[run_id] : offsets[run_id + 1]]
                    points = self.space.lift_points(self.points[run])
                    candidate_filter.scan(
                        np.flatnonzero(should_scan),
                        run,
                        points,
                        run_excluded[:, should_scan[run_excluded[0]]],
                    )
        pairs = candidate_filter.tighten()
        pairs = pairs[:, self.copy_no[pairs[1]] < n_needed[pairs[0]]]
        return np.hstack([pairs, self._lowest_ids(n_needed * all_tied, excluded)])

    def _excluded_pairs(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return the excluded pairs whose vector is in this block, sorted by run."""
        ids = queries["excluded"].flatten().to_numpy()
        rows = pc.list_parent_indices(queries["excluded"]).to_numpy()
        indices = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
        in_block = np.flatnonzero(self.ids[indices] == ids)
        return np.stack([rows, indices]).take(
            in_block[np.argsort(self.run_of[indices[in_block]])], axis=1
        )

    def _lowest_ids(self, counts: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(counts)), counts.clip(max=len(self.ids)))
        pairs = np.stack([rows, arrays.positions_within_runs(rows)])
        stride = np.array([len(self.ids), 1])
        return pairs[:, ~np.isin(stride @ pairs, stride @ excluded)]


class _CandidateFilter:
    """Collects pairs by approximate cost, lowering each query's limit to its ``k``-th best so far."""

    def __init__(self, augmented_queries: np.ndarray, limits: np.ndarray, k: int):
        self.limits = limits
        self._lifted = augmented_queries
        self._k = k
        self._pairs = [np.empty((2, 0), dtype=np.int64)]
        self._cost_ranges = [np.empty((2, 0))]
        self._room = 2 * k * len(augmented_queries)

    def scan(
        self,
        rows: np.ndarray,
        places: np.ndarray,
        points: np.ndarray,
        excluded: np.ndarray,
    ) -> None:
        """Score the query ``rows`` against the augmented ``points`` at block indices ``places``.

        Both ``rows`` and ``places`` must be sorted.
        """
        queries = self._lifted.take(rows, axis=0)
        k = self._k
        approx_costs = queries @ points.T
        approx_costs[
            np.searchsorted(rows, excluded[0]), np.searchsorted(places, excluded[1])
        ] = np.inf
        margins = ROUNDING_MARGIN * (np.abs(queries) @ np.abs(points).max(axis=0))
        unbounded = np.isinf(self.limits[rows])
        if len(places) >= k and unbounded.any():
            kth_costs = np.partition(approx_costs[unbounded], k - 1)[:, k - 1]
            self.limits[rows[unbounded]] = kth_costs + margins[unbounded]

        # Most rows have no point within their limit; the row minimum rules them out fastest.
        limits = self.limits[rows] + margins
        active_rows = np.flatnonzero(~(approx_costs.min(axis=1) > limits))
        within_limit = np.empty((len(active_rows), len(places)), bool)
        for chunk in arrays.iter_row_blocks(*within_limit.shape):
            within_limit[chunk] = (
                approx_costs[active_rows[chunk]] <= limits[active_rows[chunk], None]
            )
        row_idx, col_idx = np.divmod(np.flatnonzero(within_limit), len(places))
        row_idx = active_rows[row_idx]
        self._pairs.append(np.stack([rows[row_idx], places[col_idx]]))
        self._cost_ranges.append(
            approx_costs[row_idx, col_idx] + np.outer([-1, 1], margins[row_idx])
        )
        self._room -= len(row_idx)
        if self._room < 0:
            self.tighten()

    def tighten(self) -> np.ndarray:
        """Lower the limits using the candidates so far and return the pairs still within them."""
        pairs = np.hstack(self._pairs)
        cost_ranges = np.hstack(self._cost_ranges)
        rows, (lower, upper) = pairs[0], cost_ranges
        order = np.argsort(upper)
        downcast_rows = rows.astype(np.min_scalar_type(len(self.limits)))
        order = order[np.argsort(downcast_rows[order], kind="stable")]
        kth_idx = order[arrays.positions_within_runs(rows[order]) == self._k - 1]
        self.limits[rows[kth_idx]] = np.minimum(
            self.limits[rows[kth_idx]], upper[kth_idx]
        )

        keep_idx = np.flatnonzero(np.isfinite(lower) & (lower <= self.limits[rows]))
        self._pairs, self._cost_ranges = [pairs.take(keep_idx, axis=1)], [
            cost_ranges.take(keep_idx, axis=1)
        ]
        self._room = max(len(keep_idx), self._k * len(self.limits))
        return self._pairs[0]


def _count_prior_duplicates(points: np.ndarray) -> np.ndarray:
    """Return the number of earlier identical rows for each row."""
    order = np.lexsort(points.T)
    differs = np.append(False, (points[order[1:]] != points[order[:-1]]).any(axis=1))
    return arrays.positions_within_runs(np.cumsum(differs))[np.argsort(order)]
