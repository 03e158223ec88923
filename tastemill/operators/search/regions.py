"""Strategies for partitioning a vector space into regions that a search can prune.

A search minimizes a *cost*: the distance, or the negated dot product. Candidates are prefiltered by
an approximate cost (``rough_cost``), computed as one matrix product of the transformed vectors, and
only those that pass are scored exactly.
"""

from __future__ import annotations

import numpy as np

from tastemill.functions import arrays

# Well above the relative rounding error of a low-dimensional dot product.
ROUNDING_MARGIN = 1e-12
SAMPLES_PER_REGION = 32
LLOYD_ITERATIONS = 4
SHELL_RATIO = 1.15
REFINEMENT_FACTOR = 2


class VoronoiRegions:
    """Partitioning for Euclidean distance that assigns each vector to its nearest center."""

    lift_queries = staticmethod(arrays.augment_left)
    lift_points = staticmethod(arrays.augment_right)
    rough_cost = staticmethod(np.square)

    def __init__(self, points: np.ndarray, count: int):
        sample = np.random.default_rng(0).permutation(points)[
            : count * SAMPLES_PER_REGION
        ]
        self.centers = np.unique(sample[:count], axis=0)
        for _ in range(LLOYD_ITERATIONS):
            labels = self.locate(sample)[0]
            sizes = np.bincount(labels)
            sums = arrays.sum_rows_by_label(labels, sample, len(sizes))
            self.centers = sums[sizes > 0] / sizes[sizes > 0, None]

    @staticmethod
    def cost(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return row-wise distances, summed in a fixed order so that equal vectors tie exactly."""
        return np.sqrt(sum(((queries - points) ** 2).T))

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's region id and its distance from that region's center (``reach``)."""
        left = arrays.augment_left(points)
        right = arrays.augment_right(self.centers)
        labels = np.empty(len(points), dtype=np.int64)
        for rows in arrays.iter_row_blocks(len(left), len(right)):
            labels[rows] = (left[rows] @ right.T).argmin(axis=1)
        return labels, self.cost(points, self.centers[labels])

    def bounds(
        self,
        queries: np.ndarray,
        effort: np.ndarray,
        region_ids: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the approximate cost for each query and region.

        A region lies within a ball of the given radius around its center, and beyond the hyperplane
        that bisects its center and the query's nearest center. The larger of the two distances is
        used. An ``effort`` below 1 inflates the bounds, so more regions are pruned.
        """
        centers = self.centers[region_ids]
        augmented = arrays.augment_right(self.centers[region_ids])
        sq_dists = arrays.augment_left(queries) @ augmented.T
        max_sq_norms = (np.sqrt(arrays.squared_norms(centers)) + radii) ** 2
        nearest = sq_dists.argmin(axis=1)
        min_sq_dists = sq_dists.min(axis=1, keepdims=True)
        sq_dists -= ROUNDING_MARGIN * np.add.outer(
            arrays.squared_norms(queries), max_sq_norms
        )
        nearest, inverse = np.unique(nearest, return_inverse=True)
        center_dists = arrays.pairwise_distances(
            arrays.augment_left(centers[nearest]), augmented
        )
        plane_dists = (sq_dists - min_sq_dists) / np.where(
            center_dists > 0, 2 * center_dists, np.inf
        )[inverse]
        ball_dists = np.sqrt(sq_dists.clip(0)) - radii
        return np.maximum(ball_dists, plane_dists).clip(0) ** 2 / effort[:, None]


class RefinedVoronoiRegions(VoronoiRegions):
    """Smaller Voronoi regions, whose bounds are valid only for the points they were built from.

    A region's points rarely reach the bisecting hyperplane to another center, and the fewer points
    it has, the larger the clearance. Computing that clearance for every pair of regions takes
    another pass over the points, which is worthwhile if there are about as many queries as points.
    """

    def __init__(self, points: np.ndarray, count: int):
        super().__init__(points, REFINEMENT_FACTOR * count)
        labels = self.locate(points)[0]
        self._lifted = arrays.augment_right(self.centers)
        center_dists = arrays.pairwise_distances(
            arrays.augment_left(self.centers), self._lifted
        )
        self._spans = np.where(center_dists > 0, 2 * center_dists, np.inf)

        # Entry [i, j] is the minimum, over the points of region j, of the squared distance to
        # center i minus the squared distance to center j.
        self._clearance, sq_norms = np.zeros_like(center_dists), arrays.squared_norms(
            self.centers
        )
        for region_id in np.unique(labels):
            members, planes = (
                points[labels == region_id],
                (self._lifted - self._lifted[region_id]).T,
            )
            blocks = arrays.iter_row_blocks(len(members), len(self.centers))
            minima = [
                (arrays.augment_left(members[rows]) @ planes).min(axis=0)
                for rows in blocks
            ]
            scale = arrays.squared_norms(members).max() + sq_norms + sq_norms[region_id]
            self._clearance[:, region_id] = (
                np.min(minima, axis=0) - ROUNDING_MARGIN * scale
            )

    def bounds(
        self,
        queries: np.ndarray,
        effort: np.ndarray,
        region_ids: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the approximate cost for each query and region.

        Distances are projected onto the line from the query's nearest center to the region's center.
        """
        sq_dists = arrays.augment_left(queries) @ self._lifted.T
        nearest = sq_dists.argmin(axis=1)
        margins = ROUNDING_MARGIN * arrays.squared_norms(queries)
        sq_dists -= (sq_dists.min(axis=1) + margins)[:, None]
        projected_dists = (sq_dists + self._clearance[nearest]) / self._spans[nearest]
        return projected_dists.take(region_ids, axis=1).clip(0) ** 2 / effort[:, None]


class ShellRegions:
    """Partitioning for dot products: shells of similar norm, split into cells of similar direction.

    ``q . x`` is at most ``|q|`` times the shell's outer radius (Teflioudi, 2015), and at most
    ``q . center + |q| * radius`` within a cell (Ram and Gray, 2012).
    """

    lift_queries = staticmethod(np.negative)
    lift_points = staticmethod(np.asarray)
    rough_cost = staticmethod(np.asarray)

    def __init__(self, points: np.ndarray, count: int):
        norms = np.sqrt(arrays.squared_norms(points))
        edges = [norms.max()]
        for norm in np.quantile(
            norms, np.arange(count - 1, 0, -1) / count, method="lower"
        ):
            if norm * SHELL_RATIO < edges[0]:
                edges.insert(0, norm)
        self.edges = np.append(edges[:-1], np.finfo(float).max ** 0.5)
        shell_ids = np.searchsorted(self.edges, norms)
        points_by_shell = (
            points[shell_ids == shell_id] for shell_id in range(len(edges))
        )
        self.shells = [
            VoronoiRegions(members, max(round(count * len(members) / len(points)), 1))
            for members in points_by_shell
        ]
        self.centers = np.vstack([shell.centers for shell in self.shells])
        self.outer = self.edges.repeat([len(shell.centers) for shell in self.shells])

    @staticmethod
    def cost(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return row-wise negated dot products, summed in a fixed order so equal vectors tie."""
        return -sum((queries * points).T)

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cell id and its distance from that cell's center (``reach``)."""
        shell_ids = np.searchsorted(self.edges, np.sqrt(arrays.squared_norms(points)))
        labels = np.searchsorted(self.outer, self.edges)[shell_ids]
        dists = np.empty(len(points))
        for shell_id in np.unique(shell_ids):
            cell_ids, dists[shell_ids == shell_id] = self.shells[shell_id].locate(
                points[shell_ids == shell_id]
            )
            labels[shell_ids == shell_id] += cell_ids
        return labels, dists

    def bounds(
        self,
        queries: np.ndarray,
        effort: np.ndarray,
        region_ids: np.ndarray,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Return a cost lower bound per query and cell; ``effort`` below 1 shrinks the radii."""
        centers = self.centers[region_ids]
        query_norms = np.sqrt(arrays.squared_norms(queries))
        cell_bounds = queries @ centers.T + np.outer(
            query_norms * np.sqrt(effort), radii
        )
        margin = ROUNDING_MARGIN * (np.sqrt(arrays.squared_norms(centers)) + radii)
        max_scores = np.minimum(
            cell_bounds, np.outer(query_norms, self.outer[region_ids])
        )
        return -max_scores - np.outer(query_norms, margin)


Regions = VoronoiRegions | ShellRegions
