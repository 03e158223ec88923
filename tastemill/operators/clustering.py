"""Taste clusters: k-means on latent factors, and per-cluster rating statistics."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, desc, lit, when, xxhash64

from tastemill.functions.arrays import (
    augment_left,
    augment_right,
    find_nearest_centers,
    squared_norms,
    sum_rows_by_label,
    to_matrix,
    to_list_array,
)
from tastemill.operators.als import MODEL_SEED
from tastemill.operators.grouping import sum_over_batches
from tastemill.operators.joins import join_dimension
from tastemill.operators.ranking import top_n_items

logger = logging.getLogger(__name__)

N_CLUSTERS = 10
N_FAVORITES = 10
N_STARTS = 16
START_SAMPLE = 8192
MAX_CENTERS = 10_000
MAX_ITERATIONS = 300
BOOST_SHARE = 0.5


@dataclass(frozen=True)
class ClusterCenters:
    """Cluster ids in ascending order and their centers, small enough to send to every task."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def from_frame(cls, centers: DataFrame) -> ClusterCenters:
        """Load centers from a ``(cluster_id, features)`` DataFrame."""
        table = centers.orderBy("cluster_id").limit(MAX_CENTERS + 1).toArrow()
        if not 0 < table.num_rows <= MAX_CENTERS:
            raise ValueError(f"between 1 and {MAX_CENTERS} cluster centers are needed")
        return cls(
            table["cluster_id"].to_numpy().astype(np.int64),
            to_matrix(table["features"]),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a ``(cluster_id, features)`` DataFrame."""
        table = pa.table(
            {"cluster_id": self.ids, "features": to_list_array(self.points)}
        )
        return spark.createDataFrame(table).coalesce(1)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_id`` and its ``squared_distance``; ties go to the lowest id."""

        @arrow_udf("cluster_id bigint, squared_distance double")
        def find_nearest_cluster(features: pa.Array) -> pa.Array:
            indices, squared_distances = find_nearest_centers(
                to_matrix(features), self.points
            )
            field_names = ["cluster_id", "squared_distance"]
            return pa.StructArray.from_arrays(
                [self.ids[indices], squared_distances], field_names
            )

        assigned = vectors.withColumn("_nearest", find_nearest_cluster("features"))
        return assigned.select(*vectors.columns, "_nearest.*")


def fit_kmeans(
    vectors: DataFrame,
    k: int = N_CLUSTERS,
    seed: int = MODEL_SEED,
    n_starts: int = N_STARTS,
) -> ClusterCenters:
    """Fit k-means on a materialized table of ids and ``features``, independent of its partitioning.

    Runs ``n_starts`` greedy k-means++ initializations on ``START_SAMPLE`` vectors, sampled by a
    seeded hash of their ids. Lloyd's algorithm then refines the lowest-cost result on all vectors,
    logging a warning if it does not converge within ``MAX_ITERATIONS``. Given at least ``k``
    distinct vectors, all ``k`` clusters are non-empty.
    """
    sample_key = xxhash64(
        lit(seed), *(name for name in vectors.columns if name != "features")
    )
    sample_df = (
        vectors.select(sample_key.alias("lot"), "features")
        .orderBy("lot")
        .limit(START_SAMPLE)
    )
    sample = to_matrix(sample_df.toArrow()["features"])
    if not len(sample):
        return ClusterCenters(np.arange(0), np.empty((0, 0)))

    @arrow_udf("cost double, points array<array<double>>")
    def initialize_centers(run_ids: pa.Array) -> pa.Array:
        return pa.array(
            [_start(sample, k, [seed, run_id]) for run_id in run_ids.to_pylist()]
        )

    init_runs = vectors.sparkSession.range(n_starts).select(
        initialize_centers("id").alias("start")
    )
    best_init = np.array(min(init_runs.select("start.*").collect()).points)
    points = vectors.select("features")
    centers, counts, _ = _run_lloyd(
        points, ClusterCenters(np.arange(len(best_init)), best_init), MAX_ITERATIONS
    )
    nonempty = ClusterCenters(
        np.arange(np.count_nonzero(counts)), centers.points[counts > 0]
    )
    return (
        nonempty
        if len(nonempty.ids) == k
        else _reseed_empty_clusters(points, nonempty, k)
    )


def refine_centers(
    vectors: DataFrame, centers: ClusterCenters, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Refine the given centers with Lloyd's algorithm on materialized vectors until convergence.

    Returns ``cluster_id, features, n_members, cost``. An empty cluster's center is left unchanged.
    """
    centers, counts, costs = _run_lloyd(
        vectors.select("features"), centers, max_iterations
    )
    columns = {"cluster_id": centers.ids, "features": to_list_array(centers.points)}
    table = pa.table({**columns, "n_members": counts.astype(np.int64), "cost": costs})
    return vectors.sparkSession.createDataFrame(table)


def compute_cluster_item_stats(ratings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the rating count, sum and mean per cluster and item."""
    joined = join_dimension(
        ratings, assignments.select("user_id", "cluster_id"), "user_id"
    )
    return joined.groupBy("cluster_id", "item_id").agg(
        count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        avg("rating").alias("mean_rating"),
    )


def favorites(stats: DataFrame, n: int = N_FAVORITES) -> DataFrame:
    """Return each cluster's top ``n`` items by rating count, ignoring the rating values."""
    return top_n_items(
        stats.filter("n_ratings > 0"), n, by="n_ratings", key="cluster_id"
    )


def boost_same_cluster_scores(scores: DataFrame) -> DataFrame:
    """Boost the scores of items flagged ``same_cluster`` by half of the user's ``mean_score``.

    The original score is kept as ``base_score``.
    """
    boost = when(col("same_cluster"), BOOST_SHARE * col("mean_score")).otherwise(0.0)
    base_score = col("score").alias("base_score")
    boosted_score = (col("score") + boost).alias("score")
    return scores.select(
        "user_id", "item_id", base_score, "same_cluster", boosted_score
    )


def _start(sample: np.ndarray, k: int, seed: list[int]) -> dict:
    """Return up to ``k`` centers and their cost on the sample, using greedy k-means++ and Lloyd."""
    rng = np.random.default_rng(seed)
    centers = [sample[rng.integers(len(sample))]]
    min_sq_dists = squared_norms(sample - centers[0])
    while len(centers) < k and min_sq_dists.any():
        candidates = rng.choice(
            sample, 2 + int(math.log(k)), p=min_sq_dists / min_sq_dists.sum()
        )
        new_sq_dists = np.minimum(
            min_sq_dists,
            [squared_norms(sample - candidate) for candidate in candidates],
        )
        best_index = new_sq_dists.sum(axis=1).argmin()
        centers = [*centers, candidates[best_index]]
        min_sq_dists = new_sq_dists[best_index]

    centers = np.array(centers)
    augmented_sample = augment_left(sample)
    labels = None
    for _ in range(MAX_ITERATIONS):
        labels, previous_labels = (augmented_sample @ augment_right(centers).T).argmin(
            axis=1
        ), labels
        if np.array_equal(labels, previous_labels):
            break
        sizes = np.bincount(labels, minlength=len(centers))[:, None]
        means = sum_rows_by_label(labels, sample, len(centers)) / np.maximum(sizes, 1)
        centers = np.where(sizes > 0, means, centers)
    return {
        "cost": squared_norms(sample - centers[labels]).sum(),
        "points": centers.tolist(),
    }


def _run_lloyd(
    points: DataFrame, centers: ClusterCenters, max_iterations: int
) -> tuple[ClusterCenters, np.ndarray, np.ndarray]:
    """Return the final centers with their member counts and costs, using one scan per iteration."""
    for iteration in range(max_iterations + 1):
        counts, costs, sums = _compute_cluster_totals(points, centers.points)
        sizes = counts[:, None]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers.points)
        shift = np.abs(means - centers.points).max(axis=1)
        if (shift <= 1e-14 * np.abs(means).max(axis=1)).all():
            break
        if iteration == max_iterations:
            logger.warning("k-means has not settled in %d iterations", max_iterations)
            break
        centers = replace(centers, points=means)
    return centers, counts, costs


def _compute_cluster_totals(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, ...]:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        labels, squared_distances = find_nearest_centers(features, centers)
        terms = np.column_stack([np.ones(len(features)), squared_distances, features])
        return sum_rows_by_label(labels, terms, len(centers))

    totals = sum_over_batches(
        points, aggregate_batch, (len(centers), centers.shape[1] + 2)
    )
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def _reseed_empty_clusters(
    points: DataFrame, centers: ClusterCenters, k: int
) -> ClusterCenters:
    """Reseed each missing cluster at the point farthest from its nearest center.

    Clusters can end up empty when there are many duplicate vectors.
    """
    while len(centers.ids) < k:
        farthest = (
            centers.assign(points).orderBy(desc("squared_distance"), "features").first()
        )
        if farthest.squared_distance == 0:
            break
        candidates = np.vstack([centers.points, farthest.features])
        nonempty = candidates[_compute_cluster_totals(points, candidates)[0] > 0]
        centers = ClusterCenters(np.arange(len(nonempty)), nonempty)
    refined, counts, _ = _run_lloyd(points, centers, MAX_ITERATIONS)
    return refined if counts.all() else centers
