"""Approximate user-based neighbor recommendations for all users.

Scoring every item for every user costs O(users * ratings). Instead, users are clustered into
segments, all items are scored once per segment center, and exact scores are computed only for the
shortlist of each user's segment. Shortlists are extended until they reach the target recall on a
sample of users, and extended further for users who have already seen too many shortlisted items.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tastemill.functions.arrays import to_matrix, to_list_array
from tastemill.operators import matrix, ranking
from tastemill.operators.clustering import ClusterCenters
from tastemill.operators.grouping import TileGrid, materialize_hot_keys
from tastemill.operators.joins import join_dimension
from tastemill.operators.leaders import (
    PARTS,
    SLICE,
    RatingSlices,
    sum_partial_scores,
    filter_unseen_scores,
)
from tastemill.operators.search.index import hash_sample
from tastemill.operators.search.regions import SAMPLES_PER_REGION, VoronoiRegions
from tastemill.runtime import materialize, create_local_df, run_steps_concurrently

RECALL = 0.88
CHECKED_USERS = 128
FIRST_FACTOR, GROWTH = 16, 4
MIN_SEGMENTS, MAX_SEGMENTS = 16, 1024
MIN_SAMPLED_COPIES = 8
TILE_SIDE = 4096

LISTS = "user_id bigint, rank int, item_id bigint, score double"


def recommend(
    ratings: DataFrame,
    user_vectors: DataFrame,
    items: DataFrame,
    n: int = ranking.DEFAULT_TOP_N,
    recall: float = RECALL,
) -> DataFrame:
    """Return each user's approximate top ``n`` unseen ``items``, with exact neighbor scores."""
    spark = ratings.sparkSession
    n_users = user_vectors.count()
    if n_users == 0:
        return create_local_df(spark, [], LISTS)
    centers = _fit_segment_centers(user_vectors, n_users)
    users = ClusterCenters(np.arange(len(centers)), centers).assign(user_vectors)
    users, ratings = run_steps_concurrently(
        spark, partial(materialize, users), partial(materialize, ratings)
    )
    sample_users = hash_sample(users, "user_id", CHECKED_USERS, n_users)
    rating_slices = RatingSlices.of(ratings, user_vectors, items)
    rating_slices.slices.persist(StorageLevel.DISK_ONLY)
    try:
        return _build_recommendations(
            rating_slices, centers, users, sample_users, ratings, n, recall
        )
    finally:
        rating_slices.slices.unpersist()


def _build_recommendations(
    rating_slices: RatingSlices,
    centers: np.ndarray,
    users: DataFrame,
    sample_users: DataFrame,
    ratings: DataFrame,
    n: int,
    recall: float,
) -> DataFrame:
    """Materialize recommendations for all users in several passes over the cached rating slices."""
    exact_top_n = ranking.top_n_items(
        rating_slices.candidates(sample_users.drop("cluster_id"), n), n
    )
    exact_top_n = materialize(exact_top_n.join(sample_users, "user_id"))
    shortlist_size = FIRST_FACTOR * n
    shortlists = _build_shortlists(rating_slices, centers, users, shortlist_size)
    while (
        shortlist_size < rating_slices.n_items
        and _compute_shortlist_recall(exact_top_n, shortlists) < recall
    ):
        shortlist_size *= GROWTH
        shortlists = _build_shortlists(rating_slices, centers, users, shortlist_size)

    results, min_unseen = [], shortlist_size // 2
    while True:
        users = materialize(_with_seen_counts(users, shortlists, ratings))
        is_covered = lit(shortlist_size >= rating_slices.n_items) | (
            col("n_seen") <= shortlist_size - min_unseen
        )
        results.append(
            materialize(
                _rescore(users.filter(is_covered), shortlists, rating_slices, n)
            )
        )
        users = users.filter(~is_covered)
        min_rating_count = users.agg(F.min("n_cells")).first()[0]
        if min_rating_count is None:
            return reduce(DataFrame.union, results)
        shortlist_size = max(shortlist_size * GROWTH, min_unseen + min_rating_count)
        shortlists = _build_shortlists(rating_slices, centers, users, shortlist_size)


def _fit_segment_centers(user_vectors: DataFrame, n_users: int) -> np.ndarray:
    """Fit centers on a sample of users, adding each frequently duplicated vector as a center."""
    n_segments = min(max(math.isqrt(n_users), MIN_SEGMENTS), MAX_SEGMENTS)
    sample = hash_sample(
        user_vectors, "user_id", n_segments * SAMPLES_PER_REGION, n_users
    ).toArrow()
    points = to_matrix(sample["features"])
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    frequent_points = unique_points[counts >= MIN_SAMPLED_COPIES]
    return np.vstack([frequent_points, VoronoiRegions(points, n_segments).centers])


def _build_shortlists(
    rating_slices: RatingSlices, centers: np.ndarray, users: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` items at the users' segment centers, as ``segment, item_id``."""
    segment_ids = (
        users.select("cluster_id").distinct().toArrow()["cluster_id"].to_numpy()
    )
    points = {"user_id": segment_ids, "features": to_list_array(centers[segment_ids])}
    points = pa.table(points | {"cluster_id": pa.nulls(len(segment_ids), pa.int64())})
    top_items = ranking.top_n_items(
        rating_slices.at_points(points, size, skip_seen=False), size
    )
    return materialize(top_items.selectExpr("user_id AS segment", "item_id"))


def _with_shortlist_flag(pairs: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Add ``offered``: 1 if the item is on the shortlist of the row's ``cluster_id``, else 0."""
    flags = shortlists.selectExpr("segment AS cluster_id", "item_id", "1 AS offered")
    return join_dimension(pairs, flags, ["cluster_id", "item_id"], "left").fillna(
        0, "offered"
    )


def _compute_shortlist_recall(exact_top_n: DataFrame, shortlists: DataFrame) -> float:
    return (
        _with_shortlist_flag(exact_top_n, shortlists)
        .selectExpr("ifnull(avg(offered), 1D)")
        .first()[0]
    )


def _with_seen_counts(
    users: DataFrame, shortlists: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add each user's count of rated items (``n_cells``) and of those shortlisted (``n_seen``)."""
    users = users.select("user_id", "features", "cluster_id")
    by_user = _with_shortlist_flag(
        join_dimension(ratings, users.drop("features"), "user_id"), shortlists
    ).groupBy("user_id")
    counts = by_user.agg(count("*").alias("n_cells"), F.sum("offered").alias("n_seen"))
    return users.join(counts, "user_id", "left").fillna(0, ["n_cells", "n_seen"])


def _rescore(
    users: DataFrame, shortlists: DataFrame, rating_slices: RatingSlices, n: int
) -> DataFrame:
    """Rerank each segment's shortlist for its users, in tiles of users by rating slices."""
    scorer = rating_slices.scorer
    sort_keys = [(name, "ascending") for name in SLICE]

    def score_tile(segment_users: pa.Table, slices: pa.Table) -> pa.Table:
        batch = pa.concat_batches(slices.sort_by(sort_keys).to_batches())
        return pa.Table.from_batches(scorer.parts(segment_users, [batch], n))

    segment_users = users.withColumn("segment", col("cluster_id"))
    candidates = join_dimension(
        shortlists, segment_users.select("segment").distinct(), "segment", "left_semi"
    )
    candidate_ids = materialize_hot_keys(candidates.select("item_id").distinct())
    slices = join_dimension(rating_slices.slices, candidate_ids, "item_id", "left_semi")
    slices = join_dimension(slices, candidates, "item_id").withColumn(
        "lot", xxhash64(*SLICE)
    )
    grid = TileGrid(segment_users, slices, "segment", TILE_SIDE)
    tiled_inputs = grid.place_left(segment_users, "user_id"), grid.place_right(
        slices, "lot"
    )
    scores = filter_unseen_scores(
        sum_partial_scores(grid.map_tiles(*tiled_inputs, score_tile, PARTS))
    )
    return ranking.top_n_items(scores.select(*matrix.PAIR_COLUMNS, "score"), n)
