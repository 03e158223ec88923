"""Top-N candidate generation by neighbor score, without creating a row per user-item pair.

Each task scores its items for a block of users and keeps only each user's top N items and the sum
of all scores. All scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
)

from tastemill.functions import arrays
from tastemill.functions.buckets import hash_bucket, explode_buckets
from tastemill.functions.vectors import get_vector_dim
from tastemill.operators import matrix, neighbors, ranking
from tastemill.operators.grouping import (
    Batches,
    TileGrid,
    materialize_hot_keys,
    find_group_starts,
    repartition_and_sort,
    rebatch_by_group,
)
from tastemill.operators.joins import (
    VectorReader,
    collect_if_small,
    join_dimension,
    attach_vectors,
)
from tastemill.runtime import materialize, run_steps_concurrently

RATERS_PER_SLICE = 4096
USERS_PER_PASS = 1024
MAX_SHARED_CELLS = 250_000
TILE_SIDE = 16_384

SLICE = ["item_id", "slice"]
PARTS = "user_id bigint, item_id bigint, score double, same_cluster boolean"


class TopNAccumulator:
    """Tracks each user's top ``n`` items. Items must arrive in ascending id order to break ties."""

    def __init__(self, n_users: int, n: int, decimals: int | None):
        self.n, self.decimals = n, decimals
        self.items = np.empty((n_users, 0), np.int64)
        self.scores = np.empty((n_users, 0))

    def offer(self, items: np.ndarray, scores: np.ndarray) -> None:
        items = np.hstack([self.items, np.broadcast_to(items, scores.shape)])
        scores = np.hstack([self.scores, scores])
        top_indices = arrays.top_n_indices(
            scores.round(self.decimals) if self.decimals else scores, self.n
        )
        self.items, self.scores = (
            np.take_along_axis(values, top_indices, 1) for values in (items, scores)
        )


@dataclass(frozen=True)
class SliceScorer:
    """Scores sorted batches of complete slices from :class:`RatingSlices` within a task."""

    read: VectorReader
    damped: bool

    def parts(
        self,
        users: pa.Table,
        batches: Iterable[pa.RecordBatch],
        n: int,
        decimals: int | None = None,
        skip_seen: bool = True,
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial scores in the ``PARTS`` schema.

        For each user, emits the partial sums of split items, the top unsplit items, and the total
        score in a row with a null ``item_id``. With ``skip_seen``, items that the user has already
        rated score negative infinity.
        """
        user_ids = users["user_id"].to_numpy()
        points = arrays.to_matrix(users["features"])
        accumulators = {
            same_cluster: TopNAccumulator(len(user_ids), n, decimals)
            for same_cluster in (False, True)
        }
        totals = np.zeros((len(user_ids), 1))
        for batch in batches:
            sentinels = batch.filter(pc.equal(batch["rating"], 0))
            if not sentinels:
                continue
            batch = batch.filter(pc.is_in(batch["item_id"], sentinels["item_id"]))
            slice_starts = find_group_starts(batch, SLICE)
            scores = self._scores(points, batch, slice_starts)
            totals += scores.sum(axis=1, keepdims=True)
            user_idx = (
                pc.index_in(batch["user_id"], pa.array(user_ids))
                .fill_null(-1)
                .to_numpy()
            )
            seen_rows = np.flatnonzero(
                (user_idx >= 0) & (batch["rating"].to_numpy() != 0) & skip_seen
            )
            scores[
                user_idx[seen_rows],
                np.searchsorted(slice_starts, seen_rows, side="right") - 1,
            ] = -np.inf

            items = sentinels["item_id"].to_numpy()
            is_unsplit = np.array(sentinels["n_cells"].is_null())
            in_cluster = users["cluster_id"].to_numpy()[:, None] == np.array(
                sentinels["cluster_id"]
            )
            yield _to_partial_score_batch(
                user_ids,
                items[~is_unsplit],
                scores[:, ~is_unsplit],
                in_cluster[:, ~is_unsplit],
            )
            for same_cluster in np.unique(in_cluster[:, is_unsplit]):
                masked_scores = np.where(in_cluster == same_cluster, scores, -np.inf)
                accumulators[same_cluster].offer(
                    items[is_unsplit], masked_scores[:, is_unsplit]
                )
        for same_cluster, top_n in accumulators.items():
            has_score = top_n.scores.ravel() > -np.inf
            yield _to_partial_score_batch(
                user_ids, top_n.items, top_n.scores, same_cluster
            ).filter(has_score)
        null_item_ids = pa.nulls(len(user_ids), pa.int64())
        yield _to_partial_score_batch(user_ids, 0, totals, False).set_column(
            1, "item_id", null_item_ids
        )

    def _scores(
        self, points: np.ndarray, batch: pa.RecordBatch, slice_starts: np.ndarray
    ) -> np.ndarray:
        left = arrays.augment_left(points)
        right = arrays.augment_right(self.read(batch))
        ratings = batch["rating"].to_numpy()
        sums = np.empty((len(left), len(slice_starts)))
        for rows in arrays.iter_row_blocks(len(left), len(right)):
            sums[rows] = np.add.reduceat(
                arrays.inverse_distance_weights(left[rows], right) * ratings,
                slice_starts,
                1,
            )
        # An unsplit item's row count includes its sentinel, so it already equals raters plus one.
        split_rater_counts = batch["n_cells"].take(slice_starts).fill_null(0).to_numpy()
        divisors = np.maximum(
            np.diff(slice_starts, append=len(ratings)), split_rater_counts + 1
        )
        return sums / divisors if self.damped else sums


@dataclass(frozen=True)
class RatingSlices:
    """Ratings of the items to score, grouped into slices.

    A popular item is split across several slices, whose partial scores are summed.
    """

    rows: DataFrame
    scorer: SliceScorer
    n_items: int

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        user_vectors: DataFrame,
        items: DataFrame,
        damped: bool = True,
    ) -> RatingSlices:
        """Build the slices for ``items``, which has ``item_id`` and optionally ``cluster_id``.

        A score is the weighted sum of ratings, divided by the rater count plus one if ``damped``.
        Each slice of a requested item gets a sentinel row with rating 0. This keeps unrated items
        as candidates and avoids joining ``cells`` to ``items``.
        """
        known_user_cells = matrix.filter_users(
            cells.select(*matrix.CELL_COLUMNS), user_vectors
        )
        hot_items = matrix.count_ratings(known_user_cells, "item_id").filter(
            col("n_cells") > RATERS_PER_SLICE
        )
        (ratings, read_vectors), hot_items, n_items = run_steps_concurrently(
            cells.sparkSession,
            partial(
                attach_vectors,
                cells.select(*matrix.CELL_COLUMNS),
                user_vectors,
                "user_id",
            ),
            partial(materialize_hot_keys, hot_items),
            items.count,
        )
        n_slices = ceil(coalesce("n_cells", lit(1)) / RATERS_PER_SLICE)
        sentinel_values = {"user_id": lit(-(1 << 63)), "rating": lit(0.0)}
        if "features" in ratings.columns:
            sentinel_values["features"] = array_repeat(
                lit(0.0), get_vector_dim(user_vectors)
            )
        sentinels = join_dimension(
            _select_with_cluster_id(items, "item_id"), hot_items, "item_id", "left"
        ).withColumns(sentinel_values)
        sentinels = sentinels.withColumn("slice", explode_buckets(n_slices))
        ratings = join_dimension(ratings, hot_items, "item_id", "left")
        ratings = ratings.withColumn("slice", hash_bucket(n_slices, "user_id"))
        rows = ratings.unionByName(sentinels, allowMissingColumns=True)
        return cls(rows, SliceScorer(read_vectors, damped), n_items)

    @cached_property
    def slices(self) -> DataFrame:
        """The rows, repartitioned and sorted so that each slice is contiguous."""
        return repartition_and_sort(self.rows, SLICE)

    def candidates(
        self, users: DataFrame, n: int, decimals: int | None = None
    ) -> DataFrame:
        """Return a superset of each user's top ``n`` unseen items, as ``PARTS`` and ``mean_score``.

        ``users`` has ``user_id, features``. If it also has ``cluster_id``, the top ``n`` both inside
        and outside that cluster are included. Scores are rounded to ``decimals`` for comparison, if
        given. The mean covers all items, seen or not. Each block of users requires one pass over
        the ratings, which are shuffled only on the first pass.
        """
        users = _select_with_cluster_id(users, "user_id", "features")
        if (collected := collect_if_small(users, USERS_PER_PASS)) is not None:
            return self.at_points(collected, n, decimals)
        users = materialize(users)
        n_passes = math.ceil(users.count() / USERS_PER_PASS)
        blocks = (
            users.filter(hash_bucket(n_passes, "user_id") == bucket)
            for bucket in range(n_passes)
        )
        self.slices.persist(StorageLevel.DISK_ONLY)
        try:
            results = [
                materialize(self.at_points(block.toArrow(), n, decimals))
                for block in blocks
            ]
        finally:
            self.slices.unpersist()
        return reduce(DataFrame.union, results)

    def at_points(
        self,
        users: pa.Table,
        n: int,
        decimals: int | None = None,
        skip_seen: bool = True,
    ) -> DataFrame:
        """Compute :meth:`candidates` for one block of users.

        If ``skip_seen`` is False, the ids need not be real user ids.
        """
        scorer = self.scorer

        def score_partition(batches: Batches) -> Batches:
            if users.num_rows:
                slices = (batch for batch, _ in rebatch_by_group(batches, SLICE))
                yield from scorer.parts(users, slices, n, decimals, skip_seen)

        partial_scores = self.slices.mapInArrow(score_partition, PARTS).repartition(
            "user_id"
        )
        total = expr("max(if(item_id IS NULL, score, NULL))").over(
            Window.partitionBy("user_id")
        )
        return filter_unseen_scores(
            sum_partial_scores(partial_scores).withColumn(
                "mean_score", total / max(self.n_items, 1)
            )
        )


def sum_partial_scores(partial_scores: DataFrame) -> DataFrame:
    """Sum the partial scores (``PARTS`` rows) of each user-item pair."""
    return partial_scores.groupBy(*matrix.PAIR_COLUMNS, "same_cluster").agg(
        F.sum("score").alias("score")
    )


def filter_unseen_scores(scores: DataFrame) -> DataFrame:
    """Keep the summed scores of unseen items, dropping seen items and per-user totals."""
    return scores.filter(isnotnull("item_id") & (col("score") > -math.inf))


def recommend_item_based(
    cells: DataFrame, item_vectors: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unseen items by item-based neighbor score.

    The output has ``user_id, rank, item_id, score``. ``cells`` holds the target users' ratings. If
    their actual count is small enough, they are sent to every task and the item vectors are scanned
    once. Otherwise scoring is split into tiles (a block of users by a stripe of items). In both
    cases a task keeps only each user's top ``n``.
    """
    items = item_vectors.select("item_id", "features")
    user_ratings = materialize(
        join_dimension(cells.select(*matrix.CELL_COLUMNS), items, "item_id")
    )
    score_top_n = partial(_score_top_items, n, ranking.SCORE_DECIMALS)
    collected = collect_if_small(user_ratings, MAX_SHARED_CELLS)
    if collected and pc.count_distinct(collected["user_id"]).as_py() <= USERS_PER_PASS:
        sorted_items = repartition_and_sort(items, ["item_id"])
        scores = filter_unseen_scores(
            sorted_items.mapInArrow(
                lambda batches: score_top_n(collected, batches), PARTS
            )
        )
    else:
        scores = _score_tiles(user_ratings, items, score_top_n)
    return ranking.top_n_items(
        scores.select(*matrix.PAIR_COLUMNS, "score"), n, by=ranking.rounded_score()
    )


def _score_tiles(
    user_ratings: DataFrame,
    items: DataFrame,
    score_top_n: Callable[[pa.Table, Batches], Batches],
) -> DataFrame:
    """Return each tile's top scores, plus all scores of users whose ratings exceed one tile.

    Those users' ratings are split, so no item can be pruned until the partial sums are combined.
    """

    def score_tile(cells: pa.Table, item_stripe: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            score_top_n(cells, item_stripe.sort_by("item_id").to_batches(256))
        )

    counts = matrix.count_ratings(user_ratings, "user_id")
    hot_users = materialize_hot_keys(
        counts.filter(col("n_cells") > TILE_SIDE).select("user_id")
    )
    regular_ratings, hot_ratings = (
        join_dimension(user_ratings, hot_users, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    left, right = (side.withColumn("_all", lit(0)) for side in (regular_ratings, items))
    grid = TileGrid(left, right, "_all", TILE_SIDE)
    tiled_inputs = grid.place_left(left, "user_id"), grid.place_right(right, "item_id")
    scores = filter_unseen_scores(
        grid.map_tiles(*tiled_inputs, score_tile, PARTS)
    ).drop("same_cluster")
    if hot_users.isEmpty():
        return scores
    sums = neighbors.weighted_sums(
        neighbors.all_items_for(hot_users, items), hot_ratings, items, "item_id"
    )
    return scores.union(
        ranking.exclude_seen_items(neighbors.damped_mean(sums), hot_ratings).select(
            scores.columns
        )
    )


def _score_top_items(n: int, decimals: int, cells: pa.Table, items: Batches) -> Batches:
    """Yield the top ``n`` items per user in ``cells`` as ``PARTS``. Items must ascend by id."""
    cells = cells.sort_by("user_id")
    user_ids, user_starts, user_idx, counts = np.unique_all(cells["user_id"].to_numpy())
    ratings = cells["rating"].to_numpy() / (counts[user_idx] + 1)
    right = arrays.augment_right(arrays.to_matrix(cells["features"]))
    top_n = TopNAccumulator(len(user_ids), n, decimals)
    for batch in items:
        left = arrays.augment_left(arrays.to_matrix(batch["features"]))
        scores = np.empty((len(left), len(user_ids)))
        for rows in arrays.iter_row_blocks(len(left), len(right)):
            weighted_ratings = (
                arrays.inverse_distance_weights(left[rows], right) * ratings
            )
            scores[rows] = np.add.reduceat(weighted_ratings, user_starts, axis=1)
        item_idx = (
            pc.index_in(cells["item_id"], batch["item_id"]).fill_null(-1).to_numpy()
        )
        scores[item_idx[item_idx >= 0], user_idx[item_idx >= 0]] = -np.inf
        top_n.offer(batch["item_id"].to_numpy(), scores.T)
    yield _to_partial_score_batch(user_ids, top_n.items, top_n.scores, False)


def _select_with_cluster_id(df: DataFrame, *columns: str) -> DataFrame:
    cluster_id = col("cluster_id") if "cluster_id" in df.columns else lit(None)
    return df.select(*columns, cluster_id.cast("bigint").alias("cluster_id"))


def _to_partial_score_batch(
    user_ids: np.ndarray, items: object, scores: np.ndarray, same_cluster: object
) -> pa.RecordBatch:
    columns = np.broadcast_arrays(
        np.int64(user_ids)[:, None], np.int64(items), scores, same_cluster
    )
    names = ["user_id", "item_id", "score", "same_cluster"]
    return pa.record_batch([column.ravel() for column in columns], names)
