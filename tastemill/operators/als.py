"""Alternating least squares (ALS) with support for 64-bit ids and arbitrarily skewed keys.

Item factors are initialized from hashes of their ids, and each iteration solves for the users and
then the items in double precision. Data size only determines whether factors are broadcast or
routed to the ratings. Both strategies run the same algorithm, so their results differ only by
floating-point rounding in sums.
"""

from __future__ import annotations

import threading
from contextlib import ExitStack
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit

from tastemill.functions.arrays import to_matrix, to_list_array
from tastemill.functions.vectors import random_vector
from tastemill.operators import matrix
from tastemill.operators.factors import FactorModel
from tastemill.operators.grouping import Batches, sum_over_batches
from tastemill.operators.joins import max_broadcast_vectors, collect_if_small
from tastemill.operators.least_squares import Loss, n_moments, solve_side
from tastemill.operators.routing import RoutedRatings, pack_by_user, unpack_shards
from tastemill.runtime import IterationCheckpointer, eager_shuffle_cleanup

MODEL_SEED = 42069


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters. With ``implicit``, a rating has confidence ``1 + alpha * rating``."""

    implicit: bool
    iterations: int
    regularization: float
    rank: int = 10
    alpha: float = 1.0
    seed: int = MODEL_SEED

    def __post_init__(self) -> None:
        if min(self.iterations, self.regularization, self.rank, self.alpha) <= 0:
            raise ValueError(
                f"iterations, regularization, rank and alpha must be positive: {self}"
            )

    @property
    def loss(self) -> Loss:
        return Loss(self.regularization, self.alpha if self.implicit else None)


EXPLICIT_CONFIG = AlsConfig(implicit=False, iterations=5, regularization=0.01)
IMPLICIT_CONFIG = AlsConfig(implicit=True, iterations=10, regularization=0.1)


class AlsRouting(ExitStack):
    """Ratings partitioned by user and by item, reusable across fits within one ``with`` block."""

    def __init__(self, ratings: DataFrame):
        super().__init__()
        self._cells = ratings
        self._sides = []
        self._lock = threading.Lock()
        # The partitioned data must outlive the scratch space of the first fit that requests it.
        self._context = copy_context()

    def sides(self) -> list[RoutedRatings]:
        """Return the ratings partitioned by user and by item, building them on first access."""
        with self._lock:
            for key in matrix.PAIR_COLUMNS[len(self._sides) :]:
                routed = self._context.run(RoutedRatings, self._cells, key)
                self._sides.append(self.enter_context(routed))
        return self._sides


def fit(
    ratings: DataFrame, config: AlsConfig, routing: AlsRouting | None = None
) -> FactorModel:
    """Fit user and item factors on materialized ratings, keyed by the original ids.

    Multiple fits on the same ratings can share one ``routing``.
    """
    # A constant first coordinate lets the first step capture each user's mean rating.
    noise = random_vector("item_id", config.rank - 1, config.seed, scale=0.1)
    initial_items = matrix.count_ratings(ratings, "item_id").selectExpr(
        "bigint(item_id) item_id", "n_cells"
    )
    initial_items = initial_items.withColumn("features", concat(array(lit(1.0)), noise))
    if collected_items := collect_if_small(
        initial_items, max_broadcast_vectors(n_moments(config.rank))
    ):
        return _fit_with_broadcast(ratings, collected_items.sort_by("item_id"), config)
    if collected_items is None:
        with eager_shuffle_cleanup(ratings.sparkSession), AlsRouting(
            ratings
        ) as default_routing:
            return _fit_with_routing(routing or default_routing, initial_items, config)
    empty_factors = initial_items.drop("n_cells")
    return FactorModel(
        empty_factors.toDF("user_id", "features"), empty_factors, config.rank
    )


def _fit_with_routing(
    routing: AlsRouting, initial_items: DataFrame, config: AlsConfig
) -> FactorModel:
    user_checkpointer = IterationCheckpointer()
    item_checkpointer = IterationCheckpointer()
    items = item_checkpointer.write(initial_items)
    by_user, by_item = routing.sides()
    for _ in range(config.iterations):
        users = user_checkpointer.write(solve_side(by_user, items, config.loss))
        items = item_checkpointer.write(solve_side(by_item, users, config.loss))
    return FactorModel(
        *(factors.drop("n_cells", "rmse") for factors in (users, items)), config.rank
    )


def _fit_with_broadcast(
    ratings: DataFrame, initial_items: pa.Table, config: AlsConfig
) -> FactorModel:
    """Fit with broadcast item factors, using one scan per iteration.

    Each task solves for its users and accumulates the items' normal equations.
    """
    spark = ratings.sparkSession
    rank = config.rank
    loss = config.loss
    shards = pack_by_user(ratings, initial_items)
    item_factors = to_matrix(initial_items["features"])
    for _ in range(config.iterations):
        fixed, shape = spark.sparkContext.broadcast(item_factors), (
            n_moments(rank),
            rank + len(item_factors),
        )
        totals = sum_over_batches(
            shards, partial(_accumulate_item_equations, loss, fixed), shape
        ).T
        item_factors = loss.solutions(totals[rank:], totals[:rank, :rank])[:, :-1]

    def solve_final_user_factors(batches: Batches) -> Batches:
        for batch in batches:
            for shard in unpack_shards(batch):
                user_factors = to_list_array(
                    _solve_user_factors(loss, fixed.value, *shard)
                )
                yield pa.record_batch({"user_id": shard[0], "features": user_factors})

    users = shards.mapInArrow(
        solve_final_user_factors, "user_id bigint, features array<double>"
    )
    item_table = pa.table(
        {"item_id": initial_items["item_id"], "features": to_list_array(item_factors)}
    )
    return FactorModel(users, spark.createDataFrame(item_table), rank)


def _solve_user_factors(
    loss: Loss, fixed: np.ndarray, *shard: np.ndarray
) -> np.ndarray:
    user_ids, user_indices, item_indices, ratings = shard
    moments = loss.moments(user_indices, len(user_ids), ratings, fixed[item_indices])
    return loss.solutions(moments, fixed.T @ fixed)[:, :-1]


def _accumulate_item_equations(
    loss: Loss, fixed: Broadcast, shards: pa.RecordBatch
) -> np.ndarray:
    """Return the Gram matrix of the shards' user factors, then one column of moments per item."""
    n_items, rank = fixed.value.shape
    totals = np.zeros((n_moments(rank), rank + n_items))
    for user_ids, user_indices, item_indices, ratings in unpack_shards(shards):
        user_factors = _solve_user_factors(
            loss, fixed.value, user_ids, user_indices, item_indices, ratings
        )
        totals[:rank, :rank] += user_factors.T @ user_factors
        totals[:, rank:] += loss.moments(
            item_indices, n_items, ratings, user_factors[user_indices]
        ).T
    return totals
