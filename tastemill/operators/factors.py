"""Latent factor tables and prediction error metrics.

Scorers take tables of vectors rather than fitted models, so vectors from alternating least
squares, a matrix decomposition or an external system are interchangeable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, sqrt, when
from pyspark.sql.types import StructType

from tastemill.functions.buckets import hash_bucket, explode_buckets
from tastemill.functions.vectors import dot, get_vector_dim
from tastemill.operators.bundles import VectorLookup, compute_num_bundles, map_bundles
from tastemill.operators.grouping import Batches
from tastemill.operators.joins import max_broadcast_vectors, join_dimension
from tastemill.operators.matrix import PAIR_COLUMNS, count_ratings
from tastemill.runtime import materialize, run_concurrently


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users(user_id, features)`` and ``items(item_id, features)`` of one ``rank``."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Create a model from stored factors, inferring the rank from the data."""
        return cls(users, items, get_vector_dim(items))

    @classmethod
    def popularity(cls, ratings: DataFrame) -> FactorModel:
        """Build a rank-1 baseline that scores each item by its rating count for every user."""
        users = count_ratings(ratings, "user_id").selectExpr(
            "user_id", "array(1D) AS features"
        )
        items = count_ratings(ratings, "item_id")
        return cls(
            users, items.selectExpr("item_id", "array(double(n_cells)) AS features"), 1
        )

    def materialized(self) -> FactorModel:
        """Materialize both factor tables so that Spark can use their sizes to plan joins."""
        factor_dfs = run_concurrently(
            self.users.sparkSession, materialize, (self.users, self.items)
        )
        return FactorModel(*factor_dfs, self.rank)

    def score(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add each user-item pair's dot product; it is null if the user or item has no vector.

        Factors are joined onto the pairs, unless they are too large to broadcast and replicating
        them across tiles of pairs shuffles less data.
        """
        n_vectors = 0 if pairs.isStreaming else self.users.count() + self.items.count()
        if n_vectors > max_broadcast_vectors(self.rank):
            n_pairs = pairs.count()
            grid_size = math.ceil(
                math.sqrt(compute_num_bundles(pairs.sparkSession, n_pairs))
            )
            if (grid_size - 1) * n_vectors < n_pairs:
                return self._score_in_tiles(pairs, output_col, grid_size)
        users = self.users.select("user_id", col("features").alias("_user"))
        items = self.items.select("item_id", col("features").alias("_item"))
        joined = join_dimension(
            join_dimension(pairs, users, "user_id", "left"), items, "item_id", "left"
        )
        return joined.select(
            *pairs.columns, dot("_user", "_item", self.rank).alias(output_col)
        )

    def _score_in_tiles(
        self, pairs: DataFrame, output_col: str, grid_size: int
    ) -> DataFrame:
        """Score pairs on a square grid of tiles.

        Users hash to a row and items to a column, which spreads a hot key across many tiles.
        """

        def score_batches(
            batches: Batches, users: VectorLookup, items: VectorLookup
        ) -> Batches:
            for batch in batches:
                has_user, user_factors = users.find(batch["user_id"])
                has_item, item_factors = items.find(batch["item_id"])
                scores = np.zeros(len(batch))
                has_both = has_user & has_item
                if has_both.any():
                    scores[has_both] = np.vecdot(
                        user_factors[has_both[has_user]],
                        item_factors[has_both[has_item]],
                    )
                scores = pa.array(scores, mask=~has_both)
                yield batch.drop_columns("_bundle").append_column(output_col, scores)

        user_bucket, item_bucket = (
            hash_bucket(grid_size, col(key).cast("bigint")) for key in PAIR_COLUMNS
        )
        users, items = (
            factors.withColumn("_copy", explode_buckets(grid_size))
            for factors in (self.users, self.items)
        )
        vector_dfs = (
            users.select(user_bucket * grid_size + col("_copy"), "user_id", "features"),
            items.select(col("_copy") * grid_size + item_bucket, "item_id", "features"),
        )
        tiled_pairs = pairs.withColumn("_bundle", user_bucket * grid_size + item_bucket)
        schema = StructType(list(pairs.schema)).add(output_col, "double")
        return map_bundles(tiled_pairs, vector_dfs, grid_size**2, score_batches, schema)


def squared_error(score_col: str = "score") -> Column:
    """Return the squared error against ``rating``, treating null scores as 0."""
    error = col("rating") - coalesce(score_col, lit(0.0))
    return error * error


def rmse(score_col: str = "score", among: Column | None = None) -> Column:
    """Return a root mean squared error aggregate over all rows, or those matching ``among``."""
    errors = (
        squared_error(score_col)
        if among is None
        else when(among, squared_error(score_col))
    )
    return sqrt(avg(errors))


def summarize_errors(predictions: DataFrame, score_col: str = "score") -> DataFrame:
    """Return a single row of error metrics comparing scores with ratings.

    ``mean_score`` and ``rmse`` treat null scores as 0; ``rmse_covered`` excludes them.
    """
    is_missing = col(score_col).isNull()
    return predictions.agg(
        count("*").alias("n_cells"),
        count_if(is_missing).alias("n_missing"),
        avg(coalesce(score_col, lit(0.0))).alias("mean_score"),
        rmse(score_col).alias("rmse"),
        rmse(score_col, among=~is_missing).alias("rmse_covered"),
    )
