"""Distance and nearest-neighbor queries over the stored user and item vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide

from tastemill.operators import catalog, distances
from tastemill.operators.search import approximate, exact
from tastemill.queries.dataset import Dataset
from tastemill.queries.shared_sql import (
    DEDUPLICATED_CATALOG,
    DISTANCE,
    DOT_PRODUCT,
    REQUESTED_VECTORS,
    top_n_per_key_sql,
)
from tastemill.runtime import materialize


def user_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each requested user to every user."""
    dataset = Dataset(spark, data_dir)
    other_users_df = dataset.user_vectors.withColumnRenamed("user_id", "other_user_id")
    distances_df = distances.measure_rows(
        dataset.requested_vectors, "user_id", other_users_df, "other_user_id"
    )
    return distances_df.select("user_id", "other_user_id", "distance")


USER_DISTANCES_SQL = f"""
    SELECT a.user_id, b.user_id AS other_user_id, {DISTANCE} AS distance
    FROM ({REQUESTED_VECTORS}) a, user_vectors b
"""


def user_item_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and dot product between each requested user and every movie."""
    dataset = Dataset(spark, data_dir)
    return distances.measure_rows(
        dataset.requested_vectors, "user_id", dataset.item_vectors, "item_id"
    )


USER_ITEM_DISTANCES_SQL = f"""
    SELECT user_id, item_id, {DISTANCE} AS distance, pow({DISTANCE}, 2) AS squared_distance,
           {DOT_PRODUCT} AS dot_product
    FROM ({REQUESTED_VECTORS}) a, item_vectors b
"""


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbors using exact search."""
    return exact.nearest_neighbors(Dataset(spark, data_dir).user_vectors, "user_id")


NEAREST_USERS_SQL = top_n_per_key_sql(
    f"""
    SELECT a.user_id, b.user_id AS neighbor_id, {DISTANCE} AS distance
    FROM user_vectors a JOIN user_vectors b ON a.user_id <> b.user_id
    """,
    "user_id",
    "distance, neighbor_id",
    10,
)


def approx_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten approximate nearest neighbors. Use when exact search is too expensive."""
    return approximate.nearest_neighbors(
        Dataset(spark, data_dir).user_vectors, "user_id"
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest catalog titles for each catalog movie using exact search."""
    dataset = Dataset(spark, data_dir)
    # The search scans its vectors several times, so materialize them to avoid recomputing the join.
    movies_df = materialize(
        catalog.filter_in_catalog(dataset.item_vectors, dataset.catalog)
    )
    neighbors_df = exact.nearest_neighbors(movies_df, "item_id", 5)
    with_titles_df = catalog.with_titles(
        neighbors_df.toDF("movie", "rank", "item_id", "distance"), dataset.catalog
    )
    return with_titles_df.toDF(
        "item_id", "rank", "similar_item_id", "similar_title", "distance"
    )


SIMILAR_MOVIES_SQL = top_n_per_key_sql(
    f"""
    WITH movies AS (FROM item_vectors JOIN ({DEDUPLICATED_CATALOG}) USING (item_id))
    SELECT a.item_id, b.item_id AS similar_item_id, b.title AS similar_title, {DISTANCE} AS distance
    FROM movies a JOIN movies b ON a.item_id <> b.item_id
    """,
    "item_id",
    "distance, similar_item_id",
    5,
)


def distance_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of pairwise user distances, used to normalize distance-weighted scores."""
    total_df = distances.total_distance(Dataset(spark, data_dir).user_vectors)
    return total_df.withColumnRenamed("n_vectors", "n_users")


DISTANCE_MASS_SQL = f"""
    SELECT (SELECT count(*) FROM user_vectors) AS n_users, count(*) AS n_pairs,
           coalesce(sum({DISTANCE}), 0) AS distance_sum
    FROM user_vectors a JOIN user_vectors b ON a.user_id < b.user_id
"""


def approx_distance_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sum and mean of pairwise user distances in linear time."""
    total_df = distances.estimate_total_distance(Dataset(spark, data_dir).user_vectors)
    total_df = total_df.withColumnRenamed("n_vectors", "n_users").drop("standard_error")
    return total_df.withColumn("mean_distance", try_divide("distance_sum", "n_pairs"))
