"""Jobs that fit ALS on explicit ratings, then profile user clusters or recommend similar movies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, struct

from tastemill.operators import als, clustering, leaders, matrix, neighbors, ranking
from tastemill.operators import catalog as titles
from tastemill.operators.factors import FactorModel
from tastemill.operators.indexing import number_within
from tastemill.operators.joins import join_dimension
from tastemill.plans import steps
from tastemill.runtime import materialize
from tastemill.sources.inputs import CATALOG, RATINGS, InputSource
from tastemill.sources.outputs import Output


def cluster_favorites(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    rank: int = als.EXPLICIT_CONFIG.rank,
    n_clusters: int = clustering.N_CLUSTERS,
) -> DataFrame:
    """Fit and store a model, its user clusters and each cluster's most frequently rated titles.

    Returns one row per user with their vector, their cluster and its ``favorites``.
    """
    rating_matrix, model = _fit_and_store_model(output, ratings, rank)
    centers = steps.fit_and_store_centers(output, model.users, n_clusters)
    user_clusters = output.table("user_clusters", centers.assign(model.users))
    catalog_df = CATALOG.read(output.spark, catalog, output)
    favorites = steps.store_cluster_favorites(
        output, rating_matrix, user_clusters, catalog_df
    )
    item_struct = struct("item_id", "title", "n_ratings", "mean_rating")
    favorites = favorites.groupBy("cluster_id").agg(
        ranking.collect_by_rank(item_struct).alias("favorites")
    )
    user_favorites = join_dimension(user_clusters, materialize(favorites), "cluster_id")
    return user_favorites.select("user_id", "features", "cluster_id", "favorites")


def recommend_by_items(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    users: steps.Users,
    rank: int = als.EXPLICIT_CONFIG.rank,
    n: int = ranking.DEFAULT_TOP_N,
) -> DataFrame:
    """Fit and store a model, along with item-based recommendations for the given users.

    The ``recommended`` list holds the unseen movies most similar to those the user rated highly.
    The ``rated`` list is included to explain those recommendations.
    """
    rating_matrix, model = _fit_and_store_model(output, ratings, rank)
    user_ratings = materialize(
        matrix.filter_users(rating_matrix, steps.build_user_ids_df(output.spark, users))
    )
    rated = neighbors.damped_mean(
        neighbors.weighted_sums(user_ratings, user_ratings, model.items, key="item_id")
    )
    rated = number_within(
        materialize(rated), ["user_id"], [desc("rating"), "item_id"], "rank"
    )
    recommended = leaders.recommend_item_based(user_ratings, model.items, n)
    combined = rated.withColumn("list_name", lit("rated")).unionByName(
        recommended.withColumn("list_name", lit("recommended")),
        allowMissingColumns=True,
    )
    combined = join_dimension(combined, model.items, "item_id").selectExpr(
        "user_id",
        "list_name",
        "int(rank) AS rank",
        "item_id",
        "rating",
        "score",
        "features",
    )
    catalog_df = CATALOG.read(output.spark, catalog, output)
    return output.table("recommendations", titles.with_titles(combined, catalog_df))


def _fit_and_store_model(
    output: Output, ratings: InputSource, rank: int
) -> tuple[DataFrame, FactorModel]:
    rating_matrix = materialize(
        matrix.build_latest_rating_matrix(
            RATINGS.read(output.spark, ratings, output)
        ).drop("seq")
    )
    return rating_matrix, steps.store_model(
        output, als.fit(rating_matrix, replace(als.EXPLICIT_CONFIG, rank=rank))
    )
