"""Recommendations from implicit feedback, where a rating or play count only signals interest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tastemill.operators import als, clustering, matrix, plays, ranking
from tastemill.operators import catalog as titles
from tastemill.operators.factors import FactorModel
from tastemill.operators.joins import join_dimension
from tastemill.operators.search.exact import top_items
from tastemill.plans import steps
from tastemill.plans.prepare import prepare_plays
from tastemill.runtime import run_steps_concurrently
from tastemill.sources.inputs import CATALOG, RATINGS, InputSource
from tastemill.sources.outputs import Output


def fit_movies(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    rank: int = als.IMPLICIT_CONFIG.rank,
) -> FactorModel:
    """Fit a model on the ratings of catalog movies, and store its vectors and titles for serving."""
    return _fit_movie_model(output, ratings, catalog, rank)[1]


def recommend_movies(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    users: steps.Users = (),
    rank: int = als.IMPLICIT_CONFIG.rank,
    n: int = ranking.DEFAULT_TOP_N,
    exclude_seen: bool = False,
) -> steps.Recommendations:
    """Fit on the ratings of catalog movies; store the model and every user's top ``n`` titles.

    ``users`` only selects whose recommendations are also written to the human-readable report.
    """
    rating_matrix, model, catalog_df = _fit_movie_model(output, ratings, catalog, rank)
    top_n = top_items(
        model.users, model.items, n, rating_matrix if exclude_seen else None
    )
    recommendations = output.table(
        "recommendations", titles.with_titles(top_n, catalog_df)
    )
    report_users = matrix.filter_users(
        model.users, steps.build_user_ids_df(output.spark, users)
    )
    return steps.Recommendations(
        recommendations, steps.store_report(output, recommendations, report_users)
    )


def recommend_tracks(
    output: Output,
    log: InputSource,
    users: steps.Users = (1, 2),
    rank: int = als.IMPLICIT_CONFIG.rank,
    n: int = ranking.DEFAULT_TOP_N,
    exclude_seen: bool = False,
) -> steps.Recommendations:
    """Fit on play counts; store the track dictionary, the model and every user's top ``n`` tracks.

    In the model and the recommendations, ``item_id`` is the dictionary's ``track_idx``.
    """
    play_counts, track_dictionary = prepare_plays(output, log)
    rating_matrix = plays.to_ratings(play_counts)
    model = steps.store_model(
        output, als.fit(rating_matrix, replace(als.IMPLICIT_CONFIG, rank=rank))
    )
    top_n = top_items(
        model.users, model.items, n, rating_matrix if exclude_seen else None
    )
    labeled = plays.with_track_labels(top_n, track_dictionary).select(
        *top_n.columns, "label"
    )
    recommendations = output.table("recommendations", labeled)
    report_users = matrix.filter_users(
        model.users, steps.build_user_ids_df(output.spark, users)
    )
    return steps.Recommendations(
        recommendations,
        steps.store_report(output, recommendations, report_users, name="label"),
    )


def segment_listeners(
    output: Output,
    log: InputSource,
    rank: int = als.IMPLICIT_CONFIG.rank,
    n_clusters: int = clustering.N_CLUSTERS,
) -> DataFrame:
    """Cluster listeners by their fitted vectors and join each to their segment's favorite tracks.

    Favorites are ranked by listener count, not play count, so one heavy listener cannot skew them.
    """
    play_counts, track_dictionary = prepare_plays(output, log)
    rating_matrix = plays.to_ratings(play_counts)
    user_vectors = output.table(
        "user_vectors",
        als.fit(rating_matrix, replace(als.IMPLICIT_CONFIG, rank=rank)).users,
    )
    centers = steps.fit_and_store_centers(output, user_vectors, n_clusters)
    user_clusters = output.table("user_clusters", centers.assign(user_vectors))
    # Track indices are assigned in label order, so ties between tracks are broken by label too.
    favorites = clustering.favorites(
        clustering.compute_cluster_item_stats(rating_matrix, user_clusters)
    )
    favorites = plays.with_track_labels(favorites, track_dictionary).groupBy(
        "cluster_id"
    )
    favorites = favorites.agg(ranking.collect_by_rank("label").alias("favorites"))
    segments = join_dimension(
        user_clusters, output.table("favorites", favorites), "cluster_id"
    )
    return segments.select("user_id", "features", "cluster_id", "favorites")


def _fit_movie_model(
    output: Output, ratings: InputSource, catalog: InputSource, rank: int
) -> tuple[DataFrame, FactorModel, DataFrame]:
    spark = output.spark
    ratings_df = RATINGS.read(spark, ratings, output)
    catalog_df = CATALOG.read(spark, catalog, output)
    rating_matrix = steps.filter_cells_to_catalog(
        output, ratings_df, matrix.build_latest_rating_matrix(ratings_df), catalog_df
    )
    model, _ = run_steps_concurrently(
        spark,
        lambda: steps.store_model(
            output, als.fit(rating_matrix, replace(als.IMPLICIT_CONFIG, rank=rank))
        ),
        lambda: output.table(
            "titles", titles.deduplicate_catalog(catalog_df).drop("seq")
        ),
    )
    return rating_matrix, model, catalog_df
