"""Recommendations that combine an explicit-feedback model, neighbor scores and clustering."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tastemill.operators import als, clustering, leaders, matrix, quality, ranking
from tastemill.operators import catalog as titles
from tastemill.operators.factors import summarize_errors
from tastemill.plans import steps
from tastemill.runtime import materialize, run_steps_concurrently
from tastemill.sources.inputs import CATALOG, RATINGS, InputSource
from tastemill.sources.outputs import Output


def recommend(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    users: steps.Users,
    rank: int = als.EXPLICIT_CONFIG.rank,
    n: int = ranking.DEFAULT_TOP_N,
    n_clusters: int = clustering.N_CLUSTERS,
) -> DataFrame:
    """Fit and store a model, its clusters with their favorites, and three top-n lists per user.

    For comparison, ``plain`` ranks unseen movies by neighbor score, ``boosted`` favors those in the
    user's own cluster, and ``top_rated`` holds the user's highest-rated movies.
    """
    spark = output.spark
    ratings_df = RATINGS.read(spark, ratings, output)
    catalog_df = CATALOG.read(spark, catalog, output)
    pairs = materialize(matrix.get_logged_pairs(ratings_df))
    rating_matrix = matrix.drop_zero_ratings(pairs)
    model = steps.store_model(
        output, als.fit(rating_matrix, replace(als.EXPLICIT_CONFIG, rank=rank))
    )

    target_users = matrix.filter_users(
        model.users, steps.build_user_ids_df(spark, users)
    )
    user_ratings = matrix.filter_users(rating_matrix, target_users)

    def cluster_and_score() -> DataFrame:
        centers = steps.fit_and_store_centers(output, model.users, n_clusters)
        user_clusters, item_clusters = output.tables(
            user_clusters=centers.assign(model.users).drop("features"),
            item_clusters=centers.assign(model.items).drop("features"),
        )

        def score_candidates() -> DataFrame:
            items = titles.get_distinct_item_ids(catalog_df).join(
                item_clusters, "item_id", "left"
            )
            rating_slices = leaders.RatingSlices.of(rating_matrix, model.users, items)
            return materialize(
                rating_slices.candidates(target_users.join(user_clusters, "user_id"), n)
            )

        store_favorites = partial(
            steps.store_cluster_favorites,
            output,
            rating_matrix,
            user_clusters,
            catalog_df,
        )
        return run_steps_concurrently(spark, score_candidates, store_favorites)[0]

    unseen_scores, matrix_stats, error_stats, coverage_gap = run_steps_concurrently(
        spark,
        cluster_and_score,
        quality.profile_matrix(pairs, catalog_df).first,
        summarize_errors(model.score(rating_matrix)).first,
        quality.find_coverage_gaps(rating_matrix, model.users, model.items).first,
    )
    if coverage_gap:
        raise RuntimeError(
            f"the model and the ratings differ: {coverage_gap.id_kind} {coverage_gap.id}"
        )
    output.report(
        median_ratings_per_user=matrix_stats.median_ratings,
        median_share_of_catalog=matrix_stats.catalog_fraction,
        training_rmse=error_stats.rmse,
    )
    candidates = {
        "boosted": clustering.boost_same_cluster_scores(unseen_scores),
        "plain": unseen_scores,
        "top_rated": user_ratings.withColumnRenamed("rating", "score"),
    }
    combined = reduce(
        DataFrame.union, (_build_named_top_n(*entry, n) for entry in candidates.items())
    )
    return output.table("recommendations", titles.with_titles(combined, catalog_df))


def _build_named_top_n(list_name: str, scores: DataFrame, n: int) -> DataFrame:
    top_n = ranking.top_n_items(scores, n)
    return top_n.select(
        "user_id", lit(list_name).alias("list_name"), "rank", "item_id", "score"
    )
