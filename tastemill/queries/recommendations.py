"""Queries that generate top-N recommendations from the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import (
    catalog,
    clustering,
    leaders,
    matrix,
    neighbors,
    ranking,
    shortlists,
)
from tastemill.operators.search import approximate, exact
from tastemill.plans.steps import store_report
from tastemill.queries import scores
from tastemill.queries.dataset import Dataset
from tastemill.queries.shared_sql import (
    LATEST_RATINGS,
    DOT_PRODUCT,
    REQUESTED_VECTORS,
    cluster_assignments_sql,
    top_n_per_key_sql,
    join_titles_sql,
)
from tastemill.queries.similarity import NEAREST_USERS_SQL
from tastemill.runtime import materialize
from tastemill.sources.outputs import Output

_DOT_PRODUCT_SCORES = f"SELECT user_id, item_id, {DOT_PRODUCT} AS score FROM user_vectors a, item_vectors b"
_TOP_DOT_PRODUCT_SCORES = top_n_per_key_sql(
    _DOT_PRODUCT_SCORES, "user_id", "score DESC, item_id", 5
)


def _top_unseen_sql(scores_query: str, by: str = "round(score, 9)") -> str:
    unseen_query = (
        f"FROM ({scores_query}) ANTI JOIN ({LATEST_RATINGS}) USING (user_id, item_id)"
    )
    return top_n_per_key_sql(unseen_query, "user_id", f"{by} DESC, item_id", 5)


def _get_neighbor_candidates(
    dataset: Dataset, users: DataFrame, items: DataFrame
) -> DataFrame:
    rating_slices = leaders.RatingSlices.of(
        materialize(dataset.cells), dataset.user_vectors, items
    )
    return rating_slices.candidates(
        users, ranking.DEFAULT_TOP_N, ranking.SCORE_DECIMALS
    )


def _get_top_items_with_titles(dataset: Dataset, scores_df: DataFrame) -> DataFrame:
    return catalog.with_titles(
        ranking.top_n_items(scores_df, by=ranking.rounded_score()), dataset.catalog
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five movies by dot product, nested in an array column."""
    dataset = Dataset(spark, data_dir)
    return ranking.nest_recommendations(
        exact.top_items(dataset.user_vectors, dataset.item_vectors),
        dataset.user_vectors,
    )


RECOMMEND_ALL_USERS_SQL = f"""
    SELECT user_id, coalesce(
        list({{'item_id': item_id, 'score': score}} ORDER BY rank) FILTER (rank IS NOT NULL), []
    ) AS recommendations
    FROM user_vectors LEFT JOIN ({_TOP_DOT_PRODUCT_SCORES}) USING (user_id) GROUP BY user_id
"""


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five movies, for catalogs too large for exact search."""
    dataset = Dataset(spark, data_dir)
    return approximate.top_items(dataset.user_vectors, dataset.item_vectors)


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of recommendations, with titles, for each request."""
    dataset = Dataset(spark, data_dir)
    recs = exact.answer_requests(
        dataset.requests, dataset.user_vectors, dataset.item_vectors
    )
    return catalog.with_titles(recs, dataset.catalog)


_TOP_SCORES_PER_REQUEST = top_n_per_key_sql(
    f"FROM rec_requests JOIN ({_DOT_PRODUCT_SCORES}) USING (user_id)",
    "request_id",
    "score DESC, item_id",
    "coalesce(num_recs, 5)",
)
RECOMMEND_FOR_REQUESTS_SQL = join_titles_sql(
    f"SELECT * EXCLUDE (num_recs) FROM ({_TOP_SCORES_PER_REQUEST})"
)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five titles, excluding those they have already rated."""
    dataset = Dataset(spark, data_dir)
    recs = exact.top_items(
        dataset.user_vectors, dataset.item_vectors, seen=dataset.cells
    )
    return catalog.with_titles(recs, dataset.catalog)


RECOMMEND_UNSEEN_SQL = join_titles_sql(_top_unseen_sql(_DOT_PRODUCT_SCORES, by="score"))


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report line of five titles per requested user, also written to text files."""
    dataset = Dataset(spark, data_dir)
    user_vectors = dataset.requested_vectors
    recs = catalog.with_titles(
        exact.top_items(user_vectors, dataset.item_vectors), dataset.catalog
    )
    return store_report(
        Output.fresh(spark, "recommendation_report"), recs, user_vectors
    )


RECOMMENDATION_REPORT_SQL = f"""
    SELECT user_id, concat(
        'User ', user_id, ' should listen to: [',
        string_agg('''' || coalesce(title, item_id::VARCHAR) || '''', ', ' ORDER BY rank), ']'
    ) AS report_line
    FROM ({REQUESTED_VECTORS}) LEFT JOIN ({join_titles_sql(_TOP_DOT_PRODUCT_SCORES)}) USING (user_id) GROUP BY user_id
"""


def recommend_by_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen titles per requested user with user-based collaborative filtering."""
    dataset = Dataset(spark, data_dir)
    candidates = _get_neighbor_candidates(
        dataset,
        dataset.requested_vectors,
        catalog.get_distinct_item_ids(dataset.catalog),
    )
    return _get_top_items_with_titles(
        dataset, candidates.select(*matrix.PAIR_COLUMNS, "score")
    )


RECOMMEND_BY_USER_NEIGHBORS_SQL = join_titles_sql(
    _top_unseen_sql(
        f"SELECT user_id, item_id, score FROM ({scores.USER_NEIGHBOR_SCORES_SQL})"
    )
)


def recommend_by_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen titles per requested user with item-based collaborative filtering."""
    dataset = Dataset(spark, data_dir)
    recs = leaders.recommend_item_based(
        dataset.requested_cells, dataset.item_vectors, ranking.DEFAULT_TOP_N
    )
    return catalog.with_titles(recs, dataset.catalog)


RECOMMEND_BY_ITEM_NEIGHBORS_SQL = join_titles_sql(
    _top_unseen_sql(
        f"SELECT user_id, item_id, score FROM ({scores.ITEM_NEIGHBOR_SCORES_SQL})"
    )
)


def recommend_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen titles per requested user, boosting movies in the user's cluster."""
    dataset = Dataset(spark, data_dir)
    centers = dataset.load_centers()
    items = catalog.get_distinct_item_ids(dataset.catalog)
    items = items.join(centers.assign(dataset.item_vectors), "item_id", "left")
    candidates = _get_neighbor_candidates(
        dataset, centers.assign(dataset.requested_vectors), items
    )
    return _get_top_items_with_titles(
        dataset, clustering.boost_same_cluster_scores(candidates)
    )


_BOOSTED_SCORES = f"""
    SELECT user_id, item_id, s.score AS base_score,
           coalesce(u.cluster_id = i.cluster_id, false) AS same_cluster,
           s.score + if(same_cluster, mean_score / 2, 0) AS score
    FROM ({scores.USER_NEIGHBOR_SCORES_SQL}) s JOIN ({cluster_assignments_sql("user")}) u USING (user_id)
    LEFT JOIN ({cluster_assignments_sql("item")}) i USING (item_id)
"""
RECOMMEND_BOOSTED_SQL = join_titles_sql(_top_unseen_sql(_BOOSTED_SCORES))


def recommend_by_nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user from the ratings of their ten nearest neighbors."""
    dataset = Dataset(spark, data_dir)
    nearest_users = exact.nearest_neighbors(dataset.user_vectors, "user_id")
    return neighbors.recommend_from_neighbors(nearest_users, materialize(dataset.cells))


_NEAREST_USER_SCORES = f"""
    SELECT n.user_id, item_id, count(*) AS n_neighbors,
           sum(rating / (1 + distance)) / (count(*) + 1) AS score
    FROM ({NEAREST_USERS_SQL}) n JOIN ({LATEST_RATINGS}) c ON c.user_id = n.neighbor_id GROUP BY ALL
"""
RECOMMEND_BY_NEAREST_USERS_SQL = _top_unseen_sql(_NEAREST_USER_SCORES)


def approx_neighbor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbor-based recommendations for all users, trading a little accuracy for scale."""
    dataset = Dataset(spark, data_dir)
    return shortlists.recommend(
        dataset.cells,
        dataset.user_vectors,
        catalog.get_distinct_item_ids(dataset.catalog),
    )
