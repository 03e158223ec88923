"""Queries that build and profile the rating matrix without fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastemill.operators import catalog, matrix, plays, quality, ranking
from tastemill.queries.dataset import Dataset
from tastemill.queries.shared_sql import (
    DEDUPLICATED_CATALOG,
    LATEST_RATINGS,
    MEAN_RATINGS,
    top_n_per_key_sql,
    join_titles_sql,
)
from tastemill.runtime import materialize

N_PIVOT_ITEMS = 10


def rating_matrix_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse rating matrix from the latest rating of each user-item pair."""
    return matrix.build_latest_rating_matrix(Dataset(spark, data_dir).ratings)


RATING_MATRIX_LAST_SQL = LATEST_RATINGS


def rating_matrix_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse rating matrix from the mean rating of each user-item pair."""
    return matrix.build_mean_rating_matrix(Dataset(spark, data_dir).ratings)


RATING_MATRIX_MEAN_SQL = MEAN_RATINGS


def rating_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's mean ratings of the ten most-rated movies to columns, with 0 for unrated."""
    cells = materialize(
        matrix.build_mean_rating_matrix(Dataset(spark, data_dir).ratings)
    )
    item_ids = matrix.get_most_rated_items(cells, N_PIVOT_ITEMS)
    rating_cols = [F.col(str(item_id)) for item_id in item_ids]
    rating_cols += [lit(None).cast("double")] * (N_PIVOT_ITEMS - len(item_ids))
    return matrix.pivot_ratings(cells, item_ids).select(
        "user_id",
        lit(item_ids).cast("array<bigint>").alias("item_ids"),
        *(
            col.alias(f"rating_{position}")
            for position, col in enumerate(rating_cols, start=1)
        ),
    )


_WIDE_RATINGS = ", ".join(
    f"if(len(item_ids) < {n}, NULL, ifnull(max(rating) FILTER (item_id = item_ids[{n}]), 0))"
    f" AS rating_{n}"
    for n in range(1, N_PIVOT_ITEMS + 1)
)
RATING_MATRIX_WIDE_SQL = f"""
    WITH cells AS ({MEAN_RATINGS}), listed AS (
        SELECT item_id FROM cells GROUP BY item_id
        ORDER BY count(*) DESC, item_id LIMIT {N_PIVOT_ITEMS}
    )
    SELECT user_id, item_ids, {_WIDE_RATINGS}
    FROM cells, (SELECT list(item_id ORDER BY item_id) AS item_ids FROM listed)
    GROUP BY user_id, item_ids
"""


def dense_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested users' ratings for every catalog movie, with 0 for unrated."""
    dataset = Dataset(spark, data_dir)
    items = catalog.get_distinct_item_ids(dataset.catalog)
    return matrix.densify_ratings(
        dataset.requested_cells, dataset.requested_users, items
    )


DENSE_RATING_ROWS_SQL = f"""
    SELECT user_id, item_id, coalesce(rating, 0) AS rating
    FROM (SELECT DISTINCT user_id, item_id FROM rec_requests, ({DEDUPLICATED_CATALOG}) WHERE user_id IS NOT NULL)
    LEFT JOIN ({LATEST_RATINGS}) USING (user_id, item_id)
"""


def rated_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movies so they can be excluded from recommendations."""
    return matrix.collect_rated_items(Dataset(spark, data_dir).cells)


RATED_ITEM_LISTS_SQL = f"""
    SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, count(*) AS n_items
    FROM ({LATEST_RATINGS}) GROUP BY user_id
"""


def rated_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movies in pages of 100 to bound row size for very active users."""
    return matrix.collect_rated_items(Dataset(spark, data_dir).cells, page_size=100)


RATED_ITEM_PAGES_SQL = f"""
    SELECT user_id, (place - 1) // 100 AS page, list(item_id ORDER BY item_id) AS item_ids,
           count(*) AS n_items
    FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY item_id) AS place FROM ({LATEST_RATINGS}))
    GROUP BY ALL
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated titles in log order, without deduplication."""
    dataset = Dataset(spark, data_dir)
    history = matrix.build_user_history(dataset.ratings)
    return catalog.with_titles(history, dataset.catalog).select(
        *history.columns, "title"
    )


USER_HISTORY_SQL = join_titles_sql("""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS entry_no,
           item_id, rating
    FROM rating_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
""")


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five highest-rated titles."""
    dataset = Dataset(spark, data_dir)
    top_items = ranking.top_n_items(dataset.cells, by="rating")
    return catalog.with_titles(top_items, dataset.catalog).select(
        *top_items.columns, "title"
    )


TOP_RATED_SQL = join_titles_sql(
    top_n_per_key_sql(
        f"SELECT * EXCLUDE (seq) FROM ({LATEST_RATINGS})",
        "user_id",
        "rating DESC, item_id",
        5,
    )
)


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix dimensions and the fraction of the catalog rated by the median user."""
    dataset = Dataset(spark, data_dir)
    return quality.profile_matrix(
        matrix.get_logged_pairs(dataset.ratings), dataset.catalog
    )


MATRIX_PROFILE_SQL = f"""
    WITH users AS (
        SELECT count(rating) AS n
        FROM (SELECT DISTINCT user_id FROM rating_log WHERE user_id IS NOT NULL)
        LEFT JOIN ({LATEST_RATINGS}) USING (user_id) GROUP BY user_id
    ), sizes AS (
        SELECT count(*) AS n_users, (SELECT count(DISTINCT item_id) FROM rating_log) AS n_items,
               coalesce(sum(n), 0)::BIGINT AS n_cells,
               (SELECT count(*) FROM ({DEDUPLICATED_CATALOG})) AS n_catalog, median(n) AS median_ratings
        FROM users
    )
    SELECT *, median_ratings / nullif(n_catalog, 0) AS catalog_fraction FROM sizes
"""


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raters of each catalog movie, including movies with no ratings."""
    dataset = Dataset(spark, data_dir)
    rater_counts = matrix.count_ratings(dataset.cells, "item_id", "n_raters")
    catalog_items = catalog.deduplicate_catalog(dataset.catalog).drop("seq")
    return catalog_items.join(rater_counts, "item_id", "left").fillna(0, "n_raters")


ITEM_SUPPORT_SQL = f"""
    SELECT item_id, title, count(rating) AS n_raters
    FROM ({DEDUPLICATED_CATALOG}) LEFT JOIN ({LATEST_RATINGS}) USING (item_id) GROUP BY ALL
"""


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies that have ratings but no stored vector, or vice versa."""
    dataset = Dataset(spark, data_dir)
    return quality.find_coverage_gaps(
        dataset.cells, dataset.user_vectors, dataset.item_vectors
    )


FACTOR_COVERAGE_SQL = f"""
    WITH cells AS ({LATEST_RATINGS}), rated AS (
        SELECT 'user' AS id_kind, user_id AS id FROM cells UNION SELECT 'item', item_id FROM cells
    ), fitted AS (
        SELECT 'user', user_id FROM user_vectors UNION SELECT 'item', item_id FROM item_vectors
    )
    SELECT *, 'vector' AS missing FROM (FROM rated EXCEPT FROM fitted)
    UNION ALL SELECT *, 'ratings' FROM (FROM fitted EXCEPT FROM rated)
"""


def approx_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the user-track matrix as a cheap check before fitting a model."""
    return plays.estimate_size(Dataset(spark, data_dir).plays)
