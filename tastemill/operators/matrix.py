"""Build and query the sparse user-item rating matrix.

A rating log has one row per rating event. The matrix has one *cell* per user-item pair, stored as
a ``(user_id, item_id, rating)`` row. A rating of 0 means unrated, so cells are always nonzero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    max_by,
    sort_array,
    when,
)

from tastemill.operators.indexing import number_within
from tastemill.operators.joins import join_dimension, expand_rows_per_target

PAIR_COLUMNS = ("user_id", "item_id")
CELL_COLUMNS = (*PAIR_COLUMNS, "rating")
OPPOSITE_KEY = {"user_id": "item_id", "item_id": "user_id"}


def is_complete() -> Column:
    """Return a predicate that is true when ``user_id``, ``item_id`` and ``rating`` are non-null."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL")


def filter_complete_rows(log: DataFrame) -> DataFrame:
    """Return ``seq, user_id, item_id, rating`` for log rows with non-null ids and rating."""
    return log.filter(is_complete()).select("seq", *CELL_COLUMNS)


def get_latest_ratings(log: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each pair's latest rating and its ``seq``. Withdrawn ratings are kept as zeros."""
    grouped = log.filter(is_complete()).groupBy(*group_cols, *PAIR_COLUMNS)
    return grouped.agg(
        max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
    )


def get_logged_pairs(log: DataFrame) -> DataFrame:
    """Return every logged pair, even with a null id, and the latest complete row's ``rating``."""
    latest_rating = max_by("rating", when(is_complete(), col("seq")))
    return log.groupBy(*PAIR_COLUMNS).agg(latest_rating.alias("rating"))


def drop_zero_ratings(ratings: DataFrame) -> DataFrame:
    """Drop ratings of 0, which mean unrated."""
    return ratings.filter(col("rating") != 0)


def build_latest_rating_matrix(
    log: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the matrix from each pair's latest rating, separately per value of ``group_cols``."""
    return drop_zero_ratings(get_latest_ratings(log, group_cols))


def build_mean_rating_matrix(log: DataFrame) -> DataFrame:
    """Build the matrix from the mean of each pair's ``n_rows`` ratings, including zeros."""
    grouped = log.filter(is_complete()).groupBy(*PAIR_COLUMNS)
    return drop_zero_ratings(
        grouped.agg(avg("rating").alias("rating"), count("*").alias("n_rows"))
    )


def count_ratings(cells: DataFrame, key: str, output_col: str = "n_cells") -> DataFrame:
    """Count the ratings per user or item."""
    return cells.groupBy(key).agg(count("*").alias(output_col))


def filter_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` appears in ``users``."""
    return join_dimension(df, users.select("user_id"), "user_id", "left_semi").select(
        *df.columns
    )


def densify_ratings(cells: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Return a row for every combination of the given users and items, with 0 for unrated."""
    all_pairs = expand_rows_per_target(
        users.select("user_id"), "user_id", items.select("item_id"), "item_id"
    )
    joined = all_pairs.join(cells, list(PAIR_COLUMNS), "left")
    return joined.select(*PAIR_COLUMNS, coalesce("rating", lit(0.0)).alias("rating"))


def pivot_ratings(cells: DataFrame, item_ids: Sequence[int]) -> DataFrame:
    """Pivot to one row per user and one column per id in ``item_ids``, with 0 for unrated.

    Ratings of other items are collapsed to one row per user before the shuffle.
    """
    unique_ids = list(dict.fromkeys(item_ids))
    if not unique_ids:
        return cells.select("user_id").distinct()
    masked = cells.withColumn(
        "item_id", when(col("item_id").isin(unique_ids), col("item_id"))
    )
    return (
        masked.groupBy("user_id").pivot("item_id", unique_ids).max("rating").fillna(0.0)
    )


def get_most_rated_items(cells: DataFrame, n: int) -> list[int]:
    """Return the ids of the ``n`` most rated items in ascending order. Ties favor the lower id."""
    counts = count_ratings(cells, "item_id").orderBy(desc("n_cells"), "item_id")
    return sorted(row.item_id for row in counts.take(n))


def collect_rated_items(cells: DataFrame, page_size: int | None = None) -> DataFrame:
    """Aggregate each user's rated item ids into an ascending array.

    Each item appears at most once, so the array length is bounded by the number of items. If that
    is still too large for one row, ``page_size`` splits it into consecutive pages numbered from 0.
    """
    keys = ["user_id"]
    if page_size:
        cells = number_within(cells.select(*PAIR_COLUMNS), keys, ["item_id"], "place")
        keys = [*keys, expr(f"(place - 1) DIV {page_size}").alias("page")]
    item_ids = sort_array(collect_list("item_id"))
    return cells.groupBy(*keys).agg(
        item_ids.alias("item_ids"), count("*").alias("n_items")
    )


def build_user_history(log: DataFrame) -> DataFrame:
    """Number each user's log rows from 1 by ``seq``, keeping duplicates, zeros and null ratings."""
    rows = log.dropna(subset=list(PAIR_COLUMNS)).select("seq", *CELL_COLUMNS)
    numbered = number_within(rows, ["user_id"], ["seq"], "entry_no")
    return numbered.select("user_id", "entry_no", "item_id", "rating")


def unpivot_ids(df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Unpivot each row into two ``(id_kind, id)`` rows: one for its user and one for its item."""
    ids = expr("stack(2, 'user', user_id, 'item', item_id) AS (id_kind, id)")
    return df.select(ids, *extra_cols)


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item tables with matching columns into one keyed by ``(id_kind, id)``."""

    def with_id_kind(df: DataFrame, kind: str) -> DataFrame:
        renamed = df.withColumnRenamed(f"{kind}_id", "id")
        return renamed.select(lit(kind).alias("id_kind"), "*")

    return with_id_kind(users, "user").unionByName(with_id_kind(items, "item"))
