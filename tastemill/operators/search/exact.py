"""Exact nearest-neighbor search and exact top-N item retrieval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from tastemill.operators.joins import join_dimension
from tastemill.operators.ranking import DEFAULT_TOP_N
from tastemill.operators.search.index import (
    NormPrunedIndex,
    build_index,
    try_brute_force_search,
)
from tastemill.operators.search.regions import ShellRegions, VoronoiRegions

N_NEIGHBORS = 10


def build_neighbor_queries(vectors: DataFrame, key: str, k: int) -> DataFrame:
    """Build one ``k``-nearest-neighbor query per vector, excluding the vector itself."""
    excluded = array(key).alias("excluded")
    return vectors.select(
        col(key).alias("query_id"), "features", lit(k).alias("k"), excluded
    )


def to_neighbors(matches: DataFrame, key: str) -> DataFrame:
    """Convert distance matches to ``key, rank, neighbor_id, distance``."""
    projected = matches.select("query_id", "rank", "match_id", "cost")
    return projected.toDF(key, "rank", "neighbor_id", "distance")


def nearest_neighbors(vectors: DataFrame, key: str, k: int = N_NEIGHBORS) -> DataFrame:
    """Return ``key, rank, neighbor_id, distance`` for each vector's ``k`` nearest neighbors."""
    index = build_index(vectors, key, VoronoiRegions, useful_copies=k + 1, n_nearest=k)
    return to_neighbors(index.search(build_neighbor_queries(vectors, key, k)), key)


def to_recommendations(matches: DataFrame, key: str) -> DataFrame:
    """Convert dot-product matches to ``key, rank, item_id, score``."""
    return matches.selectExpr(
        f"query_id AS {key}", "rank", "match_id AS item_id", "-cost AS score"
    )


def top_items(
    users: DataFrame,
    items: DataFrame,
    n: int | Column = DEFAULT_TOP_N,
    seen: DataFrame | None = None,
    key: str = "user_id",
) -> DataFrame:
    """Return ``key, rank, item_id, score`` for each user's top ``n`` items by dot product.

    ``n`` may vary per row. Pairs in ``seen`` are excluded during the search, so results remain
    full-length and exact regardless of how many items a user has seen.
    """
    queries = users.select(col(key).alias("query_id"), "features", lit(n).alias("k"))
    if seen is not None:
        excluded = seen.select(key, "item_id").toDF("query_id", "match_id")
        matches = NormPrunedIndex(items, "item_id").search(queries, excluded)
    elif (
        matches := try_brute_force_search(queries, items, "item_id", ShellRegions)
    ) is None:
        max_duplicates = n if isinstance(n, int) else None
        matches = NormPrunedIndex(items, "item_id", max_duplicates).search(queries)
    return to_recommendations(matches, key)


def answer_requests(
    requests: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Return recommendations for each row of ``requests(request_id, user_id, num_recs)``.

    A null ``num_recs`` defaults to ``DEFAULT_TOP_N``.
    """
    request_vectors = join_dimension(requests, users, "user_id")
    num_recs = coalesce("num_recs", lit(DEFAULT_TOP_N))
    recommendations = top_items(request_vectors, items, num_recs, key="request_id")
    results = join_dimension(
        recommendations, requests.select("request_id", "user_id"), "request_id"
    )
    return results.select("request_id", "user_id", "rank", "item_id", "score")
