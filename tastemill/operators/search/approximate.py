"""Approximate top-k search for every user, at lower cost than exact search.

Both vector searches measure recall against exact search on a sample, then use the lowest effort
level that meets the target recall. Returned distances and dot products are always exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tastemill.operators import ranking
from tastemill.operators.search import exact
from tastemill.operators.search.index import VectorIndex, build_index, hash_sample
from tastemill.operators.search.regions import ShellRegions, VoronoiRegions

TARGET_RECALL = 0.96
RECALL_SAMPLE_SIZE = 512
EFFORT_LEVELS = (0.02, 0.05, 0.08, 0.12, 0.18, 0.3, 0.5, 1.0)


def nearest_neighbors(
    vectors: DataFrame,
    key: str,
    k: int = exact.N_NEIGHBORS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbors, pruning unlikely regions."""
    index = build_index(vectors, key, VoronoiRegions, useful_copies=k + 1)
    queries = exact.build_neighbor_queries(vectors, key, k)
    return exact.to_neighbors(_search(index, queries, k, recall), key)


def top_items(
    users: DataFrame,
    items: DataFrame,
    n: int = ranking.DEFAULT_TOP_N,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each user's approximate top ``n`` among all items, pruning unlikely regions."""
    index = build_index(items, "item_id", ShellRegions, useful_copies=n)
    queries = users.selectExpr("user_id AS query_id", "features", f"{n} AS k")
    return exact.to_recommendations(_search(index, queries, n, recall), "user_id")


def _search(index: VectorIndex, queries: DataFrame, k: int, recall: float) -> DataFrame:
    sample = hash_sample(
        queries, "query_id", RECALL_SAMPLE_SIZE, queries.count()
    ).toArrow()

    # Run each sampled query at every effort level; the highest level gives the ground truth.
    trials = sample.take(np.repeat(np.arange(sample.num_rows), len(EFFORT_LEVELS)))
    trials = trials.set_column(0, "query_id", [np.arange(trials.num_rows)])
    trials = trials.append_column("effort", [np.tile(EFFORT_LEVELS, sample.num_rows)])
    matches = index.search(queries.sparkSession.createDataFrame(trials)).toArrow()
    costs = np.zeros((trials.num_rows, k))
    costs[matches["query_id"].to_numpy(), matches["rank"].to_numpy() - 1] = matches[
        "cost"
    ]
    costs = costs.reshape(sample.num_rows, len(EFFORT_LEVELS), k)
    hits = (costs <= costs[:, -1:].max(axis=2, keepdims=True)).sum(axis=(0, 2))
    effort = EFFORT_LEVELS[np.argmax(hits >= recall * hits[-1])]
    return index.search(queries.withColumn("effort", lit(effort)))
