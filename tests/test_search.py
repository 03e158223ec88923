from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.functions.arrays import to_list_array
from tastemill.operators import joins
from tastemill.operators.search import approximate, block, exact, index
from tastemill.operators.search.regions import (
    ShellRegions,
    RefinedVoronoiRegions,
    VoronoiRegions,
)
from tastemill.queries import recommendations, similarity
from tests import brute_force as brute
from tests.support import run_on_both_datasets, collect_pandas, collect_sorted_tuples


def make_edge_case_points(rng, n_points, dim=4):
    """Return clustered points with about a third duplicates, some zero vectors and one outlier."""
    points = rng.normal(size=(5, dim))[rng.integers(5, size=n_points)]
    points += 0.3 * rng.normal(size=points.shape)
    points[rng.random(n_points) < 1 / 3] = points[0]
    points[rng.random(n_points) < 0.05] = 0
    points[-1] *= 1e6
    return points


def brute_force_top_k(costs, ids, k):
    """Return ``(query row, rank, id)`` for each row's ``k`` lowest finite costs.

    Ties are broken by lower id.
    """
    return [
        (row, rank, ids[col])
        for row, row_costs in enumerate(costs)
        for rank, col in enumerate(
            np.lexsort((ids, row_costs))[: np.resize(k, len(costs))[row]], 1
        )
        if np.isfinite(row_costs[col])
    ]


def compute_dot_products(left, right):
    return sum(np.multiply.outer(a, b) for a, b in zip(left.T, right.T))


def create_vectors_df(spark, id_col, points):
    table = pa.table({id_col: range(len(points)), "features": to_list_array(points)})
    return spark.createDataFrame(table)


@pytest.fixture(params=["broadcast", "partitioned"])
def strategy(request, monkeypatch):
    if request.param == "partitioned":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(index, "TILE_SIDE", 64)


@settings(max_examples=225, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    space=st.sampled_from([VoronoiRegions, ShellRegions, RefinedVoronoiRegions]),
    count=st.sampled_from([1, 2, 9, 300, 2000]),
    k=st.sampled_from([1, 5, 700]),
    hidden_share=st.sampled_from([0, 0.3, 1]),
    offset=st.sampled_from([0, -3, 1e5]),
    region_size=st.sampled_from([8, 40, block.REGION_SIZE]),
)
def test_block_search_is_exact(
    seed, space, count, k, hidden_share, offset, region_size
):
    rng = np.random.default_rng(seed)
    points = make_edge_case_points(rng, count + 40) + offset
    queries, points = points[:40], points[40:]
    ids = rng.permutation(count) * 7 - 50
    excluded_mask = rng.random((40, count)) < hidden_share * rng.random((40, 1)) * 1.2
    query_batch = pa.record_batch(
        {
            "query_id": np.arange(40),
            "features": to_list_array(queries),
            "k": np.full(40, k),
            "effort": np.ones(40),
            "limit": np.full(40, np.inf),
            "excluded": [[*ids[row_mask], 10**9] for row_mask in excluded_mask],
        }
    )
    vectors = pa.table({"match_id": ids, "features": to_list_array(points)})
    with patch.multiple(block, REGION_SIZE=region_size, MAX_RUN=2 * region_size):
        result = pa.Table.from_batches(
            block.SearchBlock(vectors, space).answer(query_batch)
        ).to_pandas()
    is_euclidean = issubclass(space, VoronoiRegions)
    costs = (
        brute.distances(queries, points)
        if is_euclidean
        else -compute_dot_products(queries, points)
    )
    expected = brute_force_top_k(np.where(excluded_mask, np.inf, costs), ids, k)
    assert list(zip(result.query_id, result["rank"], result.match_id)) == expected


def test_most_regions_are_pruned_for_clustered_unit_vectors():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(30, 10)).repeat(400, axis=0) + 0.2 * rng.normal(
        size=(12_000, 10)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    space = ShellRegions(points, 100)
    queries = rng.normal(size=(200, 10))
    region_ids, radii = space.locate(points)
    max_radii = pd.Series(radii).groupby(region_ids).max()
    bounds = space.bounds(
        queries, np.ones(200), max_radii.index.values, max_radii.values
    )
    assert (bounds <= np.sort(-queries @ points.T)[:, 4:5]).mean() < 0.25


def test_nearest_neighbors_match_brute_force(spark, strategy):
    points = make_edge_case_points(np.random.default_rng(1), 600)
    result_df = exact.nearest_neighbors(
        create_vectors_df(spark, "user_id", points), "user_id", 7
    )
    costs = brute.distances(points, points) + np.diag(np.full(600, np.inf))
    assert collect_sorted_tuples(result_df.drop("distance")) == brute_force_top_k(
        costs, np.arange(600), 7
    )


def test_top_items_exclude_seen_items_and_respect_per_user_k(spark, strategy):
    rng = np.random.default_rng(2)
    users = make_edge_case_points(rng, 200)
    items = make_edge_case_points(rng, 400)
    seen_mask = rng.random((200, 400)) < rng.choice([0, 0.1, 0.99, 1], (200, 1))
    seen_df = spark.createDataFrame(
        pa.table(list(np.nonzero(seen_mask)), names=["user_id", "item_id"])
    )
    k_per_user = F.col("user_id") % 9
    result_df = exact.top_items(
        create_vectors_df(spark, "user_id", users),
        create_vectors_df(spark, "item_id", items),
        k_per_user,
        seen=seen_df,
    )
    costs = np.where(seen_mask, np.inf, -compute_dot_products(users, items))
    assert collect_sorted_tuples(result_df.drop("score")) == brute_force_top_k(
        costs, np.arange(400), np.arange(200) % 9
    )


def test_small_user_set_is_scored_against_each_partition(spark):
    rng = np.random.default_rng(5)
    users = make_edge_case_points(rng, 30)
    items = make_edge_case_points(rng, 900)
    result_df = exact.top_items(
        create_vectors_df(spark, "user_id", users),
        create_vectors_df(spark, "item_id", items),
        4,
    )
    assert collect_sorted_tuples(result_df.drop("score")) == brute_force_top_k(
        -compute_dot_products(users, items), np.arange(900), 4
    )


def test_search_returns_no_rows_with_too_few_vectors(spark):
    users_df = create_vectors_df(spark, "user_id", np.ones((1, 3)))
    items_df = create_vectors_df(spark, "item_id", np.ones((1, 3)))
    assert exact.nearest_neighbors(users_df, "user_id").count() == 0
    assert approximate.nearest_neighbors(users_df, "user_id").count() == 0
    assert approximate.top_items(users_df, items_df.limit(0)).count() == 0


def test_approximate_neighbors_meet_recall_target(spark, strategy):
    points = np.random.default_rng(3).normal(size=(1500, 8))
    result = collect_pandas(
        approximate.nearest_neighbors(create_vectors_df(spark, "id", points), "id", 5)
    )
    exact_distances = brute.distances(points, points)
    assert len(result) == 1500 * 5
    assert (
        result.distance <= np.sort(exact_distances)[result.id, 5] + 1e-12
    ).mean() >= 0.93


def test_approximate_top_items_meet_recall_target_for_unit_norm_items(spark):
    rng = np.random.default_rng(4)
    users = rng.normal(size=(600, 8))
    items = rng.normal(size=(20_000, 8))
    items /= np.linalg.norm(items, axis=1, keepdims=True)
    result_df = approximate.top_items(
        create_vectors_df(spark, "user_id", users),
        create_vectors_df(spark, "item_id", items),
    )
    result = collect_pandas(result_df)
    assert (
        result.score >= np.sort(users @ items.T)[result.user_id, -5] - 1e-12
    ).mean() >= 0.93


@run_on_both_datasets
def test_approx_nearest_users(data, typical):
    users = brute.read_vectors(f"{data.folder}/user_vectors.parquet", "user_id")
    exact_distances = pd.DataFrame(
        brute.distances(users, users), users.index, users.index
    )
    result = collect_pandas(similarity.approx_nearest_users(data.spark, data.folder))
    pairs = result.rename(columns={"neighbor_id": "item_id"})
    assert (
        len(result.drop_duplicates(["user_id", "neighbor_id"]))
        == len(result)
        == 10 * len(users)
    )
    assert (result.user_id != result.neighbor_id).all()
    np.testing.assert_allclose(
        result.distance, brute.lookup_pairs(exact_distances, pairs)
    )
    kth_distances = pd.Series(np.sort(exact_distances.values)[:, 10], users.index)
    assert (
        result.distance.values <= kth_distances[result.user_id].values + 1e-12
    ).mean() >= 0.93


@run_on_both_datasets
def test_approx_recommend_all_users(data, typical):
    users = brute.read_vectors(f"{data.folder}/user_vectors.parquet", "user_id")
    exact_scores = (
        users @ brute.read_vectors(f"{data.folder}/item_vectors.parquet", "item_id").T
    )
    result = collect_pandas(
        recommendations.approx_recommend_all_users(data.spark, data.folder)
    )
    assert (
        len(result.drop_duplicates(["user_id", "item_id"]))
        == len(result)
        == 5 * len(users)
    )
    np.testing.assert_allclose(result.score, brute.lookup_pairs(exact_scores, result))
    kth_scores = pd.Series(np.sort(exact_scores.values)[:, -5], users.index)
    assert (
        result.score.values >= kth_scores[result.user_id].values - 1e-12
    ).mean() >= 0.93
