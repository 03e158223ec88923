import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tastemill.functions.arrays import to_list_array
from tastemill.operators import leaders, ranking, shortlists
from tastemill.queries import recommendations, shared_sql, similarity
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_pandas,
    query_rows,
    query_pandas,
)


def create_user_vectors_df(spark, points):
    table = pa.table(
        {"user_id": np.arange(len(points)), "features": to_list_array(points)}
    )
    return spark.createDataFrame(table)


def load_rating_matrix(dataset_dir):
    users = brute.read_vectors(f"{dataset_dir}/user_vectors.parquet", "user_id")
    ratings = query_pandas(dataset_dir, shared_sql.LATEST_RATINGS)
    return users, brute.to_dense_matrix(ratings[ratings.user_id.isin(users.index)])


def test_user_batches_reuse_one_ratings_shuffle(spark, monkeypatch):
    users_df = create_user_vectors_df(
        spark, np.random.default_rng(1).normal(size=(9, 3))
    )
    ratings_df = spark.range(60).selectExpr(
        "id % 9 AS user_id", "id % 20 AS item_id", "3D AS rating"
    )
    rating_slices = leaders.RatingSlices.of(
        ratings_df, users_df, ratings_df.select("item_id").distinct()
    )
    expected = collect_rows(
        ranking.top_n_items(rating_slices.candidates(users_df, 2), 2)
    )
    plans = []
    original_materialize = leaders.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(leaders, "materialize", spy_materialize)
    monkeypatch.setattr(leaders, "USERS_PER_PASS", 3)
    assert_same_rows(
        collect_rows(ranking.top_n_items(rating_slices.candidates(users_df, 2), 2)),
        expected,
    )
    assert sum("InMemoryRelation" in plan for plan in plans) == 3
    assert not rating_slices.slices.storageLevel.useDisk


def test_approx_distance_mass(spark, data_dir):
    expected = query_rows(data_dir, similarity.DISTANCE_MASS_SQL)[0]
    expected["mean_distance"] = expected["distance_sum"] / expected["n_pairs"]
    estimate = similarity.approx_distance_mass(spark, data_dir).first()
    assert estimate.asDict() == pytest.approx(expected, rel=0.002)


@pytest.mark.parametrize(
    "tables, raters_per_slice", [("data_dir", 50), ("odd_dir", 4096)]
)
def test_approx_neighbor_recommendations(
    spark, request, monkeypatch, tables, raters_per_slice
):
    monkeypatch.setattr(leaders, "RATERS_PER_SLICE", raters_per_slice)
    dataset_dir = request.getfixturevalue(tables)
    users, ratings = load_rating_matrix(dataset_dir)
    ratings = ratings.reindex(
        index=users.index, columns=brute.titles(dataset_dir).index, fill_value=0.0
    )
    exact_scores = (
        brute.weighted_sums(users, users, ratings) / ((ratings > 0).sum() + 1)
    ).mask(ratings > 0)

    result = collect_pandas(
        recommendations.approx_neighbor_recommendations(spark, dataset_dir)
    )
    top_scores = pd.DataFrame(-np.sort(-exact_scores.values)[:, :5], users.index)
    assert (
        len(result.drop_duplicates(["user_id", "item_id"]))
        == len(result)
        == top_scores.count().sum()
    )
    expected_scores = brute.lookup_pairs(exact_scores, result)
    np.testing.assert_allclose(result.score, expected_scores, rtol=1e-9)
    assert (
        expected_scores >= top_scores.min(axis=1)[result.user_id].values - 1e-9
    ).mean() >= 0.9


def compute_shortlist_results(spark, points, ratings):
    """Return recommendations for a dense rating matrix and all exact scores (-inf if seen)."""
    user_ids, item_ids = np.nonzero(ratings)
    table = pa.table(
        {
            "user_id": user_ids,
            "item_id": item_ids,
            "rating": ratings[user_ids, item_ids],
        }
    )
    ratings_df = spark.createDataFrame(table)
    catalog_df = spark.range(ratings.shape[1]).toDF("item_id")
    result = collect_pandas(
        shortlists.recommend(
            ratings_df, create_user_vectors_df(spark, points), catalog_df
        )
    )
    exact_scores = (
        1
        / (1 + brute.distances(points, points))
        @ ratings
        / ((ratings > 0).sum(axis=0) + 1)
    )
    assert len(result) == 5 * len(points)
    return result, np.where(ratings > 0, -np.inf, exact_scores)


@pytest.mark.parametrize("scatter", [0.2, 1.0, 5.0])
def test_hot_item_scores_are_exact_with_unclustered_and_duplicate_vectors(
    spark, monkeypatch, scatter
):
    monkeypatch.setattr(leaders, "RATERS_PER_SLICE", 500)
    rng = np.random.default_rng(1)
    points = scatter * rng.normal(size=(2000, 10))
    points[:700] = points[0]
    ratings = rng.integers(1, 6, (2000, 80)) * (rng.random((2000, 80)) < 0.35).astype(
        float
    )
    result, exact_scores = compute_shortlist_results(spark, points, ratings)
    np.testing.assert_allclose(
        result.score, exact_scores[result.user_id, result.item_id], rtol=1e-9
    )


def test_undersized_shortlists_are_expanded(spark, monkeypatch):
    monkeypatch.setattr(shortlists, "FIRST_FACTOR", 2)
    points = np.random.default_rng(2).normal(size=(1500, 10))
    result, exact_scores = compute_shortlist_results(spark, points, 5 * np.eye(1500))
    kth_scores = np.sort(exact_scores)[result.user_id, -5]
    assert (exact_scores[result.user_id, result.item_id] >= kth_scores).mean() >= 0.9


def test_pruned_candidates_give_exact_top_n_for_1000_users(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1000, 4))
    ratings = 4.0 * (rng.random((1000, 3000)) < 0.003)
    user_ids, item_ids = np.nonzero(ratings)
    table = pa.table(
        {
            "user_id": user_ids,
            "item_id": item_ids,
            "rating": ratings[user_ids, item_ids],
        }
    )
    users_df = create_user_vectors_df(spark, points)
    items_df = spark.range(3000).toDF("item_id")
    candidates_df = leaders.RatingSlices.of(
        spark.createDataFrame(table), users_df, items_df
    ).candidates(users_df, 5)
    exact_scores = (
        1
        / (1 + brute.distances(points, points))
        @ ratings
        / ((ratings > 0).sum(axis=0) + 1)
    )
    result = collect_pandas(ranking.top_n_items(candidates_df))
    brute.assert_top_n(result, pd.DataFrame(exact_scores).mask(ratings > 0))
    np.testing.assert_allclose(
        result.mean_score, exact_scores.mean(axis=1)[result.user_id]
    )
    assert candidates_df.count() < ratings.size / 20
