import numpy as np

from tastemill.operators import leaders, shortlists
from tests.small_matrices import create_cells_df, make_sparse_ratings, create_vectors_df


def test_all_passes_reuse_cached_rating_slices(spark, monkeypatch):
    calls = []
    original_at_points = leaders.RatingSlices.at_points

    def spy_at_points(rating_slices, *args, **kwargs):
        calls.append((rating_slices.slices, rating_slices.slices.storageLevel.useDisk))
        return original_at_points(rating_slices, *args, **kwargs)

    monkeypatch.setattr(leaders.RatingSlices, "at_points", spy_at_points)
    users_df = create_vectors_df(
        spark, "user_id", np.random.default_rng(0).normal(size=(40, 3))
    )
    ratings_df = create_cells_df(spark, make_sparse_ratings(40, 30))
    items_df = spark.range(35).toDF("item_id")
    assert shortlists.recommend(ratings_df, users_df, items_df).count() == 5 * 40
    assert len(calls) > 1
    assert all(
        was_cached and not slices_df.storageLevel.useDisk
        for slices_df, was_cached in calls
    )
