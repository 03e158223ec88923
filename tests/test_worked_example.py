"""Test four users and five items against expected values computed independently of the library."""

import numpy as np
import pytest

from tastemill import queries
from tastemill.operators import clustering, leaders, ranking
from tastemill.queries.dataset import Dataset
from tastemill.runtime import materialize
from tests.odd_tables import write_table
from tests.support import collect_sorted_tuples

RATINGS = {
    1: {1: 5, 2: 3},
    2: {1: 4, 4: 1, 5: 2},
    3: {1: 1, 2: 1, 4: 5},
    4: {3: 5, 4: 4},
}
USERS = [[1, 0], [1, 1], [4, 4], [4, 5]]
ITEMS = [[1, 0], [0.5, 0], [3, 4], [0, 1], [0, 0.5]]
CENTERS = [[1, 0.5], [4, 4.5]]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("example")
    rating_rows = [
        (user_id, item_id, rating)
        for user_id, user_ratings in RATINGS.items()
        for item_id, rating in user_ratings.items()
    ]
    write_table(
        input_dir, "rating_log", [(seq, *row, 0) for seq, row in enumerate(rating_rows)]
    )
    write_table(
        input_dir, "movie_catalog", [(n, n, f"Movie {n}", None) for n in range(1, 6)]
    )
    write_table(input_dir, "user_vectors", list(enumerate(USERS, start=1)))
    write_table(input_dir, "item_vectors", list(enumerate(ITEMS, start=1)))
    write_table(input_dir, "cluster_centers", list(enumerate(CENTERS)))
    write_table(
        input_dir, "rec_requests", [(user_id, user_id, None) for user_id in RATINGS]
    )
    return Dataset(spark, str(input_dir))


def test_same_cluster_boost_reorders_recommendations(spark, data):
    item_clusters_df = spark.createDataFrame(
        enumerate([1, 1, 0, 1, 1], 1), "item_id long, cluster_id long"
    )
    user_df = data.load_centers().assign(data.user_vectors.filter("user_id = 1"))
    scores_df = leaders.RatingSlices.of(
        data.cells, data.user_vectors, item_clusters_df
    ).candidates(user_df, 5)
    top_items = collect_sorted_tuples(
        ranking.top_n_items(clustering.boost_same_cluster_scores(scores_df)).select(
            "rank", "item_id", "score"
        )
    )
    assert [row[1] for row in top_items] == [3, 5, 4]
    assert top_items[0][2] == pytest.approx(0.785274, abs=1e-6)
