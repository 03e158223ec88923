"""The similar-movies search joins the item vectors to the catalog only once."""

import pytest

from tastemill.operators import joins
from tastemill.operators.search import exact
from tastemill.queries import similarity
from tests.small_matrices import get_optimized_plan
from tests.support import collect_sorted_tuples

# Titles and vectors are synthetic test data.
VECTORS = [(1, [0.0]), (2, [1.0]), (3, [1.0]), (4, [0.5]), (None, [0.1])]
CATALOG = [
    (0, None, "No id"),
    (1, 1, "First"),
    (2, 1, "Repeat"),
    (3, 2, None),
    (4, 3, "Third"),
]


def write_data_folder(spark, dataset_dir, catalog_rows):
    vectors_df = spark.createDataFrame(
        VECTORS, "item_id bigint, features array<double>"
    )
    vectors_df.write.parquet(f"{dataset_dir}/item_vectors.parquet")
    movies_df = spark.createDataFrame(
        catalog_rows, "seq bigint, item_id bigint, title string"
    )
    movies_df.write.parquet(f"{dataset_dir}/movie_catalog.parquet")
    return str(dataset_dir)


def test_search_does_not_recompute_catalog_join(spark, tmp_path, monkeypatch):
    plans = []
    original_nearest_neighbors = exact.nearest_neighbors

    def spy_nearest_neighbors(vectors_df, *args):
        plans.append(get_optimized_plan(vectors_df))
        return original_nearest_neighbors(vectors_df, *args)

    monkeypatch.setattr(exact, "nearest_neighbors", spy_nearest_neighbors)
    similarity.similar_movies(spark, write_data_folder(spark, tmp_path, CATALOG))
    assert "Join" not in plans[0]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_handles_null_duplicate_and_unmatched_movies(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result_df = similarity.similar_movies(
        spark, write_data_folder(spark, tmp_path, CATALOG)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, None, 1.0),
        (1, 2, 3, "Third", 1.0),
        (2, 1, 3, "Third", 0.0),
        (2, 2, 1, "First", 1.0),
        (3, 1, 2, None, 0.0),
        (3, 2, 1, "First", 1.0),
    ]


def test_empty_catalog_returns_no_similar_movies(spark, tmp_path):
    assert similarity.similar_movies(
        spark, write_data_folder(spark, tmp_path, [])
    ).isEmpty()
