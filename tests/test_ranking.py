import math

import pytest

from tastemill.functions import vectors
from tastemill.operators import matrix, ranking
from tests.support import collect_sorted_tuples

LISTS = [(1, 1, 10, 0.9), (1, 2, 20, 0.5), (2, 1, 20, 0.7)]


@pytest.fixture
def lists(spark):
    return spark.createDataFrame(
        LISTS, "user_id bigint, rank int, item_id bigint, score double"
    )


def test_nesting_keeps_users_without_recommendations_and_round_trips(spark, lists):
    nested_df = ranking.nest_recommendations(lists, spark.range(1, 4).toDF("user_id"))
    assert nested_df.filter("user_id = 3").first().recommendations == []
    assert collect_sorted_tuples(ranking.flatten(nested_df)) == LISTS


def test_ranking_metrics_count_users_without_recommendations_as_misses(spark, lists):
    relevant_pairs = [(1, 20), (1, 30), (1, 40), (2, 20), (3, 10)]
    relevant_df = spark.createDataFrame(
        relevant_pairs, "user_id bigint, item_id bigint"
    )
    rank2_discount = 1 / math.log2(3)
    assert ranking.compute_ranking_metrics(
        lists, relevant_df, n=2
    ).first().asDict() == pytest.approx(
        {
            "n_users": 3,
            "hit_rate": 2 / 3,
            "precision": 1 / 3,
            "recall": (1 / 3 + 1) / 3,
            "ndcg": (rank2_discount / (1 + rank2_discount) + 1) / 3,
        }
    )


def test_pivot_fills_missing_ratings_with_zero(lists):
    ratings_df = lists.withColumnRenamed("score", "rating")
    assert collect_sorted_tuples(matrix.pivot_ratings(ratings_df, [10, 99])) == [
        (1, 0.9, 0.0),
        (2, 0.0, 0.0),
    ]


@pytest.mark.parametrize("width", [3, vectors.MAX_UNROLLED_WIDTH + 1])
def test_dot_and_squared_distance_support_any_dimension(spark, width):
    pair_df = spark.sql(
        f"SELECT array_repeat(3D, {width}) AS x, array_repeat(-1D, {width}) AS y"
    )
    result_df = pair_df.select(
        vectors.dot("x", "y", width), vectors.squared_distance("x", "y", width)
    )
    assert collect_sorted_tuples(result_df) == [(-3.0 * width, 16.0 * width)]
