import numpy as np
import pandas as pd
import pytest

from tastemill.operators import clustering
from tastemill.queries.dataset import Dataset
from tests import brute_force as brute
from tests.support import settings, collect_pandas, collect_sorted_tuples


def assert_good_clusters(points, assignments, id_col, max_variance_ratio):
    assignments = assignments.set_index(id_col).loc[points.index]
    cost = assignments.squared_distance.sum()
    residuals = points - points.groupby(assignments.cluster_id).transform("mean")
    assert set(assignments.cluster_id) == set(range(10))
    assert 0.98 * cost < (residuals.values**2).sum() <= cost * (1 + 1e-6)
    assert cost <= max_variance_ratio * ((points - points.mean()).values ** 2).sum()


@pytest.mark.parametrize("n_distinct", [1, 4, 10, 12])
def test_duplicates_and_outliers_leave_no_empty_clusters(spark, n_distinct):
    points = [[0.0, 1.0]] * 500 + [[30.0**power, 1.0] for power in range(1, n_distinct)]
    users_df = spark.createDataFrame(
        enumerate(points), "user_id bigint, features array<double>"
    )
    assignments = collect_pandas(clustering.fit_kmeans(users_df).assign(users_df))
    assert set(assignments.cluster_id) == set(range(min(n_distinct, 10)))


def test_partitioning_does_not_change_the_clusters(spark, data_dir):
    results = []
    for n_partitions in (4, 8, 13):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            items_df = Dataset(spark, data_dir).item_vectors.repartition(n_partitions)
            assignments_df = clustering.fit_kmeans(items_df).assign(items_df)
            results.append(
                collect_sorted_tuples(assignments_df.select("item_id", "cluster_id"))
            )
    assert results[0] == results[1] == results[2]


def test_kmeans_with_small_init_sample_converges_or_warns(
    spark, data_dir, monkeypatch, caplog
):
    monkeypatch.setattr(clustering, "START_SAMPLE", 200)
    users_df = Dataset(spark, data_dir).user_vectors
    assignments = collect_pandas(clustering.fit_kmeans(users_df).assign(users_df))
    assert_good_clusters(
        brute.vectors(assignments, "user_id"), assignments, "user_id", 0.5
    )
    assert "not settled" not in caplog.text
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    clustering.fit_kmeans(users_df, k=25)
    assert "not settled" in caplog.text
