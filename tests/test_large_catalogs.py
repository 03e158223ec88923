"""Top-k search on a large catalog is exact, though most users scan only high-norm item vectors."""

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql.functions import col

from tastemill.functions.arrays import BLOCK_ENTRIES
from tastemill.operators import joins
from tastemill.operators.search import exact, index
from tastemill.operators.search.regions import ShellRegions
from tests.small_matrices import create_vectors_df
from tests.support import crash_after_calls, collect_sorted_tuples
from tests.test_search import compute_dot_products, brute_force_top_k


def make_long_tailed_items(rng):
    """Return 400 item vectors, of which 60 have a high norm and some of those are duplicates."""
    items = rng.normal(size=(400, 4))
    items[-60:] *= 20
    items[-8:] = items[-9]
    return items


def test_top_unseen_items_do_not_broadcast_full_catalog(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(sc, value):
        broadcast_sizes.append(len(value))
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    items_df = spark.range(100_000).selectExpr(
        "id AS item_id", "array(double(id)) AS features"
    )
    seen_df = spark.range(1).selectExpr("id AS user_id", "99999L AS item_id")
    result_df = exact.top_items(
        create_vectors_df(spark, "user_id", np.ones((2, 1))), items_df, 1, seen_df
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 99_998, 99_998.0),
        (1, 1, 99_999, 99_999.0),
    ]
    assert max(broadcast_sizes) < 50_000


def test_falls_back_to_low_norm_items_when_high_norm_items_are_seen(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4000)
    rng = np.random.default_rng(0)
    users = rng.normal(size=(90, 4))
    items = make_long_tailed_items(rng)
    users[3], users[4] = 0, users[4] * 1e-200
    seen_mask = rng.random((90, 400)) < rng.choice([0, 0.1, 0.9, 0.99, 1], (90, 1))
    seen_df = spark.createDataFrame(
        pa.table(list(np.nonzero(seen_mask)), names=["user_id", "item_id"])
    )
    vector_dfs = create_vectors_df(spark, "user_id", users), create_vectors_df(
        spark, "item_id", items
    )
    result_df = exact.top_items(*vector_dfs, col("user_id") % 9, seen_df)
    costs = np.where(seen_mask, np.inf, -compute_dot_products(users, items))
    assert collect_sorted_tuples(result_df.drop("score")) == brute_force_top_k(
        costs, np.arange(400), np.arange(90) % 9
    )


def test_queries_are_replicated_to_regions_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(index, "TILE_SIDE", 16)
    items_df = create_vectors_df(
        spark, "match_id", np.random.default_rng(1).normal(size=(400, 2))
    )
    search_index = index.PartitionedIndex(items_df, 400, ShellRegions)
    original_map = type(items_df).mapInArrow

    def map_with_size_limit(df, func, schema):
        def check_batch_sizes(batches):
            for batch in func(batches):
                if len(batch) > BLOCK_ENTRIES:
                    raise MemoryError(f"{len(batch)} copies at once")
                yield batch

        return original_map(df, check_batch_sizes, schema)

    monkeypatch.setattr(type(items_df), "mapInArrow", map_with_size_limit)
    users_df = spark.range(8000, numPartitions=1)
    queries_df = users_df.selectExpr(
        "id AS query_id", "array(1D, 2D) AS features", "5 AS k"
    )
    routed_df = search_index._route(index._with_query_defaults(queries_df), first=False)
    assert routed_df.count() == 8000 * (len(search_index._regions) - 1) > BLOCK_ENTRIES


def test_top_items_for_all_users_do_not_shuffle_item_vectors(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4000)
    crash_after_calls(monkeypatch, index.PartitionedIndex, "__init__", 0)
    rng = np.random.default_rng(2)
    users = np.abs(rng.normal(size=(300, 4)))
    items = make_long_tailed_items(rng)
    items[-60:] = np.abs(items[-60:])
    users[:20] *= -1
    users[20] = 0
    vector_dfs = create_vectors_df(spark, "user_id", users), create_vectors_df(
        spark, "item_id", items
    )
    expected = brute_force_top_k(-compute_dot_products(users, items), np.arange(400), 5)
    assert collect_sorted_tuples(exact.top_items(*vector_dfs).drop("score")) == expected
