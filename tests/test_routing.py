"""Each task aggregates a bounded number of keys and ratings at a time, regardless of range size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from tastemill.functions import arrays
from tastemill.operators import ranges, routing
from tests.small_matrices import create_vectors_df
from tests.support import collect_sorted_tuples


def test_reduce_aggregates_in_bounded_batches(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "if(id < 10000, id, 10000) AS item_id", "id AS user_id", "2D AS rating"
    )

    def sum_by_key(key_indices, n_keys, ratings, vectors):
        if n_keys > 1024 or len(key_indices) > 65_536:
            raise MemoryError(f"{n_keys} keys and {len(key_indices)} cells at once")
        return np.bincount(key_indices, ratings * vectors[:, 0], n_keys)[:, None]

    users_df = create_vectors_df(spark, "user_id", np.ones((199_999, 1))).where(
        "user_id > 0"
    )
    result_df = routing.RoutedRatings(ratings_df, "item_id").reduce(
        users_df, sum_by_key
    )
    single_rating_rows = [(item_id, 1, [2.0]) for item_id in range(1, 10_000)]
    assert collect_sorted_tuples(result_df) == [
        *single_rating_rows,
        (10_000, 189_999, [379_998.0]),
    ]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_iter_binary_buffers_is_zero_copy(kind):
    values = pa.array([b"ab", b"cde", b"", b"f"], kind)
    views = list(
        arrays.iter_binary_buffers(
            pa.chunked_array([values[1:], values[:0], values[:1]])
        )
    )
    assert [view.to_pybytes() for view in views] == [b"cde", b"", b"f", b"ab"]
    assert views[0].address == values.buffers()[2].address + 2


def test_reduce_streams_ratings_and_results_in_chunks(spark, monkeypatch):
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_with_size_limit(cogrouped, func, schema):
        def check_group_size(left, right):
            result = func(left, right)
            if (n_bytes := left.nbytes + right.nbytes + result.nbytes) > 50_000:
                raise MemoryError(f"{n_bytes} bytes at once")
            return result

        return original_apply(cogrouped, check_group_size, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_size_limit)
    monkeypatch.setattr(ranges, "CELLS_PER_PIECE", 500)
    monkeypatch.setattr(routing, "VECTORS_PER_BLOCK", 500)
    ratings_df = spark.range(18_000).selectExpr(
        "id DIV 3 AS item_id", "id AS user_id", "2D AS rating"
    )
    users_df = create_vectors_df(spark, "user_id", np.arange(18_000.0)[:, None])

    def sum_by_key(key_indices, n_keys, ratings, vectors):
        return np.bincount(key_indices, ratings * vectors[:, 0], n_keys)[:, None]

    result_df = routing.RoutedRatings(ratings_df, "item_id").reduce(
        users_df, sum_by_key
    )
    assert collect_sorted_tuples(result_df) == [
        (item_id, 3, [18.0 * item_id + 6]) for item_id in range(6000)
    ]
