"""Range partitions stay few to limit vector replication and pack losslessly into small chunks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from tastemill.operators import ranges, routing


def test_vector_replication_does_not_grow_with_ratings_or_cores(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 48)

    def count_ranges(n_ratings):
        ratings_df = spark.range(n_ratings).selectExpr(
            "id % 1000 user_id", "id item_id", "1D rating"
        )
        return ranges.RangeLayout.of(
            ratings_df, "user_id", routing.CELLS_PER_RANGE
        ).n_ranges

    assert count_ranges(2_000_000) == count_ranges(30_000_000) == 6


def make_range_table(keys, other_ids):
    columns = {"key": keys, "other": other_ids, "block": np.int32(other_ids % 7)}
    return pa.table(
        columns
        | {"rating": other_ids % 5 + 1.0, "range": np.zeros(len(keys), np.int32)}
    )


def test_pack_range_bounds_memory_per_rating():
    rng = np.random.default_rng(0)
    chunk_size = ranges.CELLS_PER_PIECE
    keys = np.arange(48 * chunk_size) // 40
    tables = [
        make_range_table(chunk_keys, 9 * rng.integers(500_000, size=chunk_size))
        for chunk_keys in np.split(keys, 48)
    ]
    tracemalloc.start()
    try:
        n_bytes = sum(
            len(row.get("places", b"")) for row in ranges._pack_range(iter(tables))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_bytes == 4 * len(keys)
    assert peak_bytes < 11 * len(keys)


def test_pack_range_preserves_ids_whose_deltas_exceed_63_bits():
    ids = np.array([-(2**63), 2**63 - 1, 5])
    chunk, *routes = ranges._pack_range(iter([make_range_table(np.arange(3), ids)]))
    ids_by_slot = np.concatenate(
        [ranges.unpack_arrays(route, "others")[0] for route in routes]
    )
    assert list(ids_by_slot[ranges.RangeChunk.of(chunk).places]) == list(ids)
    assert not list(ranges._pack_range(iter([])))
