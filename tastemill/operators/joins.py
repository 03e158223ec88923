"""Joins that stay balanced when the join key is skewed."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, inline, lit, xxhash64
from pyspark.sql.types import ArrayType

from tastemill.functions.arrays import to_matrix
from tastemill.functions.buckets import hash_bucket, explode_buckets
from tastemill.functions.vectors import get_vector_dim
from tastemill.runtime import (
    materialize,
    get_shuffle_partitions,
    repartition_for_compute,
)

MAX_BROADCAST_BYTES = 32_000_000
TARGETS_PER_BLOCK = 256

VectorReader = Callable[[pa.RecordBatch], np.ndarray]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join facts to a dimension with one row per key, keeping AQE skew handling applicable.

    Adaptive query execution splits a skewed join partition only if both inputs have their own
    shuffle and no downstream operator relies on the join's partitioning. Aggregating by the join
    key, either on the dimension just before the join or on the result, silently disables this.
    Adding a hash of the key to the join keys stops those aggregations from sharing a shuffle with
    the join. One hash bit is enough and, unlike all 64, barely increases compressed shuffle size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    dtypes = dict(dimension.dtypes)
    key_hash = xxhash64(*[expr(f"try_cast({key} AS {dtypes[key]})") for key in keys])
    left, right = (
        side.withColumn("_key_hash", key_hash < 0) for side in (facts, dimension)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def max_broadcast_vectors(dim: int) -> int:
    """Return how many vectors of dimension ``dim``, with their ids, fit in the broadcast limit."""
    return MAX_BROADCAST_BYTES // (8 * (dim + 1))


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def attach_vectors(
    rows: DataFrame, vectors: DataFrame, key: str
) -> tuple[DataFrame, VectorReader]:
    """Return the rows whose key has a vector, and a function that reads the vectors for a batch.

    Vectors are several times wider than the rows. If their actual count is small enough, they are
    broadcast and the rows keep their order and width; otherwise they are joined as ``features``.
    """
    vectors = vectors.select(key, "features")
    collected = collect_if_small(
        vectors, max_broadcast_vectors(get_vector_dim(vectors))
    )
    if collected is None:
        return join_dimension(rows, vectors, key), lambda batch: to_matrix(
            batch["features"]
        )
    table = collected.sort_by(key)
    sc = rows.sparkSession.sparkContext
    broadcast_vectors = sc.broadcast(
        (table[key].to_numpy(), to_matrix(table["features"]))
    )

    def lookup_vectors(batch: pa.RecordBatch) -> np.ndarray:
        ids, features = broadcast_vectors.value
        return features[np.searchsorted(ids, batch[key].to_numpy())]

    return (
        join_dimension(rows, broadcast(vectors.select(key)), key, "left_semi"),
        lookup_vectors,
    )


def expand_rows_per_target(
    targets: DataFrame, target_key: str, rows: DataFrame, row_key: str
) -> DataFrame:
    """Return the cross product of ``targets`` and ``rows``.

    Use this only for inherently dense results, such as scoring the requested users against the
    full catalog. A single block of targets is inlined as a literal. Otherwise the output is split
    into tiles (a block of targets by a stripe of rows) and the inputs are joined on the tile key.
    """
    collected = collect_if_small(targets, TARGETS_PER_BLOCK)
    if collected is not None:
        targets_literal = from_json(
            lit(json.dumps(collected.to_pylist())), ArrayType(targets.schema)
        )
        return repartition_for_compute(rows, row_key).select(
            inline(targets_literal), *rows.columns
        )

    targets = materialize(targets)
    tile_keys = ["_block", "_stripe"]
    n_blocks = math.ceil(targets.count() / TARGETS_PER_BLOCK)
    n_stripes = get_shuffle_partitions(rows.sparkSession)
    left = rows.withColumn("_stripe", hash_bucket(n_stripes, row_key))
    left = repartition_for_compute(
        left.withColumn("_block", explode_buckets(n_blocks)), *tile_keys
    )
    right = targets.withColumn("_block", hash_bucket(n_blocks, target_key))
    right = right.withColumn("_stripe", explode_buckets(n_stripes))
    return left.join(right.hint("shuffle_merge"), tile_keys).select(
        *targets.columns, *rows.columns
    )
