"""Apply NumPy kernels to bounded-size groups, and split skewed groups to fit that bound."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, expr, greatest, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.arrays import to_matrix
from tastemill.functions.buckets import hash_bucket, explode_buckets
from tastemill.operators.joins import collect_if_small, join_dimension
from tastemill.runtime import materialize, repartition_for_compute

Batches = Iterator[pa.RecordBatch]
GroupKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]

MAX_BROADCAST_KEYS = 100_000
MAX_COLLECTED_VALUES = 4_000_000
SUMMANDS_PER_TASK = 64
TILES_PER_CORE = 8


def materialize_hot_keys(sizes: DataFrame) -> DataFrame:
    """Materialize a table of hot keys, broadcasting it if its actual row count is small enough."""
    collected = collect_if_small(sizes, MAX_BROADCAST_KEYS)
    if collected is None:
        return materialize(sizes)
    return broadcast(sizes.sparkSession.createDataFrame(collected, sizes.schema))


class TileGrid:
    """Splits the per-key cross product of two DataFrames into tiles of bounded size.

    A key with more than ``side`` rows in either input is split into a grid. Each left row is
    replicated across one grid row and each right row across one grid column, so every left-right
    pair for that key lands in exactly one tile. Other keys use a single tile with no replication.

    With a fixed tile side, replication grows quadratically with a key's row count. The side may
    therefore grow by up to a factor of ``stretch``, as long as the hot keys still produce several
    tiles per core.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame, key: str, side: int, stretch: int = 1
    ):
        self.tile = [key, "_row", "_column"]
        keys = left.select(key, lit(True).alias("is_left")).union(
            right.select(key, lit(False))
        )
        counts = keys.groupBy(key).agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        if stretch > 1:
            counts = materialize_hot_keys(
                counts.where(greatest("n_left", "n_right") > side)
            )
            n_pairs = counts.selectExpr("sum(double(n_left) * n_right)").first()[0] or 0
            n_tiles = TILES_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
            side = min(
                max(side, math.ceil(math.sqrt(n_pairs / n_tiles))), stretch * side
            )
        sizes = counts.select(
            key,
            expr(f"greatest(ceil(n_left / {side}), 1) AS _rows"),
            expr(f"greatest(ceil(n_right / {side}), 1) AS _columns"),
        )
        self._hot = materialize_hot_keys(sizes.where("_rows > 1 OR _columns > 1"))

    def place_left(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Assign left rows to tiles, choosing the grid row by hashing ``hash_col``."""
        return self._place(df, hash_col, "_row", "_column")

    def place_right(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Assign right rows to tiles, choosing the grid column by hashing ``hash_col``."""
        return self._place(df, hash_col, "_column", "_row")

    def map_tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile that has rows from both inputs.

        Hash partitioning distributes a small number of large tiles unevenly. If keys are numbered
        from 0, pass ``n_tasks`` to distribute them round-robin over that many tasks instead.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
            has_both_sides = left_rows.num_rows and right_rows.num_rows
            return (
                kernel(left_rows, right_rows).cast(arrow_schema)
                if has_both_sides
                else arrow_schema.empty_table()
            )

        def group_by_tile(side: DataFrame) -> GroupedData:
            if n_tasks is None:
                return repartition_for_compute(side, *self.tile).groupBy(*self.tile)
            partition_id = col(self.tile[0]) + hash_bucket(n_tasks, "_row", "_column")
            partitioned = side.withColumn(
                "_turn", partition_id.cast("int")
            ).repartitionById(n_tasks, "_turn")
            return partitioned.groupBy("_turn", *self.tile)

        return (
            group_by_tile(left)
            .cogroup(group_by_tile(right))
            .applyInArrow(apply_kernel, schema)
        )

    def _place(
        self, df: DataFrame, hash_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        with_grid_size = join_dimension(df, self._hot, self.tile[0], "left").fillna(
            1, ["_rows", "_columns"]
        )
        return with_grid_size.select(
            *df.columns,
            hash_bucket(col(f"{hashed_axis}s"), hash_col).alias(hashed_axis),
            explode_buckets(col(f"{replicated_axis}s")).alias(replicated_axis),
        )


def repartition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``keys`` so that each group is contiguous within one partition."""
    return repartition_for_compute(df, *keys).sortWithinPartitions(*keys)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-null integers."""
    key_arrays = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in key_arrays]
    )
    return np.append(0, np.flatnonzero(key_changed) + 1)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches.

    Yields ``(batch, offsets)``, where group ``g`` is the rows ``offsets[g]:offsets[g + 1]``.
    """
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = find_group_starts(rows, keys)
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
        remainder = rows.slice(offsets[-1])
    if remainder is not None and remainder.num_rows:
        yield remainder, np.array([0, remainder.num_rows])


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str | StructType
) -> DataFrame:
    """Apply ``kernel(batch, offsets)`` to batches of complete groups.

    The caller must bound the group size. Unlike ``applyInArrow``, which has the overhead of one
    Arrow stream per group, this scales to millions of small groups.
    """

    def apply_kernel(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, keys):
            yield kernel(batch, offsets)

    return repartition_and_sort(df, keys).mapInArrow(apply_kernel, schema)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape matrix ``batch_fn(batch)`` over all batches of a materialized DataFrame.

    Each task computes a partial sum. If the partial sums are too large to collect, they are first
    tree-aggregated by matrix row, so the data sent to the driver does not grow with the input.
    """
    schema = "row bigint, task bigint, sum binary"
    row_numbers = np.arange(shape[0])

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_fn, batches))
        if np.any(total):
            task_ids = np.full(len(total), TaskContext.get().partitionId())
            rows = [row.tobytes() for row in total]
            yield pa.record_batch({"row": row_numbers, "task": task_ids, "sum": rows})

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row_sum.as_buffer()) for row_sum in partials["sum"])
        return partials.slice(0, 1).set_column(2, "sum", [[total.tobytes()]])

    sums = df.mapInArrow(sum_partition, schema)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > 1 and n_partials * math.prod(shape) > MAX_COLLECTED_VALUES:
        n_partials = math.ceil(n_partials / SUMMANDS_PER_TASK)
        grouped = sums.withColumn("task", col("task") % n_partials).groupBy(
            "row", "task"
        )
        sums = grouped.applyInArrow(merge_partials, schema)
    partials, total = sums.toArrow(), np.zeros(shape)
    for row, row_sum in zip(partials["row"].to_numpy(), partials["sum"]):
        total[row] += np.frombuffer(row_sum.as_buffer())
    return total


def compute_gram_matrix(
    vectors: DataFrame, dim: int, transforms: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Compute the Gram matrix ``X'X`` of a materialized DataFrame.

    ``X`` is the ``features`` matrix, right-multiplied by each of ``transforms`` in order.
    """

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        values = reduce(np.matmul, transforms, to_matrix(batch["features"]))
        return values.T @ values

    return sum_over_batches(vectors.select("features"), compute_batch_gram, (dim, dim))
