"""Look up vectors for many rows without joining them onto each row.

A join copies a vector onto every row, and each later shuffle carries all those copies. Instead,
rows are grouped into a few large partitions (bundles), and each vector is shuffled once to each
bundle that needs it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_first, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tastemill.functions.arrays import lookup_sorted_ids, to_matrix
from tastemill.operators.grouping import Batches

ROWS_PER_BUNDLE = 3_000_000


class VectorLookup(NamedTuple):
    """A task-local lookup table of vectors, sorted by ascending id."""

    ids: np.ndarray
    points: np.ndarray

    def find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that have a vector, and the matching vectors."""
        found = np.array(keys.is_valid())
        found[found.copy()], indices = lookup_sorted_ids(
            self.ids, keys.drop_null().to_numpy()
        )
        return found, self.points[indices]


def compute_num_bundles(spark: SparkSession, n_rows: int) -> int:
    """Return a bundle count that bounds the bundle size and keeps all cores busy."""
    return max(
        math.ceil(n_rows / ROWS_PER_BUNDLE), spark.sparkContext.defaultParallelism
    )


def map_bundles(
    df: DataFrame,
    vector_dfs: Sequence[DataFrame],
    n_bundles: int,
    func: Callable[..., Batches],
    schema: StructType,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(batches, *lookups)`` on each ``_bundle``, with rows clustered by ``group_cols``.

    Each of ``vector_dfs`` has bundle, id and features columns. Vectors sort first, so a task loads
    one :class:`VectorLookup` per vector DataFrame and then streams the rows.
    """
    columns, n_sides = df.columns, len(vector_dfs)

    def process_bundle(batches: Batches) -> Batches:
        vector_batches = []
        for batch in batches:
            n_vectors = len(batch) - batch["_side"].null_count
            vector_batches.append(
                batch.select(["_side", "_id", "_vector"]).slice(0, n_vectors)
            )
            if n_vectors < len(batch):
                lookups = [
                    _read_vectors(vector_batches, side_index)
                    for side_index in range(n_sides)
                ]
                vector_batches.clear()
                row_batches = chain([batch.slice(n_vectors)], batches)
                yield from func(
                    (row_batch.select(columns) for row_batch in row_batches), *lookups
                )

    combined = df.withColumn("_group", xxhash64("_bundle", *group_cols))
    for side_index, vector_df in enumerate(vector_dfs):
        vector_df = (
            vector_df.toDF("_bundle", "_id", "_vector")
            .dropna()
            .withColumn("_side", lit(side_index))
        )
        combined = combined.unionByName(vector_df, allowMissingColumns=True)
    combined = combined.repartitionById(n_bundles, col("_bundle").cast("int"))
    combined = combined.sortWithinPartitions(
        asc_nulls_first("_group"), *group_cols
    ).drop("_group")
    # Long runs of null arrays are many times slower to transfer to Python than empty arrays.
    combined = combined.withColumn("_vector", coalesce("_vector", array()))
    return combined.mapInArrow(process_bundle, schema)


def _read_vectors(batches: list[pa.RecordBatch], side_index: int) -> VectorLookup:
    table = pa.Table.from_batches(batches)
    table = table.filter(pc.equal(table["_side"], side_index)).sort_by("_id")
    return VectorLookup(table["_id"].to_numpy(), to_matrix(table["_vector"]))
