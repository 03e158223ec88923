"""Deterministically shuffle documents into evenly sized shards.

Rows are numbered in ``doc_id`` order and each number is mapped through a keyed Feistel permutation.
A row's shard and slot therefore depend only on its row number, the row count and the seed, and the
mapping is invertible. This avoids sorting by random keys and is independent of input partitioning.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tastemill.llm.words import GOLDEN_RATIO_64
from tastemill.operators.grouping import materialize_hot_keys
from tastemill.operators.indexing import number_within, with_offsets
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize

ROUNDS = 6
BLOCK_BITS = 7
MAX_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random bijection of ``0 .. size - 1`` (Black and Rogaway, 2002).

    The network permutes a domain with an even number of bits. Cycle walking re-applies it to any
    value at or above ``size`` until it is back in range, which takes under four steps on average.
    """

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position (``slot * n_shards + shard``)."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * ROUNDS), "<u8"
        )

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        pending = np.arange(len(numbers))
        if (values >= self.size).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        half_bits = max((self.size - 1).bit_length() + 1, 2) // 2
        while len(pending):
            left, right = np.divmod(values[pending], np.uint64(1 << half_bits))
            for key in keys:
                mixed = (right + key) * GOLDEN_RATIO_64
                left, right = right, left ^ (
                    (mixed ^ (mixed >> 32)) * GOLDEN_RATIO_64 >> (64 - half_bits)
                )
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Every row gets a unique
    position, even if its text is null, empty, long or duplicated. Null ids are numbered first, and
    ties between equal ids are broken by text hash. Empty input returns no rows.

    One scan of the ids computes the offset of each block of 128 ids; the rows are shuffled once.
    Blocks skewed by null or duplicate ids are numbered across multiple tasks, with the same result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    block_id = coalesce(
        shiftright(col("doc_id").cast("bigint"), BLOCK_BITS), lit(-(1 << 62))
    )
    block_sizes = docs.groupBy(block_id.alias("block")).count()
    blocks = with_offsets(block_sizes, ["block"], "count", "first")
    permutation = FeistelPermutation(docs.count(), seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    positioned_df = (
        docs.select(block_id.alias("block"), struct("*").alias("row"))
        .withColumn("row", col("row").dropFields("row_number", "shard", "slot"))
        .transform(_with_block_positions, blocks)
        .withColumn("row_number", col("first") + col("place") - 1)
        .withColumn("position", permute("row_number"))
    )
    shard_expr = f"int(position % {n_shards}) AS shard"
    slot_expr = f"position DIV {n_shards} AS slot"
    return positioned_df.selectExpr("row.*", "row_number", shard_expr, slot_expr)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write Parquet partitioned as ``shard=S/shard_part=P``, each part a sorted range of slots.

    Parts are written in parallel, so a whole shard does not have to go through a single task.
    """
    parts_df = sharded_df.withColumn("shard_part", expr(f"slot DIV {rows_per_part}"))
    partition_cols = ["shard", "shard_part"]
    sorted_df = parts_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(output_dir)


def _with_block_positions(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join rows to their blocks and add ``place``, the 1-based row number within the block."""
    sort_keys = [col("row.doc_id"), xxhash64("row.text")]
    block_position = row_number().over(Window.partitionBy("block").orderBy(*sort_keys))
    hot_blocks = blocks.filter(col("count") > MAX_BLOCK_ROWS)
    if hot_blocks.isEmpty():
        return rows.join(blocks, "block").withColumn("place", block_position)
    hot_blocks = materialize_hot_keys(hot_blocks)
    regular_rows = join_dimension(rows, hot_blocks, "block", "left_anti").join(
        blocks, "block"
    )
    # A materialized id breaks ties, so a range boundary can fall between identical rows.
    hot_rows = join_dimension(rows, hot_blocks, "block").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered_hot_rows = number_within(
        materialize(hot_rows), ["block"], [*sort_keys, "copy"], "place"
    )
    return regular_rows.withColumn("place", block_position).unionByName(
        numbered_hot_rows.drop("copy")
    )
