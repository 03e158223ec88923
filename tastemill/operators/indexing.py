"""Consecutive row numbers and cumulative sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
ROW_BITS = 33


class IndexedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def assign_row_numbers(
    frame: DataFrame, order: Sequence[str | Column], name: str, start: int = 0
) -> IndexedRows:
    """Add row numbers from ``start`` as column ``name``, sorted by the unique key ``order``."""
    return assign_row_numbers_presorted(
        frame.repartitionByRange(*order).sortWithinPartitions(*order), name, start
    )


def assign_row_numbers_presorted(
    sorted_df: DataFrame, name: str, start: int = 0
) -> IndexedRows:
    """Like :func:`assign_row_numbers`, for rows already sorted within and across partitions.

    The rows are materialized so that their positions are stable. Only one count per partition is
    collected, to convert partition-local indices into global row numbers.
    """
    with_ids = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(counts, initial=start))
    row_number = expr(f"array({offsets})")[partition_id] + col("_place") % (
        1 << ROW_BITS
    )
    return IndexedRows(
        with_ids.withColumn(name, row_number).drop("_place"),
        sum(partition_sizes.values()),
    )


def number_within(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order``, which must be unique per group.

    A large group is distributed across multiple tasks.
    """
    rows = assign_row_numbers(frame, [*keys, *order], name).rows
    group_starts = rows.groupBy(*keys).agg(F.min(name).alias("_first"))
    numbered = join_dimension(rows, group_starts, keys).withColumn(
        name, col(name) - col("_first") + 1
    )
    return numbered.select(*rows.columns)


def with_offsets(
    frame: DataFrame, order: Sequence[str], size_col: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col`` as ``name``, sorted by the unique key ``order``.

    Each range partition is summed independently. Only one total per partition goes through the
    single-partition window.
    """
    partitioned = frame.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("_range").agg(F.sum(size_col).alias("_total"))
    preceding_total = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    partition_offsets = broadcast(
        totals.select("_range", preceding_total.alias("_start"))
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - col(size_col)
    offset = (col("_start") + local_offset).alias(name)
    return partitioned.join(partition_offsets, "_range").select(*frame.columns, offset)
