"""Range-partition rating matrix cells by user or item id and pack them once for iterative reuse.

Each iteration copies a vector to every range that needs it, so ranges are few and large. They are
packed in small chunks, and a task upcasts only one chunk at a time.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.arrays import lookup_sorted_ids
from tastemill.functions.buckets import hash_bucket
from tastemill.operators.grouping import Batches
from tastemill.operators.matrix import OPPOSITE_KEY, count_ratings
from tastemill.runtime import materialize

MIN_CELLS_PER_TASK = 25_000
CELLS_PER_PIECE = 65_536

# Sorting makes several copies, so merge pending ids once they exceed this fraction of merged ids.
UNMERGED_SHARE = 0.125

# Cap on ranges created for parallelism alone: using idle cores isn't worth more vector copies.
RANGES_FOR_SPEED = 6

ARRAY_TYPES = {
    "keys": np.int64,
    "counts": np.int32,
    "places": np.int32,
    "others": np.int64,
}
PACKED = (
    "range int, piece int, last boolean, block int, slot int, n_slots int, ratings binary, "
    + ", ".join(f"{name} binary" for name in ARRAY_TYPES)
)


class RangeChunk(NamedTuple):
    """A chunk of a range: sorted keys, their cell counts, and each cell's slot and rating.

    Slots (``places``) are zero-based indices into the range's distinct opposite-side ids, ordered
    by block and then by id. They ascend within each key. The last key may continue in the range's
    next chunk. Ratings use the smallest lossless dtype.
    """

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, bytes]) -> RangeChunk:
        keys, counts, slots = unpack_arrays(row, "keys", "counts", "places")
        ratings = np.frombuffer(row["ratings"], f"f{len(row['ratings']) // len(slots)}")
        return cls(keys, counts, slots, ratings)

    def widened(self) -> RangeChunk:
        """Return the chunk upcast to the dtypes used for computation."""
        return self._replace(
            places=self.places.astype(np.intp), ratings=self.ratings.astype(float)
        )


class RangeLayout(NamedTuple):
    """``cells(key, other, rating, range)``, partitioned by range.

    A key can span multiple ranges only if ``split`` is true.
    """

    cells: DataFrame
    n_ranges: int
    split: bool

    @classmethod
    def of(cls, cells: DataFrame, key: str, cells_per_range: float) -> RangeLayout:
        """Partition cells into balanced ranges, splitting keys only if one exceeds half a range."""
        stats = (
            count_ratings(cells, key).agg(F.sum("n_cells"), F.max("n_cells")).first()
        )
        n_cells, max_key_cells = (size or 0 for size in stats)
        cores = cells.sparkSession.sparkContext.defaultParallelism
        parallelism = min(n_cells / MIN_CELLS_PER_TASK, cores, RANGES_FOR_SPEED)
        n_ranges = math.ceil(max(n_cells / cells_per_range, parallelism, 2))
        split = 2 * max_key_cells * n_ranges > n_cells
        df = cells.selectExpr(
            f"bigint({key}) key", f"bigint({OPPOSITE_KEY[key]}) other", "rating"
        )
        df = df.repartitionByRange(n_ranges, *(["key", "other"] if split else ["key"]))
        return cls(df.withColumn("range", spark_partition_id()), n_ranges, split)

    def pack(self, n_blocks: int) -> tuple[DataFrame, DataFrame]:
        """Return one row per :class:`RangeChunk`, and one route per range and block it references.

        A route lists the ids (``others``) that the range needs from the block, and their starting
        ``slot`` among the range's ``n_slots``. The range's final chunk is flagged ``last``.
        """
        schema = to_arrow_schema(StructType.fromDDL(PACKED))
        chunk_size = CELLS_PER_PIECE

        def pack_partition(batches: Batches) -> Batches:
            for row in _pack_range(_rebatch(batches, chunk_size)):
                yield pa.RecordBatch.from_pylist([row], schema)

        cells = with_block_id(self.cells, "other", n_blocks)
        cells = cells.sortWithinPartitions("key", "block", "other")
        packed = materialize(cells.mapInArrow(pack_partition, PACKED))
        chunks = packed.where("block IS NULL").select(
            "range", "piece", "last", *RangeChunk._fields
        )
        routes = packed.where("block IS NOT NULL")
        return chunks, routes.select("block", "range", "slot", "n_slots", "others")


def with_block_id(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Add a ``block`` column with the hash bucket that holds each 64-bit ``key``'s vector."""
    return df.withColumn("block", hash_bucket(n_blocks, key).cast("int"))


def unpack_arrays(row: Mapping[str, bytes], *names: str) -> list[np.ndarray]:
    """Deserialize the named arrays from a packed row."""
    return [np.frombuffer(row[name], ARRAY_TYPES[name]) for name in names]


def _rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows; the last may be shorter."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        while n_buffered >= size:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, size)
            buffered = table.slice(size).to_batches()
            n_buffered = n_buffered - size
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def _pack_range(chunks: Iterator[pa.Table]) -> Iterator[dict]:
    """Yield the ``PACKED`` rows of one range, given its sorted cells as one table per chunk.

    Slots can't be assigned until all ids are known, so chunks are buffered in compressed form.
    """
    buffered, pending, other_ids, blocks = (
        deque(),
        [],
        np.empty(0, np.int64),
        np.empty(0, np.int32),
    )
    for cells in chunks:
        range_id = cells["range"][0].as_py()
        ids, first_idx, indices = np.unique(
            cells["other"], return_index=True, return_inverse=True
        )
        keys, counts = np.unique(cells["key"].to_numpy(), return_counts=True)
        ratings = _downcast_ratings(cells["rating"].to_numpy().astype(np.float64))
        deltas, indices = np.diff(ids, prepend=0), indices.astype(
            np.min_scalar_type(len(ids) - 1)
        )
        buffered.append(
            [
                _CompressedArray.of(arr)
                for arr in (keys, counts, deltas, indices, ratings)
            ]
        )
        is_new = ~lookup_sorted_ids(other_ids, ids)[0]
        pending.append((ids[is_new], cells["block"].to_numpy()[first_idx[is_new]]))
        if sum(len(new_ids) for new_ids, _ in pending) > UNMERGED_SHARE * len(
            other_ids
        ):
            (other_ids, blocks), pending = _merge_ids(other_ids, blocks, pending), []
    if pending:
        other_ids, blocks = _merge_ids(other_ids, blocks, pending)

    block_order = np.argsort(blocks, kind="stable").astype(np.int32)
    slots = np.empty_like(block_order)
    slots[block_order] = np.arange(len(other_ids), dtype=np.int32)
    for chunk_id in range(len(buffered)):
        keys, counts, deltas, indices, ratings = (
            arr.restored() for arr in buffered.popleft()
        )
        indices = slots[np.searchsorted(other_ids, deltas.cumsum())][indices]
        row = {
            "range": range_id,
            "piece": chunk_id,
            "last": not buffered,
            "ratings": ratings.tobytes(),
        }
        yield row | _serialize_arrays(keys=keys, counts=counts, places=indices)
    for block, (start, end) in enumerate(pairwise([0, *np.bincount(blocks).cumsum()])):
        if start < end:
            route = {
                "range": range_id,
                "block": block,
                "slot": start,
                "n_slots": len(other_ids),
            }
            yield route | _serialize_arrays(others=other_ids[block_order[start:end]])


class _CompressedArray(NamedTuple):
    """A losslessly compressed one-dimensional array."""

    data: bytes
    kind: np.dtype
    n_bytes: int

    @classmethod
    def of(cls, values: np.ndarray) -> _CompressedArray:
        return cls(
            pa.compress(values.tobytes(), "zstd", asbytes=True),
            values.dtype,
            values.nbytes,
        )

    def restored(self) -> np.ndarray:
        return np.frombuffer(pa.decompress(self.data, self.n_bytes, "zstd"), self.kind)


def _merge_ids(
    others: np.ndarray, blocks: np.ndarray, pending: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the ``pending`` ids and merge them into the sorted ids and their blocks."""
    new_ids, new_blocks = map(np.concatenate, zip(*pending))
    new_ids, first_idx = np.unique(new_ids, return_index=True)
    positions = np.searchsorted(others, new_ids)
    return np.insert(others, positions, new_ids), np.insert(
        blocks, positions, new_blocks[first_idx]
    )


def _downcast_ratings(ratings: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        candidates = (ratings.astype(dtype) for dtype in (np.float16, np.float32))
        return next(
            (values for values in candidates if (values == ratings).all()), ratings
        )


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, bytes]:
    return {
        name: values.astype(ARRAY_TYPES[name]).tobytes()
        for name, values in arrays.items()
    }
