"""Two strategies for joining vectors to matrix cells on each iteration without reshuffling cells."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.arrays import (
    iter_binary_buffers,
    lookup_sorted_ids,
    to_matrix,
    to_list_array,
)
from tastemill.functions.buckets import hash_bucket
from tastemill.operators.grouping import map_groups
from tastemill.operators.matrix import CELL_COLUMNS, OPPOSITE_KEY
from tastemill.operators.ranges import (
    RangeLayout,
    RangeChunk,
    unpack_arrays,
    with_block_id,
)
from tastemill.runtime import materialize

CELLS_PER_RANGE = 20_000_000
VECTORS_PER_BLOCK = 16_384
KEYS_AT_ONCE = 1024
MAX_CELLS_PER_SHARD = 2_000_000
MIN_CELLS_PER_ITEM = 7

PARTS = "key bigint, n_cells bigint, finished boolean, features array<double>"
SENT = "range int, piece int, slot int, n_slots int, found binary, features binary"

# Arguments: each cell's zero-based key index, the key count, the ratings, the opposite-side vectors.
AggregateFn = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]
FinalizeFn = Callable[[np.ndarray], np.ndarray]
PartialSums = list[np.ndarray]


class RoutedRatings:
    """Materialized cells, range-partitioned by ``key``, for a matrix of any size.

    Ranges are about equal in size, so a very active user or popular item spans several. A routing
    table lists the vectors each range needs, which are sent to it once, packed by block. Inside a
    ``with`` block, ranges and routes are cached so that iterations shuffle neither; lost cache
    partitions are reloaded.
    """

    def __init__(self, cells: DataFrame, key: str):
        self._key, self._other = key, OPPOSITE_KEY[key]
        layout = RangeLayout.of(cells, key, CELLS_PER_RANGE)
        self.ranges, self._n_ranges, self._split = layout
        n_vectors = cells.agg(approx_count_distinct(self._other)).first()[0]
        cores = cells.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(math.ceil(n_vectors / VECTORS_PER_BLOCK), self._n_ranges)
        self._n_senders = min(self._n_blocks, max(cores, self._n_ranges))
        packed, routes = layout.pack(self._n_blocks)
        packed = packed.repartitionById(self._n_ranges, "range")
        self._packed = packed.sortWithinPartitions("range", "piece")
        routes = routes.withColumnRenamed("range", "target")
        routes = routes.repartitionById(self._n_senders, "block")
        self._routes = routes.sortWithinPartitions("block")

    def __enter__(self) -> Self:
        self._packed.persist().count()
        self._routes.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()
        self._routes.unpersist()

    def reduce(
        self,
        vectors: DataFrame,
        aggregate_fn: AggregateFn,
        finalize_fn: FinalizeFn = np.asarray,
    ) -> DataFrame:
        """Aggregate each key's cells that have a vector into ``key, n_cells, features``.

        A task holds only its range's vectors in memory and streams cells and results in chunks.
        Only a range's first and last keys can span ranges, so only their sums need to be merged
        across partitions before they are finalized.
        """
        schema = to_arrow_schema(StructType.fromDDL(PARTS))
        split = self._split
        range_states = {}

        def aggregate_chunk(packed: pa.Table, messages: pa.Table) -> pa.Table:
            range_id = (messages or packed)["range"][0].as_py()
            batches = []
            state = range_states.setdefault(range_id, _RangeState())
            if messages:
                state.receive(messages)
            for row in packed.to_pylist():
                for keys, counts, sums in state.advance(row, aggregate_fn):
                    is_complete = ~np.isin(keys, state.outer_keys if split else [])
                    for mask, values in (
                        (is_complete, finalize_fn(sums[is_complete])),
                        (~is_complete, sums[~is_complete]),
                    ):
                        if mask.any():
                            columns = [
                                keys[mask],
                                counts[mask],
                                is_complete[mask],
                                to_list_array(values),
                            ]
                            batches.append(pa.record_batch(columns, schema=schema))
                if row["last"]:
                    del range_states[range_id]
            return pa.Table.from_batches(batches, schema)

        def merge_partial_sums(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> pa.RecordBatch:
            is_finalized = batch["finished"].to_numpy(zero_copy_only=False)
            if is_finalized.all():
                return batch
            partials = batch.filter(~is_finalized)
            keys, starts = np.unique(partials["key"], return_index=True)
            counts = np.add.reduceat(partials["n_cells"].to_numpy(), starts)
            values = to_list_array(
                finalize_fn(np.add.reduceat(to_matrix(partials["features"]), starts))
            )
            merged = pa.record_batch(
                [keys, counts, counts > 0, values], schema=batch.schema
            )
            return pa.concat_batches([batch.filter(is_finalized), merged])

        other_vectors = vectors.selectExpr(
            f"bigint({self._other}) AS other", "features"
        )
        other_vectors = with_block_id(
            other_vectors, "other", self._n_blocks
        ).repartitionById(self._n_senders, "block")
        messages = (
            self._routes.groupBy("block")
            .cogroup(other_vectors.groupBy("block"))
            .applyInArrow(_build_vector_messages, SENT)
        )
        messages = messages.repartitionById(self._n_ranges, "range").groupBy(
            "range", "piece"
        )
        aggregates = (
            self._packed.groupBy("range", "piece")
            .cogroup(messages)
            .applyInArrow(aggregate_chunk, PARTS)
        )
        results = (
            map_groups(aggregates, ["key"], merge_partial_sums, PARTS)
            if split
            else aggregates
        )
        return results.select(col("key").alias(self._key), "n_cells", "features")


def _build_vector_messages(routes: pa.Table, vectors: pa.Table) -> pa.Table:
    """Build one ``SENT`` row per route of a block: a mask of ids with a vector, and those vectors.

    Each row gets a distinct negative ``piece``, so it arrives in its own group before any cells.
    """
    int_fields = dict.fromkeys(["range", "piece", "slot", "n_slots"], pa.int32())
    schema = pa.schema(int_fields | dict.fromkeys(["found", "features"], pa.binary()))
    vectors = vectors.drop_null().sort_by("other")
    batches = []
    ids = vectors["other"].to_numpy()
    points = to_matrix(vectors["features"])
    for route in routes.to_pylist():
        found, indices = lookup_sorted_ids(ids, *unpack_arrays(route, "others"))
        header = route["target"], -1 - route["slot"], route["slot"], route["n_slots"]
        row = *header, found.tobytes(), points[indices].tobytes()
        batches.append(pa.record_batch([[value] for value in row], schema=schema))
    return pa.Table.from_batches(batches, schema)


class _RangeState:
    """Task state carried between the chunks of a range: vectors by slot and pending partial sums."""

    def __init__(self):
        self.outer_keys = []
        self._found = self._points = self._held = None
        self._n_received = self._n_pieces = 0

    def receive(self, messages: pa.Table) -> None:
        """Store the vectors from ``SENT`` messages in their slots."""
        rows = messages.drop_columns("features").to_pylist()
        for row, features in zip(rows, iter_binary_buffers(messages["features"])):
            if self._found is None:
                self._found = np.zeros(row["n_slots"], bool)
            slots = row["slot"] + np.flatnonzero(np.frombuffer(row["found"], bool))
            self._n_received += len(row["found"])
            if len(slots):
                points = np.frombuffer(features).reshape(len(slots), -1)
                if self._points is None:
                    self._points = np.empty((row["n_slots"], points.shape[1]))
                self._found[slots], self._points[slots] = True, points

    def advance(self, row: dict, aggregate_fn: AggregateFn) -> Iterator[PartialSums]:
        """Aggregate the next packed chunk, yielding keys once no later chunk can add to them."""
        ready = self._found is not None and self._n_received == len(self._found)
        if not ready or row["piece"] != self._n_pieces:
            raise RuntimeError(
                "a range's vectors and pieces must reach one task, in that order"
            )
        self._n_pieces += 1
        chunk = RangeChunk.of(row).widened()
        if row["piece"] == 0:
            self.outer_keys.append(chunk.keys[0])
        if row["last"]:
            self.outer_keys.append(chunk.keys[-1])
        if not (has_vector := self._found[chunk.places]).all():
            keys, counts = np.unique(
                chunk.keys.repeat(chunk.counts)[has_vector], return_counts=True
            )
            chunk = RangeChunk(
                keys, counts, chunk.places[has_vector], chunk.ratings[has_vector]
            )

        for keys, counts, sums in _iter_partial_sums(chunk, self._points, aggregate_fn):
            previous, self._held = self._held, [keys, counts, sums]
            if previous and previous[0][-1] == keys[0]:
                counts[0] += previous[1][-1]
                sums[0] += previous[2][-1]
                previous = [values[:-1] for values in previous]
            if previous:
                yield previous
        if row["last"] and self._held:
            yield self._held


def _iter_partial_sums(
    chunk: RangeChunk, points: np.ndarray, aggregate_fn: AggregateFn
) -> Iterator[PartialSums]:
    """Yield keys, cell counts and sums in small batches, since the sums can be very wide."""
    offsets = np.append(0, chunk.counts.cumsum())
    for start in range(0, len(chunk.keys), KEYS_AT_ONCE):
        keys, counts = (values[start : start + KEYS_AT_ONCE] for values in chunk[:2])
        cell_slice = slice(offsets[start], offsets[start + len(keys)])
        key_indices = np.arange(len(keys)).repeat(counts)
        sums = aggregate_fn(
            key_indices,
            len(keys),
            chunk.ratings[cell_slice],
            points.take(chunk.places[cell_slice], axis=0),
        )
        yield [keys, counts.astype(np.int64), sums]


def pack_by_user(cells: DataFrame, items: pa.Table) -> DataFrame:
    """Shard cells by user, one row per shard, when ``items(item_id, n_cells)`` can be broadcast.

    Skew is bounded because no user has more cells than there are items. Each shard's task receives
    and returns values for all items, so shards are kept large relative to the item count.
    """
    item_ids = items["item_id"].to_numpy()
    n_cells = items["n_cells"].to_numpy().sum()
    cores = cells.sparkSession.sparkContext.defaultParallelism
    max_useful_shards = n_cells / (MIN_CELLS_PER_ITEM * len(item_ids))
    n_shards = math.ceil(
        max(n_cells / MAX_CELLS_PER_SHARD, min(max_useful_shards, cores), 2)
    )
    columns = ["user_ids", "users", "items", "ratings"]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("user_id", "ascending"), ("item_id", "ascending")])
        user_ids, user_indices = np.unique(
            shard["user_id"].cast(pa.int64()), return_inverse=True
        )
        item_indices = np.searchsorted(item_ids, shard["item_id"].to_numpy())
        ratings = shard["rating"].to_numpy().astype(np.float64)
        return pa.table(
            [
                [arr.tobytes()]
                for arr in (user_ids, user_indices, item_indices, ratings)
            ],
            columns,
        )

    sharded = cells.select(
        *CELL_COLUMNS, hash_bucket(n_shards, "user_id").cast("int").alias("shard")
    )
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    return materialize(
        shards.applyInArrow(pack_shard, ", ".join(f"{name} binary" for name in columns))
    )


def unpack_shards(shards: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield each shard's user ids and its per-cell user indices, item indices and ratings."""
    for shard in zip(*shards.columns):
        dtypes = (np.int64, np.int64, np.int64, np.float64)
        yield [
            np.frombuffer(value.as_buffer(), dtype)
            for value, dtype in zip(shard, dtypes)
        ]
