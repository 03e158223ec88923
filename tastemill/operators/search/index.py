"""Top-k vector search that broadcasts a small side, or otherwise partitions vectors by region."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tastemill.functions import arrays
from tastemill.functions.vectors import dot, get_vector_dim
from tastemill.operators.grouping import Batches, TileGrid
from tastemill.operators.joins import (
    max_broadcast_vectors,
    collect_if_small,
    join_dimension,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.search.block import SearchBlock
from tastemill.operators.search.regions import (
    ROUNDING_MARGIN,
    SAMPLES_PER_REGION,
    Regions,
    ShellRegions,
    RefinedVoronoiRegions,
)
from tastemill.runtime import materialize, repartition_for_compute

MAX_SCAN_QUERIES = 128
TILE_SIDE = 16_384
MAX_TILE_BYTES = 32_000_000
REGIONS_PER_CORE = 2
MAX_REGIONS = 4096
N_LONGEST = 32_768
TRIAL_QUERIES = 256

MATCHES = "query_id bigint, k int, rank int, match_id bigint, cost double"
MATCH_BYTES = 32


def hash_sample(df: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` of the ``total_rows`` rows in ``df``."""
    key_hash = xxhash64(lit("sample"), key)
    prefiltered = df.filter(pmod(key_hash, lit(max(total_rows // (2 * size), 1))) == 0)
    return prefiltered.orderBy(key_hash).limit(size)


class VectorIndex(ABC):
    """Base class for search indexes over ``(match_id, features)`` vectors."""

    def search(
        self, queries: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's ``k`` lowest-cost matches as ``query_id, k, rank, match_id, cost``.

        Ties go to the lower id. ``queries`` has the columns ``query_id, features, k``. Optional
        columns are ``excluded``, a short array of ids that must not match, and ``effort``: 1 is
        exact, while a lower value prunes regions that could hold only a marginally closer match.
        Pass larger exclusion sets as the DataFrame ``excluded(query_id, match_id)``.
        """
        return self._search(_with_query_defaults(queries), excluded)

    @abstractmethod
    def _search(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame: ...


class BroadcastIndex(VectorIndex):
    """Index for vectors whose row count is known to be small enough to broadcast."""

    def __init__(self, vectors: DataFrame, space: type[Regions]):
        self._shared = vectors.sparkSession.sparkContext.broadcast(vectors.toArrow())
        self._ids = vectors.select("match_id")
        self._space = space

    def _search(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
        broadcast_vectors = self._shared
        space = self._space

        def search_partition(batches: Batches) -> Batches:
            block = None
            for batch in batches:
                if broadcast_vectors.value.num_rows:
                    block = block or SearchBlock(broadcast_vectors.value, space)
                    yield from block.answer(batch)

        queries = repartition_for_compute(queries, "query_id")
        return _with_exclusions(queries, excluded, self._ids).mapInArrow(
            search_partition, MATCHES
        )


class PartitionedIndex(VectorIndex):
    """Index for any number of vectors, partitioned by region; only region summaries are collected.

    A query first searches the region with the lowest cost bound. The ``k``-th cost found there is
    an upper bound, and the query is then routed only to the other regions whose lower bound does
    not exceed it (Lu et al., 2012). A complete top-k from any single tile gives a valid upper
    bound, so an exact search merges results only at the end.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        space: type[Regions],
        n_nearest: int | None = None,
    ):
        self._side = (
            _choose_tile_size(vectors, n_vectors, n_nearest) if n_nearest else TILE_SIDE
        )
        self._tile_space = RefinedVoronoiRegions if self._side > TILE_SIDE else space
        n_regions = min(math.ceil(2 * n_vectors / self._side), MAX_REGIONS)
        sample = hash_sample(
            vectors, "match_id", n_regions * SAMPLES_PER_REGION, n_vectors
        ).toArrow()
        self._space = regions = space(arrays.to_matrix(sample["features"]), n_regions)

        @arrow_udf("region bigint, reach double")
        def assign_region(features: pa.Array) -> pa.Array:
            assignments = regions.locate(arrays.to_matrix(features))
            return pa.StructArray.from_arrays(assignments, ["region", "reach"])

        assigned = vectors.withColumn("located", assign_region("features"))
        self._vectors = materialize(
            assigned.select("match_id", "features", "located.*")
        )
        summary = (
            self._vectors.groupBy("region")
            .agg(F.max("reach"))
            .toArrow()
            .sort_by("region")
        )
        self._regions, self._reach = (column.to_numpy() for column in summary.columns)

    def _search(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
        queries = self._route(queries, first=True)
        max_k, min_effort = queries.selectExpr(
            "ifnull(max(k), 1)", "ifnull(min(effort), 1)"
        ).first()
        first_pass = self._visit(queries, excluded)
        # In approximate search the cost limit affects results, so derive it from the whole region.
        first_pass = materialize(
            _merge(first_pass, max_k) if min_effort < 1 else first_pass
        )
        limits = (
            first_pass.filter("rank = k")
            .groupBy("query_id")
            .agg(F.min("cost").alias("limit"))
        )
        queries = repartition_for_compute(queries.drop("region", "limit"), "query_id")
        bounded_queries = queries.join(limits, "query_id", "left").fillna(
            math.inf, "limit"
        )
        second_pass = self._visit(self._route(bounded_queries, first=False), excluded)
        return _merge(first_pass.union(second_pass), max_k)

    def _route(self, queries: DataFrame, first: bool) -> DataFrame:
        """Route each query to its best region if ``first``, else to all others within its limit."""
        space = self._space
        region_ids = self._regions
        radii = self._reach

        def route_partition(batches: Batches) -> Batches:
            for batch in batches:
                vectors = arrays.to_matrix(batch["features"])
                effort = batch["effort"].to_numpy()
                limits = space.rough_cost(batch["limit"].to_numpy())
                for rows in arrays.iter_row_blocks(len(vectors), len(region_ids)):
                    bounds = space.bounds(
                        vectors[rows], effort[rows], region_ids, radii
                    )
                    is_best = np.arange(len(region_ids)) == bounds.argmin(
                        axis=1, keepdims=True
                    )
                    route_mask = (
                        is_best if first else ~is_best & (bounds <= limits[rows, None])
                    )
                    query_idx, region_idx = np.nonzero(route_mask)
                    yield batch[rows].take(query_idx).append_column(
                        "region", region_ids[region_idx]
                    )

        schema = StructType(list(queries.schema)).add("region", "long")
        return materialize(queries.mapInArrow(route_partition, schema))

    def _visit(self, routed: DataFrame, excluded: DataFrame | None) -> DataFrame:
        space = self._tile_space

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            batch = pa.concat_batches(queries.to_batches())
            return pa.Table.from_batches(SearchBlock(vectors, space).answer(batch))

        grid = TileGrid(routed, self._vectors, "region", self._side)
        vectors = grid.place_right(self._vectors, "match_id")
        vector_locations = vectors.filter("_row = 0").select(
            "match_id", "region", "_column"
        )
        queries = _with_exclusions(
            grid.place_left(routed, "query_id"), excluded, vector_locations
        )
        has_large_tiles = self._side > TILE_SIDE
        n_tasks = (
            len(self._regions) + routed.count() // self._side
            if has_large_tiles
            else None
        )
        return grid.map_tiles(queries, vectors, search_tile, MATCHES, n_tasks)


class NormPrunedIndex(VectorIndex):
    """Dot-product index that first searches a broadcast of the vectors with the largest norms.

    ``q . x`` is at most ``|q| |x|``, so a top-k result is final if its last score exceeds the upper
    bound for any vector with a smaller norm. This often resolves a query; the full index is built
    and searched only for the remaining ones.
    """

    def __init__(self, vectors: DataFrame, key: str, useful_copies: int | None = None):
        self._vectors = _to_index_schema(vectors, key)
        self._useful_copies = useful_copies

    def _search(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
        if (resolved := self._among_longest(queries, excluded)) is None:
            return self._among_all(queries, excluded)
        resolved_ids = resolved.filter("rank = 1").selectExpr("query_id AS settled")
        remaining = materialize(
            queries.join(resolved_ids, expr("query_id <=> settled"), "left_anti")
        )
        if remaining.isEmpty():
            return resolved
        if excluded is not None:
            excluded = join_dimension(
                excluded, remaining.select("query_id"), "query_id", "left_semi"
            )
            excluded = materialize(excluded)
        elif (
            matches := try_brute_force_search(
                remaining, self._vectors, "match_id", ShellRegions
            )
        ) is not None:
            return resolved.union(matches)
        return resolved.union(self._among_all(remaining, excluded))

    def _among_all(self, queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
        full_index = build_index(
            self._vectors, "match_id", ShellRegions, self._useful_copies
        )
        return full_index.search(queries, excluded)

    def _among_longest(
        self, queries: DataFrame, excluded: DataFrame | None
    ) -> DataFrame | None:
        """Return the matches of the queries that the largest-norm vectors alone can resolve.

        Returns None if there are too few vectors to prune, or a trial resolves too few queries.
        """
        spark = queries.sparkSession
        dim = get_vector_dim(self._vectors)
        n_broadcast = min(N_LONGEST, max_broadcast_vectors(dim))
        if not 0 < n_broadcast < self._vectors.count():
            return None
        by_norm = self._vectors.orderBy(
            dot("features", "features", dim).desc(), "match_id"
        )
        top_vectors = by_norm.limit(n_broadcast).toArrow()
        trial = queries.limit(TRIAL_QUERIES).toArrow()
        trial_results = _filter_final_results(top_vectors, iter(trial.to_batches()))
        if 2 * sum(
            len(pc.unique(matches["query_id"])) for matches in trial_results
        ) <= len(trial):
            return None

        broadcast_vectors = spark.sparkContext.broadcast(top_vectors)
        ids = broadcast(spark.createDataFrame(top_vectors.select(["match_id"])))
        queries = _with_exclusions(
            repartition_for_compute(queries, "query_id"), excluded, ids
        )
        resolved = queries.mapInArrow(
            lambda batches: _filter_final_results(broadcast_vectors.value, batches),
            MATCHES,
        )
        return materialize(resolved)


def build_index(
    vectors: DataFrame,
    key: str,
    space: type[Regions],
    useful_copies: int | None = None,
    n_nearest: int | None = None,
) -> VectorIndex:
    """Build a broadcast or partitioned index over ``(key, features)``, depending on the row count.

    Duplicate vectors tie and lower ids win, so a search for ``k`` matches that excludes ``e`` ids
    never returns more than the first ``k + e`` duplicates. Passing that number as ``useful_copies``
    avoids quadratic work on a very large group of duplicates without changing the results.

    Pass ``n_nearest`` if every vector will query exactly that many nearest neighbors by distance,
    so that a large index can size its tiles accordingly. This does not change the results either.
    """
    vectors = _to_index_schema(vectors, key)
    n_vectors = vectors.count()
    if n_vectors <= max_broadcast_vectors(get_vector_dim(vectors)):
        return BroadcastIndex(vectors, space)
    duplicate_counts = vectors.groupBy(xxhash64("features")).count()
    if (
        useful_copies
        and not duplicate_counts.filter(col("count") > TILE_SIDE).isEmpty()
    ):
        # Spark sorts a vector's exact string form several times faster than the array itself.
        stringified = vectors.withColumn("text", col("features").cast("string"))
        capped = top_k(stringified, "text", ["match_id"], useful_copies)
        capped = materialize(capped.select(*vectors.columns))
        return build_index(capped, "match_id", space, n_nearest=n_nearest)
    return PartitionedIndex(vectors, n_vectors, space, n_nearest)


def try_brute_force_search(
    queries: DataFrame, vectors: DataFrame, key: str, space: type[Regions]
) -> DataFrame | None:
    """Answer a small query set in one full scan, or return None if an index would be cheaper."""
    collected_queries = collect_if_small(
        _with_query_defaults(queries), MAX_SCAN_QUERIES
    )
    if not collected_queries:
        return None
    query_batch = pa.concat_batches(collected_queries.to_batches())

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from SearchBlock(pa.table(batch), space).answer(query_batch)

    matches = _to_index_schema(vectors, key).mapInArrow(scan_partition, MATCHES)
    return _merge(matches, max(query_batch["k"].to_pylist()))


def _choose_tile_size(vectors: DataFrame, n_vectors: int, k: int) -> int:
    """Return the tile side length for finding the ``k`` nearest neighbors of every vector.

    A query is routed to nearly every region of its cluster, so with a fixed region size, query
    replication grows with the table. Once there are enough regions for every core, the region size
    grows instead, until a tile's vectors, queries and matches reach ``MAX_TILE_BYTES``.
    """
    n_regions = REGIONS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    vector_bytes = 8 * (get_vector_dim(vectors) + 1)
    result_bytes = MATCH_BYTES * max(k, 0)
    max_tile_size = MAX_TILE_BYTES // (2 * vector_bytes + result_bytes)
    return max(min(math.ceil(2 * n_vectors / n_regions), max_tile_size), TILE_SIDE)


def _filter_final_results(top_vectors: pa.Table, batches: Batches) -> Batches:
    """Search ``top_vectors`` and yield only the complete top-k results that are provably final.

    A result is final if no vector with at most the minimum norm in ``top_vectors`` can tie or beat
    its last match.
    """

    def padded_norms(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        squared_norms = arrays.squared_norms(arrays.to_matrix(rows["features"]))
        return np.sqrt(squared_norms + np.finfo(float).tiny) * (1 + ROUNDING_MARGIN)

    block = None
    min_norm = padded_norms(top_vectors).min()
    for batch in batches:
        block = block or SearchBlock(top_vectors, ShellRegions)
        score_bounds = padded_norms(batch) * min_norm
        for matches in block.answer(batch):
            kth_matches = matches.filter(pc.equal(matches["rank"], matches["k"]))
            rows = pc.index_in(kth_matches["query_id"], batch["query_id"]).to_numpy()
            resolved_ids = kth_matches["query_id"].filter(
                -kth_matches["cost"].to_numpy() > score_bounds[rows]
            )
            yield matches.filter(pc.is_in(matches["query_id"], resolved_ids))


def _to_index_schema(vectors: DataFrame, key: str) -> DataFrame:
    return vectors.selectExpr(f"bigint({key}) AS match_id", "features")


def _with_query_defaults(queries: DataFrame) -> DataFrame:
    defaults = {"effort": lit(1.0), "excluded": array()}
    missing = {
        name: value for name, value in defaults.items() if name not in queries.columns
    }
    queries = queries.withColumns(missing).filter("k > 0")
    return queries.selectExpr(
        "bigint(query_id) AS query_id",
        "features",
        "int(k) AS k",
        "double(effort) AS effort",
        "CAST(excluded AS array<bigint>) AS excluded",
        "double('inf') AS `limit`",
    )


def _merge(matches: DataFrame, max_k: int) -> DataFrame:
    """Merge per-block matches into each query's top ``k``; no ``k`` may exceed ``max_k``."""
    top_matches = top_k(matches, "query_id", ["cost", "match_id"], max_k).filter(
        "rank <= k"
    )
    return top_matches.select(*matches.columns)


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame | None, places: DataFrame
) -> DataFrame:
    """Add each query's excluded ids, limited to its target block to bound the array size."""
    if excluded is None:
        return queries
    join_keys = ["query_id", *(name for name in places.columns if name != "match_id")]
    exclusions = join_dimension(excluded, places, "match_id").groupBy(*join_keys)
    exclusions = exclusions.agg(collect_set("match_id").alias("_more"))
    merged = concat("excluded", coalesce("_more", array()))
    return (
        queries.join(exclusions, join_keys, "left")
        .withColumn("excluded", merged)
        .drop("_more")
    )
