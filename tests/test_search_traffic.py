"""Search over vectors too large to broadcast stays exact while keeping shuffle volume low."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tastemill.operators import grouping, joins
from tastemill.operators.search import block, exact, index
from tastemill.operators.search.regions import RefinedVoronoiRegions, VoronoiRegions
from tests import brute_force as brute
from tests.small_matrices import create_vectors_df
from tests.support import crash_after_calls, collect_sorted_tuples
from tests.test_search import make_edge_case_points, brute_force_top_k


@pytest.fixture(autouse=True)
def partitioned(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(index, "TILE_SIDE", 16)


def brute_force_neighbors(points, k):
    costs = brute.distances(points, points) + np.diag(np.full(len(points), np.inf))
    return brute_force_top_k(costs, np.arange(len(points)), k)


def test_results_are_merged_once_when_region_spans_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(index, "MAX_REGIONS", 3)
    crash_after_calls(monkeypatch, index, "_merge", 1)
    points = np.random.default_rng(0).normal(size=(150, 3))
    result_df = exact.nearest_neighbors(
        create_vectors_df(spark, "user_id", points), "user_id", 12
    )
    assert collect_sorted_tuples(result_df.drop("distance")) == brute_force_neighbors(
        points, 12
    )


def test_queries_with_duplicate_or_null_id_share_one_top_k(spark):
    points = make_edge_case_points(np.random.default_rng(1), 200)
    search_index = index.build_index(
        create_vectors_df(spark, "id", points), "id", VoronoiRegions
    )
    query_vectors_df = create_vectors_df(spark, "id", points[:60])
    queries_df = query_vectors_df.selectExpr(
        "nullif(id % 20, 0) AS query_id", "features", "5 AS k"
    )
    costs = np.hstack(np.split(brute.distances(points[:60], points), 3))
    expected = brute_force_top_k(costs, np.tile(np.arange(200), 3), 5)
    result_df = search_index.search(queries_df).select("query_id", "rank", "match_id")
    assert collect_sorted_tuples(result_df) == [
        (query_id or None, *match) for query_id, *match in expected
    ]
    assert search_index.search(queries_df.limit(0)).isEmpty()


def test_query_replication_grows_at_most_linearly(spark, monkeypatch):
    routed_counts = []
    original_visit = index.PartitionedIndex._visit

    def spy_visit(search_index, routed, excluded):
        routed_counts.append(routed.count())
        return original_visit(search_index, routed, excluded)

    def count_routed_queries(rows_per_core):
        shape = (rows_per_core * spark.sparkContext.defaultParallelism, 10)
        users_df = create_vectors_df(
            spark, "user_id", np.random.default_rng(2).normal(size=shape)
        )
        exact.nearest_neighbors(users_df, "user_id")
        return routed_counts.pop()

    monkeypatch.setattr(index.PartitionedIndex, "_visit", spy_visit)
    assert count_routed_queries(160) <= 4 * count_routed_queries(40)


@pytest.mark.parametrize("width, k", [(10, 10), (300, 10), (10, 500)])
def test_tile_size_respects_byte_limit(spark, width, k):
    tile_size = index._choose_tile_size(
        create_vectors_df(spark, "id", np.ones((1, width))), 10**9, k
    )
    assert tile_size * (2 * 8 * width + index.MATCH_BYTES * k) <= index.MAX_TILE_BYTES


def test_each_numbered_tile_gets_its_own_partition(spark):
    left_df, right_df = (
        spark.range(120).selectExpr("id % 12 AS region", "id") for _ in range(2)
    )
    grid = grouping.TileGrid(left_df, right_df, "region", 10)
    tiled_dfs = grid.place_left(left_df, "id"), grid.place_right(right_df, "id")
    tiles_df = grid.map_tiles(
        *tiled_dfs, lambda table, _: table.select(["id"])[:1], "id bigint", 12
    )
    assert collect_sorted_tuples(tiles_df.select(spark_partition_id())) == [
        (partition_id,) for partition_id in range(12)
    ]


def test_ties_across_regions_are_broken_by_lower_id(spark):
    points = np.random.default_rng(3).integers(40, size=(3000, 2)) / 8
    result_df = exact.nearest_neighbors(
        create_vectors_df(spark, "user_id", points), "user_id", 6
    )
    assert collect_sorted_tuples(result_df.drop("distance")) == brute_force_neighbors(
        points, 6
    )


def get_region_bounds_by_point(space, points, queries):
    """Return the lower bound of the point's region for each (query, point) pair."""
    region_ids, radii = space.locate(points)
    max_radii = np.zeros(len(space.centers))
    np.maximum.at(max_radii, region_ids, radii)
    return space.bounds(
        queries, np.ones(len(queries)), np.arange(len(max_radii)), max_radii
    )[:, region_ids]


@pytest.mark.parametrize("width", [1, 2, 10])
@pytest.mark.parametrize("offset", [0, 300, 1e5])
def test_refined_lower_bound_never_exceeds_squared_distance(width, offset):
    rng = np.random.default_rng(4)
    points = make_edge_case_points(rng, 2000, width) + offset
    queries = np.vstack([points[-200:], 50 * rng.normal(size=(100, width))])
    bounds = get_region_bounds_by_point(
        RefinedVoronoiRegions(points, 40), points, queries
    )
    assert (bounds <= brute.distances(queries, points) ** 2).all()


def test_refined_regions_prune_more_of_a_dense_cluster():
    points = np.random.default_rng(5).normal(size=(20_000, 10))
    thresholds = np.sort(brute.distances(points[:100], points))[:, 10:11] ** 2
    baseline_scan_ratio, refined_scan_ratio = (
        (
            get_region_bounds_by_point(space_cls(points, 50), points, points[:100])
            <= thresholds
        ).mean()
        for space_cls in (VoronoiRegions, RefinedVoronoiRegions)
    )
    assert refined_scan_ratio < 0.7 * baseline_scan_ratio


def test_only_queries_with_candidates_are_scanned_elementwise(monkeypatch):
    mask_sizes = []
    original_flatnonzero = np.flatnonzero

    def spy_flatnonzero(mask):
        mask_sizes.append(mask.size)
        return original_flatnonzero(mask)

    queries = np.arange(500.0)[:, None]
    points = np.arange(-99.0, 1)[:, None]
    candidate_filter = block._CandidateFilter(
        VoronoiRegions.lift_queries(queries), np.ones(500), k=2
    )
    lifted_points = VoronoiRegions.lift_points(points)
    excluded_pairs = np.empty((2, 0), int)
    monkeypatch.setattr(np, "flatnonzero", spy_flatnonzero)
    candidate_filter.scan(np.arange(500), np.arange(100), lifted_points, excluded_pairs)
    assert candidate_filter.tighten().T.tolist() == [[0, 98], [0, 99], [1, 99]]
    assert max(mask_sizes) <= len(queries)
