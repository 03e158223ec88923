"""Data skew tests: one hot key has a third of the rows, and no task may receive all of them."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, input_file_name

from tastemill.operators import (
    grouping,
    indexing,
    joins,
    leaders,
    matrix,
    ranking,
    routing,
)
from tests.support import settings, collect_sorted_tuples

N_ROWS = 30_000
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def log(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield spark.range(N_ROWS, numPartitions=8).selectExpr(
            "id AS seq",
            "if(id % 3 = 0, 0, id % 997) AS user_id",
            "xxhash64(id) AS item_id",
            "double(xxhash64(id, 1)) AS rating",
        )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_dimension_join_splits_skewed_partitions_unlike_plain_join(log):
    first_seq_df = log.groupBy("user_id").agg(F.min("seq").alias("first"))

    def aggregate_by_user(joined_df):
        return joined_df.groupBy("user_id").agg(
            F.max("first"), F.max("item_id"), F.sum("rating")
        )

    assert "skew=true" not in get_executed_plan(
        aggregate_by_user(log.join(first_seq_df, "user_id"))
    )
    assert "skew=true" in get_executed_plan(
        aggregate_by_user(joins.join_dimension(log, first_seq_df, "user_id"))
    )


def test_top_k_applies_partial_limit_before_shuffle(log):
    plan = get_executed_plan(ranking.top_n_items(log, by="rating"))
    assert "row_number(), 5, Partial" in plan


def test_top_k_avoids_window_for_large_k(log):
    top_k_df = ranking.top_k(log, "user_id", [desc("seq")], 5000).filter("user_id = 0")
    expected = sorted(
        (seq for seq in range(N_ROWS) if seq % 3 == 0 or seq % 997 == 0), reverse=True
    )
    assert collect_sorted_tuples(top_k_df.select("rank", "seq")) == list(
        enumerate(expected[:5000], 1)
    )
    assert "Window" not in get_executed_plan(top_k_df)


def test_rows_are_numbered_across_partitions(log):
    numbered_df, row_count = indexing.assign_row_numbers(
        log, [desc("seq")], "number", start=2**40
    )
    assert row_count == N_ROWS
    assert collect_sorted_tuples(
        numbered_df.select(col("number") + col("seq")).distinct()
    ) == [(2**40 + N_ROWS - 1,)]
    assert (
        get_max_group_size(numbered_df.withColumn("file", input_file_name()), "file")
        < N_ROWS / 10
    )


def test_collect_rated_items_supports_pagination(log):
    all_item_ids = (
        matrix.collect_rated_items(log).filter("user_id = 0").first().item_ids
    )
    pages = (
        matrix.collect_rated_items(log, page_size=1000)
        .filter("user_id = 0")
        .orderBy("page")
        .collect()
    )
    expected = [
        all_item_ids[start : start + 1000]
        for start in range(0, len(all_item_ids), 1000)
    ]
    assert [page.item_ids for page in pages] == expected


def test_routed_ratings_split_hot_key_across_ranges(log, monkeypatch):
    monkeypatch.setattr(routing, "CELLS_PER_RANGE", 1000)
    ranges_df = routing.RoutedRatings(log, "user_id").ranges
    assert ranges_df.count() == N_ROWS
    assert get_max_group_size(ranges_df, "range") < N_ROWS / 10


def test_hot_item_is_split_into_bounded_slices(log):
    ratings_df = log.selectExpr("seq AS user_id", "user_id AS item_id", "rating")
    users_df = ratings_df.selectExpr("user_id", "array(1D) AS features")
    sliced_df = leaders.RatingSlices.of(
        ratings_df, users_df, ratings_df.select("item_id").distinct()
    ).rows
    assert sliced_df.filter("rating != 0").count() == N_ROWS
    assert (
        sliced_df.filter("rating = 0").count()
        == sliced_df.select(*leaders.SLICE).distinct().count()
    )
    assert get_max_group_size(sliced_df, *leaders.SLICE) <= leaders.RATERS_PER_SLICE


def test_offsets_are_prefix_sums_across_partitions(log):
    result_df = indexing.with_offsets(log.select("seq"), ["seq"], "seq", "before")
    assert collect_sorted_tuples(result_df) == [
        (seq, seq * (seq - 1) // 2) for seq in range(N_ROWS)
    ]


def test_tile_grid_bounds_tile_size_and_covers_each_pair_once(log):
    grid = grouping.TileGrid(log, log, "user_id", 2000)
    left_df = grid.place_left(log, "seq")
    right_df = grid.place_right(log, "item_id")
    assert max(get_max_group_size(df, *grid.tile) for df in (left_df, right_df)) < 2200
    tile_size_dfs = [df.groupBy(*grid.tile).count() for df in (left_df, right_df)]
    tiles_df = (
        tile_size_dfs[0]
        .withColumnRenamed("count", "other")
        .join(tile_size_dfs[1], grid.tile)
    )
    expected_pair_count = (
        log.groupBy("user_id").count().selectExpr("sum(count * count)").first()[0]
    )
    assert tiles_df.selectExpr("sum(count * other)").first()[0] == expected_pair_count
