"""Tests that exact neighbor scoring keeps shuffle volume low."""

import numpy as np

from tastemill.operators import grouping


def test_hot_key_replication_grows_at_most_linearly(spark):
    def count_replicated_rows(n_rows):
        df = spark.range(n_rows).selectExpr("0 AS item_id", "id AS user_id")
        grid = grouping.TileGrid(df, df, "item_id", 20, stretch=1000)
        return grid.place_left(df, "user_id").count()

    assert count_replicated_rows(40_000) <= 10 * count_replicated_rows(4000)
