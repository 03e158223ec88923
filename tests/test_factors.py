import numpy as np

from tastemill.operators import joins
from tastemill.operators.factors import FactorModel
from tests.small_matrices import (
    create_cells_df,
    get_optimized_plan,
    make_sparse_ratings,
    create_vectors_df,
)
from tests.support import assert_same_rows, collect_rows


def test_scoring_avoids_join_when_factors_exceed_broadcast_limit(spark, monkeypatch):
    rng = np.random.default_rng(0)
    users_df = create_vectors_df(spark, "user_id", rng.normal(size=(90, 4)))
    items_df = create_vectors_df(spark, "item_id", rng.normal(size=(2, 4)))
    model = FactorModel.of(
        users_df.selectExpr("int(user_id) AS user_id", "features"), items_df
    )
    pairs_df = create_cells_df(spark, make_sparse_ratings(100, 60, 0.8))
    pairs_df = pairs_df.union(
        spark.sql("VALUES (NULL, 0, 1D), (0, NULL, 1D), (0, 0, NULL)")
    )
    expected = collect_rows(model.score(pairs_df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    scored_df = model.score(pairs_df)
    assert "Join" not in get_optimized_plan(scored_df)
    assert_same_rows(collect_rows(scored_df), expected)
