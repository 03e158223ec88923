"""ALS fits reuse one ratings partitioning when the item factors are too large to broadcast."""

from dataclasses import replace

import numpy as np

from tastemill.operators import als, joins, routing
from tastemill.runtime import scratch_space
from tests import brute_force as brute
from tests.small_matrices import create_cells_df, make_sparse_ratings
from tests.support import collect_pandas, crash_after_calls


def test_fits_with_different_ranks_reuse_partitioned_ratings(spark, monkeypatch):
    ratings_df = create_cells_df(spark, make_sparse_ratings(60, 40))

    def fit_item_factors(rank, shared_routing=None):
        with scratch_space(spark):
            model = als.fit(
                ratings_df,
                replace(als.EXPLICIT_CONFIG, rank=rank, iterations=1),
                shared_routing,
            )
            return brute.vectors(collect_pandas(model.items), "item_id")

    expected_by_rank = {rank: fit_item_factors(rank) for rank in (2, 3)}
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    crash_after_calls(monkeypatch, routing.RoutedRatings, "__init__", 2)
    with als.AlsRouting(ratings_df) as shared_routing:
        for rank, expected in expected_by_rank.items():
            np.testing.assert_allclose(
                fit_item_factors(rank, shared_routing), expected, atol=1e-9
            )
            spark.catalog.clearCache()
