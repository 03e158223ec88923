"""Test helpers for generating random matrices and loading matrices and vectors as DataFrames."""

import numpy as np
import pyarrow as pa

from tastemill.functions.arrays import to_list_array


def make_sparse_ratings(n_users, n_items, density=0.2):
    """Build a sparse user-item rating matrix whose first row and first column are dense."""
    rng = np.random.default_rng(7)
    shape = (n_users, n_items)
    ratings = rng.integers(1, 6, shape) * (rng.random(shape) < density).astype(float)
    ratings[0], ratings[:, 0] = 2.5, 4.0
    return ratings


def create_cells_df(spark, ratings):
    user_ids, item_ids = ratings.nonzero()
    table = pa.table(
        {
            "user_id": user_ids,
            "item_id": item_ids,
            "rating": ratings[user_ids, item_ids],
        }
    )
    return spark.createDataFrame(table)


def create_vectors_df(spark, id_col, vectors):
    table = pa.table(
        {id_col: np.arange(len(vectors)), "features": to_list_array(vectors)}
    )
    return spark.createDataFrame(table)


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
