"""Warm-start a stored explicit-feedback model on current ratings instead of fitting from scratch."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, when

from tastemill.functions.vectors import dot, get_vector_dim
from tastemill.operators import als, matrix
from tastemill.operators.joins import join_dimension
from tastemill.operators.least_squares import Loss, solve_side
from tastemill.operators.routing import RoutedRatings
from tastemill.runtime import materialize
from tastemill.sources.inputs import ITEM_VECTORS, RATINGS, InputSource
from tastemill.sources.outputs import ResumableOutput


def refresh_model(
    output: ResumableOutput,
    ratings: InputSource,
    item_vectors: InputSource,
    iterations: int = als.EXPLICIT_CONFIG.iterations,
    regularization: float = als.EXPLICIT_CONFIG.regularization,
) -> DataFrame:
    """Run ALS starting from the stored item vectors and return the loss after each iteration.

    Each half-step is checkpointed before the next starts, so a restarted job resumes where it
    stopped. The final iteration writes ``user_vectors`` and ``item_vectors``; earlier iterations
    are stored under ``steps``.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    items = ITEM_VECTORS.read(output.spark, item_vectors)
    cells = matrix.build_latest_rating_matrix(
        RATINGS.read(output.spark, ratings, output.attempt())
    ).drop("seq")
    cells = materialize(join_dimension(cells, items, "item_id", "left_semi"))
    output.claim(
        join_dimension(cells, items, "item_id"), settings=(iterations, regularization)
    )

    rank = get_vector_dim(items)
    loss = Loss(regularization)
    losses = []
    with RoutedRatings(cells, "user_id") as by_user, RoutedRatings(
        cells, "item_id"
    ) as by_item:
        for iteration in range(1, iterations + 1):
            prefix = "" if iteration == iterations else f"steps/{iteration}/"
            users = output.table(
                f"{prefix}user_vectors", partial(solve_side, by_user, items, loss)
            )
            items = output.table(
                f"{prefix}item_vectors", partial(solve_side, by_item, users, loss)
            )
            losses.append(
                _compute_loss(
                    iteration,
                    matrix.union_users_and_items(users, items),
                    rank,
                    regularization,
                )
            )
    return reduce(DataFrame.union, losses)


def _compute_loss(
    iteration: int, factors: DataFrame, rank: int, regularization: float
) -> DataFrame:
    """Compute loss and RMSE from the per-item errors, which are current as items are solved last."""
    item_cell_count = when(col("id_kind") == "item", col("n_cells"))
    squared_error = F.sum(item_cell_count * col("rmse") ** 2)
    penalty = regularization * F.sum(col("n_cells") * dot("features", "features", rank))
    return factors.agg(
        lit(iteration).alias("round_no"),
        coalesce(F.sum(item_cell_count), lit(0)).alias("n_cells"),
        coalesce(squared_error + penalty, lit(0.0)).alias("loss"),
        sqrt(squared_error / F.sum(item_cell_count)).alias("rmse"),
    )
