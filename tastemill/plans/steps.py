"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterable
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.text import cluster_label
from tastemill.operators import catalog as titles
from tastemill.operators import clustering, matrix, ranking
from tastemill.operators.factors import FactorModel
from tastemill.runtime import materialize, create_local_df, run_steps_concurrently
from tastemill.sources.outputs import Output

Users = int | Iterable[int] | DataFrame

MAX_CONCURRENT_FIT_ROWS = 50_000_000


class Recommendations(NamedTuple):
    """Stored ranked recommendations, and a human-readable report line per requested user."""

    lists: DataFrame
    report: DataFrame


def build_user_ids_df(spark: SparkSession, users: Users) -> DataFrame:
    """Return distinct non-null ``user_id`` values from an ID, an iterable of IDs or a DataFrame."""
    if not isinstance(users, DataFrame):
        ids = [users] if isinstance(users, int) else users
        users = create_local_df(
            spark, [{"user_id": user_id} for user_id in ids], "user_id bigint"
        )
    return users.select("user_id").dropna().distinct()


def filter_cells_to_catalog(
    output: Output, log: DataFrame, cells: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Materialize the cells of catalog items and report the number of unmatched ratings."""
    matched_cells, n_unmatched = run_steps_concurrently(
        output.spark,
        lambda: materialize(
            titles.filter_in_catalog(cells.select(*matrix.CELL_COLUMNS), catalog)
        ),
        titles.filter_not_in_catalog(matrix.filter_complete_rows(log), catalog).count,
    )
    output.report(ratings_without_catalog_entry=n_unmatched)
    return matched_cells


def store_model(output: Output, model: FactorModel) -> FactorModel:
    """Write ``user_vectors`` and ``item_vectors`` and return a model backed by those tables."""
    return FactorModel(
        *output.tables(user_vectors=model.users, item_vectors=model.items), model.rank
    )


def fit_and_store_centers(
    output: Output, vectors: DataFrame, k: int = clustering.N_CLUSTERS
) -> clustering.ClusterCenters:
    """Fit k-means and write the ``centers`` table."""
    centers = clustering.fit_kmeans(vectors, k)
    output.table("centers", centers.to_frame(output.spark))
    return centers


def get_cluster_favorites(
    cells: DataFrame, members: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each cluster's label and top-ranked titles with their rating statistics."""
    favorites = clustering.favorites(
        clustering.compute_cluster_item_stats(cells, members).drop("rating_sum")
    )
    favorites = titles.with_titles(favorites, catalog)
    label = cluster_label("cluster_id")
    return favorites.select(
        "cluster_id", label.alias("cluster_label"), *favorites.columns[1:]
    )


def store_cluster_favorites(
    output: Output, cells: DataFrame, members: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Write the result of :func:`get_cluster_favorites` to ``cluster_favorites``."""
    return output.table(
        "cluster_favorites", get_cluster_favorites(cells, members, catalog)
    )


def store_report(
    output: Output, recommendations: DataFrame, users: DataFrame, name: str = "title"
) -> DataFrame:
    """Write one line per user or request to the ``report_lines`` text files, sorted by ID."""
    lines = materialize(ranking.report_lines(recommendations, users, name))
    output.text("report_lines", lines, "report_line", order=lines.columns[0])
    return lines


def get_fit_parallelism(n_rows: int, max_parallelism: int) -> int:
    """Return how many model fits of ``n_rows`` rows each should run concurrently.

    Running small fits concurrently uses otherwise idle capacity; running large ones concurrently
    would only increase peak temporary disk usage.
    """
    return min(max(MAX_CONCURRENT_FIT_ROWS // max(n_rows, 1), 1), max_parallelism)


def store_errors(output: Output, split_metrics: list[dict], schema: str) -> DataFrame:
    """Write one ``errors`` row per split, adding the unweighted ``mean_rmse`` across splits."""
    rmse_values = [row["rmse"] for row in split_metrics if row["rmse"] is not None]
    mean_rmse = fmean(rmse_values) if rmse_values else None
    output.report(mean_rmse=mean_rmse)
    rows = [{**row, "mean_rmse": mean_rmse} for row in split_metrics]
    return output.table(
        "errors", create_local_df(output.spark, rows, f"{schema}, mean_rmse double")
    )
