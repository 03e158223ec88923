"""Data quality checks and profiling to run before fitting a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    isnotnull,
    lit,
    median,
    some,
    try_divide,
    when,
)

from tastemill.operators import matrix
from tastemill.operators.catalog import get_distinct_item_ids
from tastemill.operators.joins import join_dimension


def with_row_status(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``status`` column: the first reason the row is excluded from the matrix, or ``ok``."""
    latest_seqs = matrix.get_latest_ratings(log).select(
        *matrix.PAIR_COLUMNS, col("seq").alias("_last")
    )
    catalog_items = get_distinct_item_ids(catalog).withColumn("_listed", lit(True))
    joined = join_dimension(
        log.join(latest_seqs, list(matrix.PAIR_COLUMNS), "left"),
        catalog_items,
        "item_id",
        "left",
    )
    status = (
        when(~matrix.is_complete(), "incomplete")
        .when(col("seq") < col("_last"), "overwritten")
        .when(col("rating") == 0, "unrated")
        .when(col("_listed").isNull(), "unknown_item")
        .otherwise("ok")
    )
    return joined.select(*log.columns, status.alias("status"))


def summarize_statuses(df: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct items per status."""
    return df.groupBy("status").agg(
        count("*").alias("n_rows"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )


def profile_matrix(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with the matrix size and the median number of ratings per user.

    ``pairs`` is the output of ``matrix.get_logged_pairs``. The median is exact but needs little
    memory: Spark keeps one counter per distinct count, and ``n`` cells can produce at most about
    ``sqrt(2n)`` distinct counts.
    """
    ids = matrix.unpivot_ids(pairs, expr("rating != 0 AS is_cell")).filter(
        isnotnull("id")
    )
    ids = ids.groupBy("id_kind", "id").agg(count_if("is_cell").alias("cells"))
    catalog_items = get_distinct_item_ids(catalog).select(
        lit("catalog").alias("id_kind")
    )
    kind = col("id_kind")
    cells_per_user = when(kind == "user", col("cells"))
    stats = ids.unionByName(catalog_items, allowMissingColumns=True).agg(
        count_if(kind == "user").alias("n_users"),
        count_if(kind == "item").alias("n_items"),
        coalesce(F.sum(cells_per_user), lit(0)).alias("n_cells"),
        count_if(kind == "catalog").alias("n_catalog"),
        median(cells_per_user).alias("median_ratings"),
    )
    return stats.withColumn(
        "catalog_fraction", try_divide("median_ratings", "n_catalog")
    )


def find_coverage_gaps(
    cells: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Return ids that have ratings but no vector, or vice versa, and which is ``missing``."""
    rated_ids = matrix.unpivot_ids(cells, lit(True).alias("rated"))
    vector_ids = matrix.union_users_and_items(
        user_vectors.select("user_id"), item_vectors.select("item_id")
    )
    grouped = rated_ids.unionByName(vector_ids.withColumn("rated", lit(False))).groupBy(
        "id_kind", "id"
    )
    missing = when(every("rated"), "vector").when(~some("rated"), "ratings")
    return grouped.agg(missing.alias("missing")).filter(col("missing").isNotNull())
