"""Serve recommendations from an implicit-feedback job's output directory without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.operators import ranking
from tastemill.operators.joins import join_dimension
from tastemill.operators.search.exact import answer_requests
from tastemill.plans import steps
from tastemill.sources import files
from tastemill.sources.inputs import ITEM_VECTORS, REQUESTS, USER_VECTORS, InputSource
from tastemill.sources.outputs import Output


def serve(
    output: Output,
    model: InputSource,
    users: steps.Users = (),
    requests: InputSource | DataFrame | None = None,
    n: int = ranking.DEFAULT_TOP_N,
) -> steps.Recommendations:
    """Write recommendations with titles, and a report, from a stored movie or track model.

    Pass either ``users``, who get ``n`` items each, or ``requests``, a table of ``request_id``,
    ``user_id`` and ``num_recs``. A null ``num_recs`` defaults to ``n``. Unknown users are skipped.
    """
    spark = output.spark
    if isinstance(requests, InputSource):
        requests = REQUESTS.read(spark, requests)
    elif requests is None:
        user_ids = steps.build_user_ids_df(spark, users)
        requests = user_ids.selectExpr(
            "user_id AS request_id", "user_id", "int(NULL) AS num_recs"
        )
    recs = answer_requests(
        requests.fillna(n, "num_recs"),
        USER_VECTORS.read(spark, InputSource(f"{model.path}/user_vectors")),
        ITEM_VECTORS.read(spark, InputSource(f"{model.path}/item_vectors")),
    )
    recs_with_titles = join_dimension(
        recs, _read_titles(spark, model.path), "item_id", "left"
    )
    stored_recs = output.table(
        "recommendations", recs_with_titles.select(*recs.columns[:-1], "title", "score")
    )
    served_requests = stored_recs.select("request_id", "user_id").distinct()
    return steps.Recommendations(
        stored_recs, steps.store_report(output, stored_recs, served_requests)
    )


def _read_titles(spark: SparkSession, model_dir: str) -> DataFrame:
    if files.list_names(spark, f"{model_dir}/track_dictionary"):
        tracks = spark.read.parquet(f"{model_dir}/track_dictionary")
        return tracks.select(
            col("track_idx").alias("item_id"), col("label").alias("title")
        )
    return spark.read.parquet(f"{model_dir}/titles")
