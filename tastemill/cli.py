"""Command-line interface with one subcommand per job, each taking input and output paths."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill import queries
from tastemill.plans import (
    als_validation,
    explicit,
    hybrid,
    implicit,
    merge,
    prepare,
    singular,
    stored_model,
    svd_validation,
    warm_start,
)
from tastemill.plans.steps import Recommendations
from tastemill.runtime import build_session, scratch_space
from tastemill.sources.inputs import PARQUET, InputSource
from tastemill.sources.outputs import Output, ResumableOutput
from tastemill.streaming import listening, ratings, serving
from tastemill.streaming.job import StreamJob

FORMATS = (PARQUET, "tsv", "csv", "psv")
MAX_DISPLAY_ROWS = 50

# Options are forwarded only when specified, so each job's own defaults apply.
OPTIONS = {
    "--users": dict(type=int, nargs="+", help="users whose lists are wanted"),
    "--rank": dict(type=int, help="number of latent factors"),
    "--ranks": dict(type=int, nargs="+", help="numbers of latent factors to try"),
    "--length": dict(dest="n", type=int, help="items per list"),
    "--exclude-seen": dict(
        action="store_true", help="leave out what a user knows already"
    ),
    "--clusters": dict(dest="n_clusters", type=int, help="number of taste clusters"),
    "--folds": dict(dest="n_folds", type=int, help="number of folds"),
    "--samples": dict(dest="n_samples", type=int, help="number of bootstrap samples"),
    "--test-share": dict(type=float, help="share of the rows to hold out"),
    "--seed": dict(type=int, help="seed of the random split"),
    "--scorer": dict(choices=svd_validation.SCORERS, help="how to predict a rating"),
    "--peers": dict(
        type=int, help="distances per user from which the total distance is estimated"
    ),
    "--share": dict(type=float, help="share of the sum of squares to capture"),
    "--probes": dict(type=int, help="number of probe vectors"),
    "--iterations": dict(type=int, help="number of alternations"),
    "--fail-on-unknown": dict(
        action="store_true", help="stop at an item outside the catalog"
    ),
    "--every": dict(
        help="a stream's interval, such as '5 minutes'; else it stops when caught up"
    ),
    "--export": dict(
        metavar="FOLDER", help="write the result as one new, plain Parquet table"
    ),
}


def run_batch(
    job: Callable, spark: SparkSession, output: str, **arguments: object
) -> object:
    return job(Output(spark, output), **arguments)


def run_resumable(
    job: Callable, spark: SparkSession, output: str, **arguments: object
) -> object:
    return job(ResumableOutput(spark, output), **arguments)


def run_merge(
    job: Callable,
    spark: SparkSession,
    output: str,
    export: str | None = None,
    **sources: InputSource,
) -> None:
    merged = job(spark, output, **sources)
    if export:
        merged.write.parquet(export)


def run_stream(
    job: type[StreamJob],
    spark: SparkSession,
    output: str,
    source: InputSource,
    every: str | None = None,
    export: str | None = None,
    **model: InputSource,
) -> None:
    stream = job(spark, output, **model)
    stream.start(source, every).awaitTermination()
    if export:
        stream.result().write.parquet(export)


def run_query(
    spark: SparkSession, name: str, data: str, export: str | None
) -> DataFrame | None:
    result = queries.get_queries_by_name()[name](spark, data)
    return result.write.parquet(export) if export else result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tastemill", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        runner: Callable, name: str, job: Callable, inputs: str, options: str = ""
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        optional = {
            key for key, param in parameters.items() if param.default is not param.empty
        }
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        for key in inputs.split():
            flag = f"--{key.replace('_', '-')}"
            subparser.add_argument(flag, required=key not in optional, metavar="PATH")
            subparser.add_argument(f"{flag}-format", choices=FORMATS, default=PARQUET)
        subparser.add_argument("--output", required=True, metavar="FOLDER")
        for flag in options.split():
            is_required = flag[2:] in parameters.keys() - optional
            subparser.add_argument(flag, required=is_required, **OPTIONS[flag])
        subparser.set_defaults(run=partial(runner, job), inputs=inputs.split())
        return subparser

    add_batch = partial(add_command, run_batch)
    add_resumable = partial(add_command, run_resumable)
    movie_inputs = "ratings catalog"
    rec_opts = "--users --rank --length"
    holdout_opts = "--rank --test-share --seed"
    scoring_opts = "--rank --scorer --peers"
    add_batch("clean-plays", prepare.clean_plays, "log")
    add_batch("prepare-plays", prepare.prepare_plays, "log")
    add_batch("prepare-ratings", prepare.prepare_ratings, movie_inputs).set_defaults(
        ratings_format="csv", catalog_format="csv"
    )
    add_batch(
        "validate-ratings", prepare.validate_ratings, movie_inputs, "--fail-on-unknown"
    )
    add_batch("store-folds", prepare.store_cv_folds, "ratings", "--folds")
    add_batch(
        "recommend-movies",
        implicit.recommend_movies,
        movie_inputs,
        f"{rec_opts} --exclude-seen",
    )
    add_batch(
        "recommend-tracks",
        implicit.recommend_tracks,
        "log",
        f"{rec_opts} --exclude-seen",
    )
    add_batch(
        "recommend-hybrid", hybrid.recommend, movie_inputs, f"{rec_opts} --clusters"
    )
    add_batch("recommend-svd", singular.recommend, movie_inputs, f"{rec_opts} --peers")
    add_batch("recommend-by-items", explicit.recommend_by_items, movie_inputs, rec_opts)
    add_batch("fit-movies", implicit.fit_movies, movie_inputs, "--rank")
    add_batch("serve", stored_model.serve, "model requests", "--users --length")
    add_batch(
        "segment-listeners", implicit.segment_listeners, "log", "--rank --clusters"
    )
    add_batch(
        "cluster-users", singular.cluster_users, movie_inputs, "--rank --clusters"
    )
    add_batch(
        "cluster-favorites",
        explicit.cluster_favorites,
        movie_inputs,
        "--rank --clusters",
    )
    add_batch("svd-choose-rank", singular.choose_rank, "ratings", "--share --probes")
    add_batch("als-holdout", als_validation.hold_out, "ratings", holdout_opts)
    add_batch(
        "als-holdout-lists",
        als_validation.hold_out_lists,
        "ratings",
        f"{holdout_opts} --length",
    )
    add_batch(
        "als-cross-validate", als_validation.cross_validate, "ratings", "--rank --folds"
    )
    add_batch(
        "svd-rating-folds",
        svd_validation.by_rating_folds,
        "ratings",
        f"{scoring_opts} --folds",
    )
    add_batch(
        "svd-user-folds",
        svd_validation.by_user_folds,
        "ratings",
        f"{scoring_opts} --folds",
    )
    add_batch(
        "svd-bootstrap",
        svd_validation.by_bootstrap,
        "ratings",
        f"{scoring_opts} --samples --seed",
    )
    add_resumable(
        "als-rank-search", als_validation.search_rank, "ratings", "--ranks --folds"
    )
    add_resumable(
        "als-refresh", warm_start.refresh_model, "ratings item_vectors", "--iterations"
    )
    for name, job, input_format in (
        ("merge-ratings", merge.merge_ratings, "tsv"),
        ("merge-catalog", merge.merge_catalog, "csv"),
        ("merge-plays", merge.merge_plays, "tsv"),
    ):
        subparser = add_command(run_merge, name, job, "delivery initial", "--export")
        subparser.set_defaults(delivery_format=input_format)
    for name, job, model_inputs in (
        ("stream-rating-files", ratings.RatingFiles, ""),
        ("stream-rating-matrix", ratings.RatingMatrix, ""),
        ("stream-play-counts", listening.PlayCounts, ""),
        ("stream-track-dictionary", listening.TrackDictionary, ""),
        ("stream-unseen-lists", serving.UnseenLists, "user_vectors item_vectors"),
        ("stream-cluster-charts", serving.ClusterCharts, "user_vectors centers"),
        ("stream-daily-error", serving.DailyError, "user_vectors item_vectors"),
    ):
        add_command(run_stream, name, job, f"source {model_inputs}", "--every --export")

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="%(choices)s",
    )
    query_parser.add_argument("--data", required=True, metavar="FOLDER")
    query_parser.add_argument("--export", **OPTIONS["--export"])
    query_parser.set_defaults(run=run_query, inputs=[])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    arguments = vars(build_parser().parse_args(argv))
    for key in arguments.pop("inputs"):
        input_format = arguments.pop(f"{key}_format")
        if key in arguments:
            arguments[key] = InputSource(arguments[key], input_format)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        result = arguments.pop("run")(spark, **arguments)
        if isinstance(result, Recommendations):
            for row in result.report.orderBy("user_id").take(MAX_DISPLAY_ROWS):
                print(row.report_line)
        elif isinstance(result, DataFrame):
            result.show(MAX_DISPLAY_ROWS, truncate=60)
