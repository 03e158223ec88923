"""Jobs that convert raw logs and files into model input, tracking all rejected rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tastemill.operators import catalog as titles
from tastemill.operators import plays, quality, splits
from tastemill.runtime import materialize, run_steps_concurrently
from tastemill.sources.inputs import CATALOG, PLAYS, RATINGS, InputSource
from tastemill.sources.outputs import Output


class UnknownItemError(ValueError):
    """Raised when ratings reference items that are missing from the catalog."""


class EncodedDataset(NamedTuple):
    """Stored rows encoded with dense item indices, and the dictionary that decodes them."""

    rows: DataFrame
    dictionary: DataFrame


def clean_plays(output: Output, log: InputSource) -> DataFrame:
    """Return the usable plays; write the others to ``quarantine/dropped_plays`` with a reason."""
    raw_plays = PLAYS.read(output.spark, log, output)
    rejected = output.table(
        "quarantine/dropped_plays", plays.get_rejected_plays(raw_plays)
    )
    output.report(
        dropped_plays=dict(sorted(rejected.groupBy("reason").count().collect()))
    )
    return plays.clean(raw_plays)


def prepare_plays(output: Output, log: InputSource) -> EncodedDataset:
    """Write ``play_counts`` per user and track, and the ``track_dictionary`` of labels."""
    counts = materialize(plays.count_plays(PLAYS.read(output.spark, log, output)))
    dictionary = plays.build_track_dictionary(counts)
    encoded = plays.encode_tracks(counts, dictionary)
    return EncodedDataset(
        *output.tables(play_counts=encoded, track_dictionary=dictionary)
    )


def prepare_ratings(
    output: Output, ratings: InputSource, catalog: InputSource
) -> EncodedDataset:
    """Load text files into ``ratings`` with dense item indices and a ``title_dictionary``.

    All valid lines are kept. Ratings of items missing from the catalog get a null index.
    """
    parsed_ratings, dictionary = run_steps_concurrently(
        output.spark,
        lambda: RATINGS.parse(ratings, output),
        lambda: titles.build_item_dictionary(CATALOG.parse(catalog, output)),
    )
    stored_ratings, dictionary = output.tables(
        ratings=titles.with_item_index(parsed_ratings, dictionary),
        title_dictionary=dictionary,
    )
    n_total, n_indexed = stored_ratings.agg(count("*"), count("item_idx")).first()
    output.report(ratings=n_total, ratings_without_catalog_entry=n_total - n_indexed)
    return EncodedDataset(stored_ratings, dictionary)


def validate_ratings(
    output: Output,
    ratings: InputSource,
    catalog: InputSource,
    fail_on_unknown: bool = False,
) -> DataFrame:
    """Count the log's rows per status and write the faulty ones to ``quarantine/faulty_ratings``.

    With ``fail_on_unknown``, a rating of an item outside the catalog is an error instead.
    """
    log = RATINGS.read(output.spark, ratings, output)
    status_df = materialize(
        quality.with_row_status(log, CATALOG.read(output.spark, catalog, output))
    )
    if fail_on_unknown and (row := status_df.filter("status = 'unknown_item'").first()):
        raise UnknownItemError(
            f"item {row.item_id} (seq {row.seq}) is not in the catalog"
        )
    invalid_df = status_df.filter(col("status").isin("incomplete", "unknown_item"))
    output.table("quarantine/faulty_ratings", invalid_df)
    return quality.summarize_statuses(status_df)


def store_cv_folds(output: Output, ratings: InputSource, n_folds: int = 3) -> DataFrame:
    """Write each cross-validation train and test matrix to its own partition of ``folds``."""
    ratings_with_fold = splits.rating_folds(
        RATINGS.read(output.spark, ratings, output), n_folds
    )
    return output.table(
        "folds", splits.rotations(ratings_with_fold, n_folds), ["held_out_fold", "side"]
    )
