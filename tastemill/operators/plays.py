"""Aggregate a raw listening log into play counts for implicit-feedback models."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from tastemill.functions.text import has_numeric_user_id, parse_user_id, track_label
from tastemill.operators.indexing import assign_row_numbers
from tastemill.operators.joins import join_dimension

PLAY_COLUMNS = ("userid", "played_at", "artid", "artname", "traid", "traname")

# Placeholder track names, matched exactly.
UNTITLED_NAMES = ("[Untitled]", "Untitled")

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14


def _rejection_rules() -> dict[str, Column]:
    """Map each rejection reason to its predicate, in order of precedence."""
    return {
        "incomplete": expr(" OR ".join(f"{name} IS NULL" for name in PLAY_COLUMNS)),
        "untitled": col("traname").isin(*UNTITLED_NAMES),
        "bad_listener": ~has_numeric_user_id("userid"),
    }


def clean(log: DataFrame) -> DataFrame:
    """Return ``user_id, traid, label`` for every valid play, without deduplicating."""
    return log.filter(~reduce(or_, _rejection_rules().values())).select(
        parse_user_id("userid").alias("user_id"),
        "traid",
        track_label("traname", "artname").alias("label"),
    )


def get_rejected_plays(log: DataFrame) -> DataFrame:
    """Return exactly the rows that :func:`clean` drops, each with its rejection ``reason``."""
    reason = coalesce(
        *(when(predicate, name) for name, predicate in _rejection_rules().items())
    )
    return log.withColumn("reason", reason).dropna(subset="reason")


def count_plays(log: DataFrame) -> DataFrame:
    """Aggregate the valid plays in a raw log into ``user_id, label, play_count``."""
    return clean(log).groupBy("user_id", "label").agg(count("*").alias("play_count"))


def build_track_dictionary(
    plays: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return ``track_idx, label`` for each distinct label, indexed in code point order.

    Given an ``existing`` dictionary, return only the new labels, continuing its numbering.
    """
    labels = plays.select("label").distinct()
    start = 0
    if existing is not None:
        labels = labels.join(existing, "label", "left_anti")
        start = existing.count()
    return assign_row_numbers(labels, ["label"], "track_idx", start).rows.select(
        "track_idx", "label"
    )


def encode_tracks(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``label`` in the play counts with the much more compact ``track_idx``."""
    return join_dimension(counts, dictionary, "label").select(
        "user_id", "track_idx", "play_count"
    )


def to_ratings(encoded_counts: DataFrame) -> DataFrame:
    """Convert encoded play counts to matrix cells, with tracks as items and counts as ratings."""
    rating = col("play_count").cast("double").alias("rating")
    return encoded_counts.select("user_id", col("track_idx").alias("item_id"), rating)


def with_track_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``label`` by joining ``item_id`` to the dictionary's ``track_idx``."""
    return join_dimension(
        df, dictionary.withColumnRenamed("track_idx", "item_id"), "item_id"
    )


def estimate_size(log: DataFrame) -> DataFrame:
    """Count plays and estimate distinct users, tracks and cells in one scan, shuffling no rows."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    return clean(log).agg(
        count("*").alias("n_plays"),
        approx_distinct("user_id").alias("n_users"),
        approx_distinct("label").alias("n_labels"),
        approx_distinct("user_id", "label").alias("n_cells"),
    )
