"""Incremental merges of newly delivered files into stored tables.

A merge publishes only the delivered rows and their file fingerprints, in a single commit. A file
that was already merged is skipped and reported, regardless of its source folder, so merges are
idempotent: replaying a delivery or restarting after an interruption is safe. A previously merged
file whose content has changed raises an error; corrections must be delivered under a new file name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, substring_index, when

from tastemill.operators import catalog as titles
from tastemill.operators import matrix, plays
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize, create_local_df
from tastemill.sources.inputs import CATALOG, PLAYS, RATINGS, InputSpec, InputSource
from tastemill.sources.store import (
    Changes,
    LatestTable,
    Store,
    StoredTable,
    SummedTable,
)

logger = logging.getLogger(__name__)

MERGED_FILES = StoredTable(
    "merged_files", "relative_name string, n_lines bigint, checksum decimal(38)"
)
MATRIX = LatestTable(
    "matrix", "user_id bigint, item_id bigint, rating double", matrix.PAIR_COLUMNS
)
TITLES = LatestTable(
    "titles", "item_id bigint, item_idx bigint, title string", ("item_id",)
)
TRACKS = StoredTable("tracks", "track_idx bigint, label string")
PLAY_COUNTS = SummedTable(
    "play_counts",
    "user_id bigint, track_idx bigint, play_count bigint",
    ("user_id", "track_idx"),
)


def merge_ratings(
    spark: SparkSession,
    folder: str,
    delivery: InputSource,
    initial: InputSource | None = None,
) -> DataFrame:
    """Upsert rating files into the matrix stored in ``folder``; a rating of 0 deletes its row.

    An empty store is first seeded from the ``initial`` log. Returns the merged matrix with each
    row's ``outcome``.
    """
    store = Store(spark, folder, [MATRIX, MERGED_FILES])

    def build_changes(df: DataFrame) -> Changes:
        return {MATRIX: matrix.get_latest_ratings(df)}

    _seed_store_if_empty(store, RATINGS, initial, build_changes)
    before = matrix.drop_zero_ratings(store.read(MATRIX))
    _merge(store, RATINGS, delivery, build_changes)
    return _with_merge_outcome(
        matrix.drop_zero_ratings(store.read(MATRIX)), before, MATRIX, "rating"
    )


def merge_catalog(
    spark: SparkSession,
    folder: str,
    delivery: InputSource,
    initial: InputSource | None = None,
) -> DataFrame:
    """Upsert catalog files into the stored title dictionary, seeded from ``initial`` if empty.

    Existing items keep their ``item_idx``, which fitted models depend on, and new items get the
    next indices. Returns the merged dictionary with each item's ``outcome``.
    """
    store = Store(spark, folder, [TITLES, MERGED_FILES])

    def build_changes(df: DataFrame) -> Changes:
        existing = store.read(TITLES)
        incoming = materialize(titles.deduplicate_catalog(df))
        inserts = titles.build_item_dictionary(
            incoming.join(existing, "item_id", "left_anti"), existing.count()
        )
        matched = incoming.join(existing.withColumnRenamed("title", "old"), "item_id")
        return {
            TITLES: inserts.union(
                matched.filter("NOT title <=> old").select(*inserts.columns)
            )
        }

    _seed_store_if_empty(store, CATALOG, initial, build_changes)
    before = store.read(TITLES)
    _merge(store, CATALOG, delivery, build_changes)
    return _with_merge_outcome(store.read(TITLES), before, TITLES, "title")


def merge_plays(
    spark: SparkSession,
    folder: str,
    delivery: InputSource,
    initial: InputSource | None = None,
) -> DataFrame:
    """Add play log files to the stored play counts, seeded from the ``initial`` log if empty.

    New labels are appended to the track dictionary in the same commit, and existing labels keep
    their indices. Returns the merged, labeled counts with ``added_plays`` and ``is_new_track``.
    """
    store = Store(spark, folder, [PLAY_COUNTS, TRACKS, MERGED_FILES])

    def build_changes(df: DataFrame) -> Changes:
        existing_tracks = store.read(TRACKS)
        play_counts = materialize(plays.count_plays(df))
        new_tracks = plays.build_track_dictionary(play_counts, existing_tracks)
        return {
            TRACKS: new_tracks,
            PLAY_COUNTS: plays.encode_tracks(
                play_counts, existing_tracks.union(new_tracks)
            ),
        }

    _seed_store_if_empty(store, PLAYS, initial, build_changes)
    before = store.read(PLAY_COUNTS).withColumnRenamed("play_count", "old")
    n_tracks_before = store.read(TRACKS).count()
    _merge(store, PLAYS, delivery, build_changes)
    play_counts = store.read(PLAY_COUNTS).join(before, list(PLAY_COUNTS.keys), "left")
    return join_dimension(play_counts, store.read(TRACKS), "track_idx").select(
        *PLAY_COUNTS.keys,
        "label",
        "play_count",
        (col("play_count") - coalesce("old", lit(0))).alias("added_plays"),
        (col("track_idx") >= n_tracks_before).alias("is_new_track"),
    )


def _seed_store_if_empty(
    store: Store,
    spec: InputSpec,
    initial: InputSource | None,
    build_changes: Callable[[DataFrame], Changes],
) -> None:
    if initial is not None and store.is_empty():
        initial_df = spec.read(store.spark, initial, store.delivery_output())
        empty_manifest = create_local_df(store.spark, [], MERGED_FILES.schema)
        store.publish(
            "initial", {**build_changes(initial_df), MERGED_FILES: empty_manifest}
        )


def _merge(
    store: Store,
    spec: InputSpec,
    delivery: InputSource,
    build_changes: Callable[[DataFrame], Changes],
) -> None:
    output = store.delivery_output()
    files = _with_file_status(
        delivery.fingerprints(store.spark), store.read(MERGED_FILES)
    )
    files = output.table("files", files)
    status_counts = dict(files.groupBy("status").count().collect())
    logger.info("%s/files: %s", output.folder, status_counts)
    if "changed" in status_counts:
        file_name = files.filter("status = 'changed'").first().file_name
        raise ValueError(
            f"{status_counts['changed']} merged files have changed since, such as {file_name}"
        )
    if "new" in status_counts:
        new_files = files.filter("status = 'new'")
        lines = delivery.lines(store.spark, only=new_files.select("file_name"))
        parsed_df = spec.parse_lines(lines, delivery.format, output)
        store.publish("delivery", {**build_changes(parsed_df), MERGED_FILES: new_files})
        store.compact()


def _with_file_status(delivered_files: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Add a ``status`` column that marks each file as ``skipped``, ``changed`` or ``new``."""
    base_name = substring_index("relative_name", "/", -1).alias("base_name")
    fingerprint = struct(base_name, "n_lines", "checksum").alias("content")
    known_fingerprints = merged_files.select(
        fingerprint, lit("skipped").alias("same_content")
    ).distinct()
    known_names = merged_files.select(
        "relative_name", lit("changed").alias("same_name")
    )
    joined = delivered_files.select("*", fingerprint).join(
        known_fingerprints, "content", "left"
    )
    status = coalesce("same_content", "same_name", lit("new")).alias("status")
    return joined.join(known_names, "relative_name", "left").select(
        *delivered_files.columns, status
    )


def _with_merge_outcome(
    after: DataFrame, before: DataFrame, table: LatestTable, value_col: str
) -> DataFrame:
    old_values = before.select(*table.keys, struct(value_col).alias("old"))
    return after.join(old_values, list(table.keys), "left").select(
        *after.columns, _merge_outcome_column(value_col)
    )


def _merge_outcome_column(value_col: str) -> Column:
    is_unchanged = col(value_col).eqNullSafe(col(f"old.{value_col}"))
    outcome = when(col("old").isNull(), "inserted").when(is_unchanged, "kept")
    return outcome.otherwise("updated").alias("outcome")
