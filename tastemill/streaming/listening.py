"""Streaming jobs over play events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.operators import plays
from tastemill.operators.indexing import assign_row_numbers
from tastemill.runtime import materialize, create_local_df
from tastemill.sources.inputs import PLAYS
from tastemill.sources.store import Changes, ReplacedTable, StoredTable, SummedTable
from tastemill.streaming.job import StreamJob

PLAY_COUNTS = SummedTable(
    "play_counts",
    "user_id bigint, label string, play_count bigint",
    ("user_id", "label"),
)
TRACKS = StoredTable("tracks", "track_idx bigint, label string", bucket_by="label")
DICTIONARY_SIZE = ReplacedTable("size", "n_tracks bigint")


class PlayCounts(StreamJob):
    """Maintains play counts per user and track."""

    input, tables = PLAYS, (PLAY_COUNTS,)

    def changes(self, batch_df: DataFrame) -> Changes:
        return {PLAY_COUNTS: plays.count_plays(batch_df)}

    def result(self) -> DataFrame:
        return self.store.read(PLAY_COUNTS)


class TrackDictionary(StreamJob):
    """Maintains an append-only track dictionary that assigns stable, sequential indices to labels."""

    input, tables = PLAYS, (TRACKS, DICTIONARY_SIZE)

    def changes(self, batch_df: DataFrame) -> Changes:
        labels_df = materialize(plays.clean(batch_df).select("label").distinct())
        new_labels_df = labels_df.join(
            self.store.read(TRACKS, matching=labels_df), "label", "left_anti"
        )
        (start_idx,) = self.store.read(DICTIONARY_SIZE).first() or [0]
        new_tracks_df, n_added = assign_row_numbers(
            new_labels_df, ["label"], "track_idx", start_idx
        )
        size_df = create_local_df(
            self.store.spark,
            [{"n_tracks": start_idx + n_added}],
            DICTIONARY_SIZE.schema,
        )
        return {TRACKS: new_tracks_df, DICTIONARY_SIZE: size_df}

    def result(self) -> DataFrame:
        return self.store.read(TRACKS)
