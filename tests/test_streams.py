"""Test that streaming results match batch results regardless of order, batching or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastemill.queries import loading
from tastemill.sources.inputs import InputSource
from tastemill.streaming import listening
from tests.support import query_rows, collect_sorted_tuples

VECTOR_TABLES = ["user_vectors", "item_vectors"]


def shuffle_and_split(input_dir, table_name, num_batches):
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    return [
        table.take(indices) for indices in np.array_split(shuffled_indices, num_batches)
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_track_ids_are_stable_across_batches(spark, odd_dir, tmp_path, inbox):
    known_tracks = []
    for batch_id, batch in enumerate(shuffle_and_split(odd_dir, "play_log", 3)):
        pq.write_table(batch, inbox / f"{batch_id}.parquet")
        job = listening.TrackDictionary(spark, str(tmp_path / "store"))
        updated_tracks = collect_sorted_tuples(job.catch_up(InputSource(str(inbox))))
        assert updated_tracks[: len(known_tracks)] == known_tracks
        known_tracks = updated_tracks
    assert [track_id for track_id, _ in known_tracks] == list(range(len(known_tracks)))
    expected = query_rows(odd_dir, loading.TRACK_DICTIONARY_SQL)
    assert sorted(label for _, label in known_tracks) == sorted(
        row["label"] for row in expected
    )
