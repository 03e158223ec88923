"""Tests for merging incremental file deliveries into stored tables, using synthetic input files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastemill.plans import merge
from tastemill.runtime import scratch_space
from tastemill.sources import files
from tastemill.sources.inputs import InputSource
from tests.support import (
    SimulatedCrash,
    crash_after_calls,
    collect_sorted_tuples,
    write_files,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def delivery(tmp_path):
    def make_source(filename, *lines):
        return InputSource(
            write_files(tmp_path / filename, {filename: "\n".join(lines)}),
            filename[-3:],
        )

    return make_source


def make_play_line(user_id, track):
    return f"user_{user_id}\t2025-01-01T00:00:00Z\ta\tArtist\tt\t{track}"


def published(store_dir):
    return sorted(Path(store_dir, "published").glob("[0-9]*"))


def test_ratings_merge_upserts_deletes_and_ignores_replayed_files(
    spark, folder, delivery
):
    first_batch = delivery("1.tsv", "1\t1\t4\t", "1\t2\t3\t", "1\t3\t2\t")
    second_batch = delivery(
        "2.tsv", "1\t1\t1\t", "1\t1\t5\t", "1\t2\t0\t", "2\t1\t1\t", "1\t3\t2\t"
    )
    merge.merge_ratings(spark, folder, first_batch)
    merged_rows = collect_sorted_tuples(
        merge.merge_ratings(spark, folder, second_batch)
    )
    assert merged_rows == [
        (1, 1, 5.0, "updated"),
        (1, 3, 2.0, "kept"),
        (2, 1, 1.0, "inserted"),
    ]

    versions_before_replay = published(folder)
    for replayed_batch in (second_batch, first_batch):
        rows = collect_sorted_tuples(merge.merge_ratings(spark, folder, replayed_batch))
        assert rows == [(*row[:3], "kept") for row in merged_rows]
    assert published(folder) == versions_before_replay


def test_catalog_merge_preserves_item_indices(spark, folder, delivery):
    merge.merge_catalog(spark, folder, delivery("1.csv", "head", "9,Nine,", "4,Four,"))
    changes = delivery("2.csv", "head", "7,Seven,", "4,,", "1,One,", "7,Again,")
    assert collect_sorted_tuples(merge.merge_catalog(spark, folder, changes)) == [
        (1, 3, "One", "inserted"),
        (4, 1, None, "updated"),
        (7, 2, "Seven", "inserted"),
        (9, 0, "Nine", "kept"),
    ]


def test_interrupted_play_merge_preserves_previous_state(
    spark, folder, delivery, monkeypatch
):
    first_batch = delivery("1.tsv", make_play_line(1, "M"), make_play_line(1, "M"))
    second_batch = delivery("2.tsv", make_play_line(1, "M"), make_play_line(2, "A"))
    merge.merge_plays(spark, folder, first_batch)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, files, "create_file", 0)
        merge.merge_plays(spark, folder, second_batch)
    assert collect_sorted_tuples(merge.merge_plays(spark, folder, first_batch)) == [
        (1, 0, "M - Artist", 2, 0, False)
    ]
    assert collect_sorted_tuples(merge.merge_plays(spark, folder, second_batch)) == [
        (1, 0, "M - Artist", 3, 1, False),
        (2, 1, "A - Artist", 1, 1, True),
    ]


def test_redelivered_file_is_skipped_and_modified_file_is_rejected(
    spark, folder, tmp_path
):
    def write_and_merge(subdir, contents):
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        write_files(tmp_path / subdir, contents)
        input_glob = subdir.split("/")[0] + "/*" * subdir.count("/")
        counts_df = merge.merge_plays(
            spark, folder, InputSource(f"{tmp_path}/{input_glob}", "tsv")
        )
        return collect_sorted_tuples(counts_df.select("label", "play_count"))

    assert write_and_merge("inbox", {"1.tsv": make_play_line(1, "M")}) == [
        ("M - Artist", 1)
    ]
    assert write_and_merge("archive/2025", {"1.tsv": make_play_line(1, "M")}) == [
        ("M - Artist", 1)
    ]
    with scratch_space(spark):
        assert write_and_merge("inbox", {"2.tsv": make_play_line(1, "A")}) == [
            ("A - Artist", 1),
            ("M - Artist", 1),
        ]
        staged_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*/*")
        raw_tables = [
            table
            for table in map(pq.read_table, staged_paths)
            if "raw_line" in table.column_names
        ]
        assert [table["raw_line"].to_pylist() for table in raw_tables] == [
            [make_play_line(1, "A").encode()]
        ]
    with pytest.raises(ValueError, match="changed since, such as .*other/1.tsv"):
        write_and_merge(
            "other", {"1.tsv": make_play_line(1, "N"), "3.tsv": make_play_line(1, "B")}
        )
    statuses_df = spark.read.parquet(f"{folder}/deliveries/*/files").filter(
        "status != 'new'"
    )
    assert collect_sorted_tuples(statuses_df.select("relative_name", "status")) == [
        ("1.tsv", "changed"),
        ("1.tsv", "skipped"),
        ("2025/1.tsv", "skipped"),
    ]
    assert len(published(folder)) == 2
