"""Test reading directories of delimited files. All lines, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random

import pandas as pd
import pytest

from tastemill.sources import inputs
from tastemill.sources.inputs import InputSource
from tastemill.sources.lines import read_lines
from tests.support import settings, collect_sorted_tuples, write_files


def read_quarantined_rows(output, table_name):
    quarantine_pdf = pd.read_parquet(f"{output.folder}/quarantine/{table_name}")
    return sorted(
        zip(
            quarantine_pdf.file_name.str.rpartition("/")[2],
            quarantine_pdf.line_no,
            quarantine_pdf.reason,
        )
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    def make_text(prefix, num_lines, newline="\n"):
        return "".join(
            f"{prefix}{line_no}{newline}" for line_no in range(1, num_lines + 1)
        )

    files = {
        "a": make_text("a", 3000),
        "b.gz": gzip.compress(make_text("b", 50).encode()),
        "empty": "",
    }
    input_dir = write_files(
        tmp_path / "in", {**files, "c d": make_text("c", 700, "\r\n")}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = collect_sorted_tuples(
            read_lines(spark, input_dir).select("line_id", "line_no", "raw_line")
        )
    line_counts = {"a": 3000, "b": 50, "c": 700}
    expected = [
        (n, f"{prefix}{n}".encode())
        for prefix in line_counts
        for n in range(1, line_counts[prefix] + 1)
    ]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected)]


def test_malformed_rating_lines_are_quarantined_with_file_and_line_number(
    spark, tmp_path, output
):
    files = {
        "1.csv": 'userId,movieId,rating,timestamp\n1,17,3.5,9\n\n"2",,"4",\n1,2,3,5,6\n',
        "2.csv": b"1,1,1,1\nuserId,movieId,rating,timestamp\n1,\xff,1,1\n3,4,5,6",
    }
    ratings_df = inputs.RATINGS.read(
        spark, InputSource(write_files(tmp_path / "in", files), "csv"), output
    )
    assert collect_sorted_tuples(ratings_df) == [
        (1, 1, 17, 3.5, 9),
        (3, 2, None, 4.0, None),
        (8, 3, 4, 5.0, 6),
    ]
    assert read_quarantined_rows(output, "ratings") == [
        ("1.csv", 3, "blank"),
        ("1.csv", 5, "bad_fields"),
        ("2.csv", 2, "bad_number"),
        ("2.csv", 3, "bad_encoding"),
    ]


def test_titles_with_special_characters_round_trip_through_csv(spark, tmp_path, output):
    rng, buffer = random.Random(0), io.StringIO()
    titles = ["".join(rng.choices('",\\ \té😀 x', k=n % 12)) for n in range(2000)]
    rows = [(movie_id, title, "Drama") for movie_id, title in enumerate(titles)]
    csv.writer(buffer).writerows([("movieId", "title", "genres"), *rows])
    source = InputSource(
        write_files(tmp_path / "in", {"movies.csv": buffer.getvalue()}), "csv"
    )
    actual = collect_sorted_tuples(
        inputs.CATALOG.read(spark, source, output).drop("seq")
    )
    assert actual == [
        (movie_id, title or None) for movie_id, title in enumerate(titles)
    ]


def test_pipe_separated_catalog_is_decoded_as_latin_1(spark, tmp_path, output):
    text = '2|"Café Nocturne|01-Jan-1994||' + "|0" * 19 + "\n3|Cut short\n"
    source = InputSource(
        write_files(tmp_path / "in", {"items": text.encode("latin-1")}), "psv"
    )
    assert collect_sorted_tuples(inputs.CATALOG.read(spark, source, output)) == [
        (0, 2, '"Café Nocturne')
    ]
    assert read_quarantined_rows(output, "catalog") == [("items", 2, "bad_fields")]


def test_unclosed_quote_in_play_log_is_read_literally(spark, tmp_path, output):
    source = InputSource(
        write_files(tmp_path / "in", {"log": 'user_1\tx\t\t"Artist\tt\t T \n'}), "tsv"
    )
    rows = collect_sorted_tuples(inputs.PLAYS.read(spark, source, output))
    assert rows == [("user_1", "x", None, '"Artist', "t", " T ")]


def test_empty_file_returns_no_rows(spark, tmp_path, output):
    source = InputSource(write_files(tmp_path / "in", {"log": ""}), "tsv")
    assert inputs.PLAYS.read(spark, source, output).count() == 0


def test_unsupported_format_raises_value_error(spark, tmp_path, output):
    source = InputSource(write_files(tmp_path / "in", {"log": "x"}), "psv")
    with pytest.raises(ValueError, match="not psv"):
        inputs.PLAYS.read(spark, source, output)
