"""Test helpers for comparing Spark results with DuckDB and NumPy."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tastemill.queries.dataset import Dataset
from tastemill.runtime import run_steps_concurrently
from tastemill.sources.outputs import Output


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    """Write each ``{file name: content}`` entry to ``folder`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def query_rows(folder: str | Path, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return the rows as dicts."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    relation = connection.sql(sql)
    columns = relation.columns
    return [dict(zip(columns, row)) for row in relation.fetchall()]


def query_pandas(folder: str | Path, sql: str) -> pd.DataFrame:
    return pd.DataFrame(query_rows(folder, sql))


def collect_rows(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_pandas(frame: DataFrame) -> pd.DataFrame:
    return frame.toArrow().to_pandas()


def collect_sorted_tuples(frame: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in frame.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_on_both_datasets(check: Callable[[Dataset, bool], None]) -> Callable:
    """Build a test that runs ``check(data, is_typical)`` on the main and edge-case datasets.

    The two checks run concurrently. Model quality thresholds apply only when ``is_typical`` is true.
    """

    def test(spark: SparkSession, data_dir: str, odd_dir: str) -> None:
        main_data = Dataset(spark, data_dir)
        edge_case_data = Dataset(spark, odd_dir)
        run_steps_concurrently(
            spark, lambda: check(main_data, True), lambda: check(edge_case_data, False)
        )

    return test


def create_output(data: Dataset) -> Output:
    return Output.fresh(data.spark, "test")


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_after_calls(monkeypatch, target: object, name: str, max_calls: int) -> None:
    """Patch a function to allow ``max_calls`` more calls, then raise :class:`SimulatedCrash`."""
    original = getattr(target, name)
    counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(counter) >= max_calls:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def _sort_key(row: dict) -> list[str]:
    return [
        repr(row[name])
        for name in sorted(row)
        if not isinstance(row[name], float | list)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
