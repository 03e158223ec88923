"""Test that every query with a SQL statement returns the same rows as DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tastemill import queries
from tests.support import assert_same_rows, collect_rows, query_rows

QUERIES = queries.get_queries_by_name()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def validate_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    return df


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run all selected cases concurrently to save time and return futures of their rows.

    Also validate the physical plan of every result and every intermediate staged table.
    """
    original_write = DataFrameWriter.parquet

    def validate_and_write(writer, path):
        validate_plan(writer._df)
        original_write(writer, path)

    def run_query(name, input_dir):
        return collect_rows(validate_plan(QUERIES[name](spark, input_dir)))

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", validate_and_write)
        return {
            (name, tables): pool.submit(
                run_query, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, runs, name, tables):
    rows = runs[name, tables].result()
    assert rows
    assert_same_rows(
        rows, query_rows(request.getfixturevalue(tables), STATEMENTS[name])
    )
