"""Results must not change when tasks fail midway and are retried, as after executor loss."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tastemill.llm import queries
from tastemill.runtime import build_session, run_concurrently

REPORTS = [
    corpus_pipeline.run,
    queries.shard_assignments,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.archived_captures,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.secret_spans,
    queries.license_labels,
    queries.deduplicated_substrings,
    queries.quality_verdicts,
]


def run_with_and_without_failures(data_dir, folder):
    """Return each report's rows from two runs. In the second, every table scan task fails once."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    spark = build_session("retries", "local[*, 2]", spark_conf)
    original_read_table = queries.read_table
    spark.sparkContext.setLogLevel("OFF")

    def run_reports(failures_per_task):
        def inject_failure(batches):
            task_context = TaskContext.get()
            yield from batches
            if task_context.attemptNumber() < failures_per_task:
                (folder / f"died-{task_context.taskAttemptId()}").touch()
                raise ConnectionError("this failure is made up for the test")

        def read_table_with_failures(*args):
            df = original_read_table(*args)
            return df.mapInArrow(inject_failure, df.schema)

        def collect_report(report):
            return sorted(map(repr, report(spark, data_dir).collect()))

        with patch.object(queries, "read_table", read_table_with_failures):
            return dict(zip(REPORTS, run_concurrently(spark, collect_report, REPORTS)))

    with spark:
        return run_reports(0), run_reports(1)


@pytest.fixture(scope="module")
def both_runs(data_dir, tmp_path_factory):
    """Run the reports in a subprocess, since a session with task retries needs its own process."""
    folder = tmp_path_factory.mktemp("retries")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        runs = pool.submit(run_with_and_without_failures, data_dir, folder).result()
    assert len(list(folder.glob("died-*"))) >= len(REPORTS)
    return runs


@pytest.mark.parametrize("report", REPORTS)
def test_task_retries_do_not_change_results(both_runs, report):
    baseline, retried = both_runs
    assert baseline[report] and retried[report] == baseline[report]
