"""Writers for a job run's output folder. Existing data is never overwritten or deleted."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tastemill.runtime import new_run_path, run_concurrently
from tastemill.sources import files

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"
ATTEMPTS_FOLDER = "attempts"


class Output:
    """Writes named tables, text files and a metrics report to a new or empty folder."""

    def __init__(self, spark: SparkSession, folder: str):
        if files.list_names(spark, folder):
            raise FileExistsError(f"the output folder {folder} is not empty")
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Output:
        """Create an output in a new folder under the session's shared folder."""
        return cls(spark, new_run_path(spark, name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, truncating the lineage for downstream steps."""
        path = f"{self.folder}/{name}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently using :meth:`table`."""
        return run_concurrently(
            self.spark, lambda entry: self.table(*entry), dfs.items()
        )

    def text(self, name: str, df: DataFrame, line_col: str, order: str) -> None:
        """Write a column as UTF-8 text files, globally sorted by ``order`` in file name order."""
        df.orderBy(order).select(line_col).write.text(f"{self.folder}/{name}")

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to ``report.json``."""
        _write_report(self.spark, self.folder, metrics)


class ResumableOutput:
    """Output for a long-running job that reuses completed tables after a restart.

    The file system must support atomic folder renames.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def claim(self, input_df: DataFrame, settings: object) -> None:
        """Write or verify a marker for the job's input and settings so different runs never mix."""
        checksum = tuple(
            input_df.agg(count("*"), bit_xor(xxhash64(*input_df.columns))).first()
        )
        marker = (
            "_run-"
            + hashlib.sha256(repr((checksum, settings)).encode()).hexdigest()[:16]
        )
        existing_names = set(files.list_names(self.spark, self.folder)) - {
            ATTEMPTS_FOLDER
        }
        if not existing_names:
            files.create_file(self.spark, f"{self.folder}/{marker}")
        elif marker not in existing_names:
            raise FileExistsError(
                f"{self.folder} holds results for other input or other settings"
            )

    def attempt(self) -> Output:
        """Create an output for data specific to one job attempt, such as quarantined lines."""
        return Output(self.spark, f"{self.folder}/{ATTEMPTS_FOLDER}/{uuid.uuid4().hex}")

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, computing and writing it unless an earlier attempt completed it."""
        path = f"{self.folder}/{name}"
        if files.list_names(self.spark, path):
            logger.info("%s is finished already", path)
            return self.spark.read.parquet(path)
        df = compute()
        staging_path = self.attempt().folder
        df.write.parquet(staging_path)
        files.rename(self.spark, staging_path, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, **metrics: object) -> None:
        """Like :meth:`Output.report`, but a no-op if an earlier attempt wrote the report."""
        if REPORT_FILE not in files.list_names(self.spark, self.folder):
            _write_report(self.spark, self.folder, metrics)


def _write_report(spark: SparkSession, folder: str, metrics: dict[str, object]) -> None:
    report_json = json.dumps(metrics)
    logger.info("%s: %s", folder, report_json)
    files.create_file(spark, f"{folder}/{REPORT_FILE}", report_json + "\n")
