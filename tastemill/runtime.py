"""Utilities for Spark sessions, shared storage, lineage truncation and concurrent jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_TASK_WAVES = 4
CHECKPOINT_INTERVAL = 16

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_active_cleanup_contexts: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def build_session(
    app_name: str = "tastemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without that setting, it is a new folder in ``hadoop.tmp.dir`` on the session's default file
    system. On a cluster that file system must not be the machines' own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{files.get_temp_root(spark)}/tastemill-{uuid.uuid4().hex}"
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """Generate a unique run path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a Parquet table in the shared folder and read it back.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives the
    planner its actual size for downstream joins. It is deleted when the enclosing
    :func:`scratch_space` exits or, if there is none, when the application ends.
    """
    return IterationCheckpointer().write(frame)


class IterationCheckpointer:
    """Materializes each iteration's state and deletes the previous one after the write."""

    def __init__(self):
        self._written = None

    def write(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` like :func:`materialize`, invalidating the previous call's result."""
        spark = frame.sparkSession
        path = f"{_scratch_folder.get() or get_shared_folder(spark) + '/staged'}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        previous_path, (file_system, self._written) = (
            self._written,
            files.resolve_hadoop_path(spark, path),
        )
        if previous_path:
            file_system.delete(previous_path, True)
        if not _scratch_folder.get():
            file_system.deleteOnExit(self._written)
        return spark.read.schema(frame.schema).parquet(path)


class IterationCache:
    """Caches each iteration's state on the executors and unpersists the previous one.

    Unlike a Parquet table, a cached RDD preserves its partitioning. Lost partitions are recomputed
    from the latest checkpoint, which is written every ``CHECKPOINT_INTERVAL`` iterations.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._n_kept = 0
        self._cached = None
        self._checkpoint = None

    def keep(self, state: RDD) -> RDD:
        """Compute and cache ``state``, then clean up its upstream shuffle files."""
        self._n_kept += 1
        state.persist(StorageLevel.MEMORY_AND_DISK)
        if should_checkpoint := self._n_kept % CHECKPOINT_INTERVAL == 0:
            get_shared_folder(self.spark)
            state.checkpoint()
        state.count()
        state.cleanShuffleDependencies(blocking=True)
        if should_checkpoint:
            self.close()
            self._checkpoint = state.getCheckpointFile()
        elif self._cached:
            self._cached.unpersist()
        self._cached = state
        return state

    def close(self) -> None:
        """Unpersist the latest state and delete the checkpoint written by this cache."""
        if self._cached:
            self._cached.unpersist()
        if self._checkpoint:
            file_system, path = files.resolve_hadoop_path(self.spark, self._checkpoint)
            file_system.delete(path, True)
        self._cached = self._checkpoint = None


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in this context in a temporary folder that is deleted on exit.

    DataFrames that read those tables must not be used after the context exits.
    """
    folder = new_run_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system, path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each job in this context finishes.

    Otherwise they remain until garbage collection and accumulate over a chain of large jobs.
    Contexts may overlap across threads; the last one to exit restores the original setting.
    """
    with _cleanup_lock:
        _active_cleanup_contexts.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP)
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP, _active_cleanup_contexts[spark].pop())
            if not _active_cleanup_contexts[spark]:
                del _active_cleanup_contexts[spark]


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it triggers no Spark job."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def repartition_for_compute(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` for a CPU-bound stage.

    Adaptive query execution would coalesce such a stage onto a few cores, so the partition count
    is set explicitly. Coalescing is cheaper only when shuffle partitions far outnumber cores.
    """
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = get_shuffle_partitions(spark)
    if n_partitions > MAX_TASK_WAVES * n_cores:
        return frame.repartition(*keys)
    return frame.repartition(max(n_partitions, n_cores), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool and return the results in input order.

    An iterative fit leaves executors idle between stages, so concurrent fits improve utilization.
    A failure cancels any items that have not started.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)
