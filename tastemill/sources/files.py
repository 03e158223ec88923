"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is an existing file rather than a folder or a glob."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def create_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file. Fail without overwriting if the file already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location as a fully qualified URI, which resolves the same way on every node."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def get_temp_root(spark: SparkSession) -> str:
    """Return the temporary directory on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
