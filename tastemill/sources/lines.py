"""Read text files into a DataFrame of lines: ``line_id, file_name, line_no, raw_line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tastemill.operators.indexing import with_offsets
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize

SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(
    spark: SparkSession, path: str, only: DataFrame | None = None
) -> DataFrame:
    """Read a file, folder or glob as numbered lines. ``raw_line`` holds the undecoded bytes."""
    return add_line_numbers(with_file_position(spark.read.text(path)), only=only)


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the source file and split offset to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw_line"),
    )


def add_line_numbers(
    scan_df: DataFrame, first_id: int = 0, only: DataFrame | None = None
) -> DataFrame:
    """Add ``line_no``, 1-based within each file, and ``line_id``, ordered by file name and line.

    A large file is read by many tasks. Each task numbers its own split, and offsets are derived
    from the per-split row counts, which avoids sorting the lines. If ``only`` is given, only the
    files in its ``file_name`` column are staged.
    """
    lines_df = scan_df.withColumn("_place", monotonically_increasing_id())
    lines_df = materialize(
        lines_df
        if only is None
        else join_dimension(lines_df, only, "file_name", "left_semi")
    )
    splits_df = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.min("_place").alias("first"), count("*").alias("lines")
    )
    file_start = F.min("before").over(Window.partitionBy("file_name"))
    offsets_df = with_offsets(splits_df, SPLIT_KEYS, "lines", "before").select(
        *SPLIT_KEYS,
        (col("before") - col("first") + first_id).alias("_to_id"),
        (col("before") - col("first") - file_start + 1).alias("_to_no"),
    )
    return join_dimension(lines_df, materialize(offsets_df), SPLIT_KEYS).selectExpr(
        "_place + _to_id AS line_id",
        "file_name",
        "_place + _to_no AS line_no",
        "raw_line",
    )


def filter_by_file_suffix(lines_df: DataFrame, suffix: str) -> DataFrame:
    """Keep only the lines from files whose name ends with ``suffix``."""
    return lines_df.filter(col("file_name").endswith(suffix))
