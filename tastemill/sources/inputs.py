"""Job inputs with declared schemas, read from Parquet tables or delimited text files."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, xxhash64

from tastemill.operators.joins import join_dimension
from tastemill.sources import files, formats
from tastemill.sources.formats import LineFormat
from tastemill.sources.lines import (
    filter_by_file_suffix,
    read_lines,
    with_file_position,
)
from tastemill.sources.outputs import Output

PARQUET = "parquet"


@dataclass(frozen=True)
class InputSource:
    """The path and format of an input: ``parquet``, or ``tsv``, ``csv`` or ``psv`` text.

    Text is read from files or, with ``line_table``, from a Parquet table of their raw lines.
    ``suffix`` filters the files by the end of their name.
    """

    path: str
    format: str = PARQUET
    line_table: bool = False
    suffix: str = ""

    def lines(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Read a text source as numbered lines, optionally limited to files in ``only.file_name``."""
        if not self.line_table:
            return filter_by_file_suffix(
                read_lines(spark, self.path, only), self.suffix
            )
        lines_df = filter_by_file_suffix(
            LINES.read(spark, InputSource(self.path)), self.suffix
        )
        return (
            lines_df
            if only is None
            else join_dimension(lines_df, only, "file_name", "left_semi")
        )

    def fingerprints(self, spark: SparkSession) -> DataFrame:
        """Compute ``file_name, relative_name, n_lines, checksum`` per text file in a single scan.

        ``relative_name`` is relative to the source folder, or to the base directory of its glob.
        """
        if self.line_table:
            lines_df = LINES.read(spark, InputSource(self.path))
            depth = 0
        else:
            lines_df = with_file_position(spark.read.text(self.path))
            root = files.qualify_path(
                spark, re.sub(r"[^/]*[*?\[{].*", "", self.path) or "."
            )
            depth = urlsplit(root).path.rstrip("/").count("/") - files.is_file(
                spark, self.path
            )
        prefix_pattern = f"^[a-z0-9]+:(//[^/]*)?(/[^/]+){{{depth}}}/"
        return (
            filter_by_file_suffix(lines_df, self.suffix)
            .groupBy("file_name")
            .agg(
                regexp_replace("file_name", prefix_pattern, "").alias("relative_name"),
                count("*").alias("n_lines"),
                F.sum(xxhash64("raw_line").cast("decimal(28)")).alias("checksum"),
            )
        )


@dataclass(frozen=True)
class InputSpec:
    """The schema and supported text formats of an input dataset."""

    name: str
    columns: dict[str, str]
    text_formats: dict[str, LineFormat] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def read(
        self, spark: SparkSession, source: InputSource, output: Output | None = None
    ) -> DataFrame:
        """Read the declared columns from a Parquet or text source."""
        if source.format == PARQUET:
            return spark.read.schema(self.schema).parquet(source.path)
        return self.parse(source, output or Output.fresh(spark, self.name)).select(
            *self.columns
        )

    def parse(self, source: InputSource, output: Output) -> DataFrame:
        """Parse the valid lines of a text source into typed rows with ``file_name, line_no, seq``.

        ``seq`` is the ingestion order. Invalid lines are written to the ``quarantine/<name>`` table.
        """
        return self.parse_lines(source.lines(output.spark), source.format, output)

    def parse_lines(
        self, lines_df: DataFrame, text_format: str, output: Output
    ) -> DataFrame:
        """Like :meth:`parse`, but for an existing DataFrame of lines."""
        if text_format not in self.text_formats:
            supported_formats = " or ".join(self.text_formats) or "no"
            raise ValueError(
                f"{self.name} can be parsed from {supported_formats} text, not {text_format}"
            )
        line_format = self.text_formats[text_format]
        output.table(f"quarantine/{self.name}", line_format.rejects(lines_df))
        return line_format.rows(lines_df).withColumnRenamed("line_id", "seq")


RATINGS = InputSpec(
    "ratings",
    {"seq": "bigint", **formats.RATING_FIELDS},
    {"tsv": formats.RATINGS_TSV, "csv": formats.RATINGS_CSV},
)
CATALOG = InputSpec(
    "catalog",
    {"seq": "bigint", **formats.TITLE_FIELDS},
    {"csv": formats.CATALOG_CSV, "psv": formats.CATALOG_PSV},
)
PLAYS = InputSpec("plays", formats.PLAYS_TSV.fields, {"tsv": formats.PLAYS_TSV})
USER_VECTORS = InputSpec(
    "user_vectors", {"user_id": "bigint", "features": "array<double>"}
)
ITEM_VECTORS = InputSpec(
    "item_vectors", {"item_id": "bigint", "features": "array<double>"}
)
CENTERS = InputSpec("centers", {"cluster_id": "bigint", "features": "array<double>"})
REQUESTS = InputSpec(
    "requests", {"request_id": "bigint", "user_id": "bigint", "num_recs": "int"}
)
LINES = InputSpec(
    "lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "binary",
    },
)
