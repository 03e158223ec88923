"""Helpers for reading documents, applying Arrow kernels to their text, and joining findings back.

A documents table has ``doc_id`` and ``text`` columns. Operators select only the columns they need,
so additional columns can have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tastemill.runtime import materialize

# Composite key that distinguishes documents even when ``doc_id`` is null or duplicated.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 2_000_000
MAX_BROADCAST_ENTRIES = 250_000


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_texts_with_hash(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id, text_hash, text`` and any ``extra_cols``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(
        doc_id, xxhash64("text").alias("text_hash"), sanitized_text(), *extra_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and every running task holds several copies of a batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``CHUNK_BYTES`` to bound task memory."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (sizes.cumsum() - sizes) // CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8. ``bytes`` methods only recognize ASCII letters and whitespace."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map ``kernel`` over ``df`` in chunks sized by ``text``; it returns the ``schema`` columns."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield pa.RecordBatch.from_pydict(kernel(batch[chunk]), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def make_text_udf(
    kernel: Callable[..., list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` per chunk. Its first column must be the text."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[chunk] for column in columns))
            for chunk in chunks(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(apply_kernel, return_type)


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str, entries: Column | None = None
) -> DataFrame:
    """Join documents (aliased ``doc``) to findings (aliased ``found``) on ``DOC_KEY_COLUMNS``.

    The size of the findings is the sum of ``entries``, or the row count if it is omitted. Up to
    ``MAX_BROADCAST_ENTRIES``, they are broadcast to avoid shuffling the documents; otherwise both
    sides are shuffled. ``docs`` may have a ``text_hash`` column instead of ``text``.
    """
    findings_df = materialize(findings)
    n_entries = (
        findings_df.agg(F.sum(lit(1) if entries is None else entries)).first()[0] or 0
    )
    if n_entries <= MAX_BROADCAST_ENTRIES:
        findings_df = broadcast(findings_df)
    text_hash = "xxhash64(doc.text)" if "text" in docs.columns else "doc.text_hash"
    join_condition = expr(
        f"doc.doc_id <=> found.doc_id AND {text_hash} = found.text_hash"
    )
    return docs.alias("doc").join(findings_df.alias("found"), join_condition, how)
