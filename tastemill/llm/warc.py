"""Write pages to WARC 1.1 archives with revisit records, and read these or third-party archives.

Each record is a separate gzip member, so it can be fetched by offset. Tasks stream their archives
through PyArrow file systems and hold one record in memory at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    expr,
    first,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    struct,
    timestamp_add,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.documents import CHUNK_BYTES, chunks
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize
from tastemill.sources.files import qualify_path
from tastemill.sources.outputs import Output

MANIFEST_NAME = "manifest"
DEFAULT_URL = "about:blank"
DEFAULT_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DOUBLE_CRLF = b"\r\n\r\n"
READ_BUFFER_BYTES = 1 << 16
SHA1_DIGEST_PATTERN = re.compile("(?i)sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))")

RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, record_id string, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, "
    "archive string, offset bigint, length bigint"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    max_archive_bytes: int = 1_000_000_000,
    default_date: str = DEFAULT_DATE,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. The optional ``fetched_at``
    timestamp column sets the record date.

    Null html becomes an empty payload, a null url becomes ``about:blank``, a null timestamp becomes
    ``default_date``, and a null id sorts lowest. Rows tied for the largest id are all responses.
    Control characters and spaces in URLs are percent-encoded. Payloads are never truncated.
    Other columns are ignored, and empty input produces an empty manifest.

    The ``manifest`` table lists the archives. Spark commits it, so it excludes archives from failed
    or duplicate task attempts.
    """
    output = Output(pages.sparkSession, output_dir)
    output_uri = to_arrow_uri(qualify_path(pages.sparkSession, output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[chunk] for batch in batches for chunk in chunks(batch["payload"])
        )
        members = (
            gzip.compress(_serialize_record(row), 6, mtime=0)
            for s in slices
            for row in s.to_pylist()
        )
        file_system, path = FileSystem.from_uri(output_uri)
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{path}/{name}.open", None, READ_BUFFER_BYTES
            ) as stream:
                n_records, n_bytes = 0, 0
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= max_archive_bytes:
                        break
            file_system.move(f"{path}/{name}.open", f"{path}/{name}")
            yield pa.record_batch(
                {"archive": [name], "n_records": [n_records], "bytes": [n_bytes]}
            )

    records = _plan_records(pages, min_revisit_bytes, default_date)
    output.table(
        MANIFEST_NAME,
        records.mapInArrow(
            write_partition, "archive string, n_records long, bytes long"
        ),
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the archives in a directory's manifest as ``RECORD_SCHEMA`` rows, one archive per task.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for a
    revisit, whose ``payload`` is null and whose ``refers_to`` is the id of the stored page. A
    truncated archive or a payload digest mismatch raises an error.
    """
    archives = spark.read.schema("archive string").parquet(
        f"{input_dir}/{MANIFEST_NAME}"
    )
    return _read_captures(archives, f"{qualify_path(spark, input_dir)}/", with_payload)


def read_crawl(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read third-party ``*.warc.gz`` files under a directory or glob, like :func:`read_archives`.

    Only response and revisit records are returned; requests, metadata and other types are skipped.
    A directory without archives yields no rows. ``archive`` is a full URI and ``page_id`` is null.
    Payloads are not decoded. A revisit's digest or size is null if it declares no SHA-1 or length.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    archives = reader.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS archive"
    )
    return _read_captures(archives, "", with_payload)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for all records, resolving revisit payloads by digest."""
    responses = records.where("record_type = 'response'")
    payloads = responses.groupBy("payload_digest").agg(
        first("payload").alias("payload")
    )
    revisits = records.where("record_type = 'revisit'").drop("payload")
    resolved = responses.unionByName(
        join_dimension(revisits, payloads, "payload_digest")
    )
    return resolved.selectExpr("page_id", "url", "string(payload) AS html")


def parse_record(record: bytes, with_payload: bool = True) -> dict | None:
    """Parse one uncompressed response or revisit record; return None for any other type."""
    header_block, _, body = record.partition(DOUBLE_CRLF)
    headers = _fields(header_block)
    if (
        not header_block.startswith(b"WARC/1.")
        or body[int(headers["content-length"]) :] != DOUBLE_CRLF
    ):
        raise ValueError("a gzip member does not hold exactly one WARC record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    http_header_block = b""
    payload = body[: -len(DOUBLE_CRLF)]
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = payload.partition(DOUBLE_CRLF)
    digest = _parse_payload_sha1(headers)
    is_response = headers["warc-type"] == "response"
    if is_response:
        declared_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
        # Tools disagree on whether the digest of a chunked payload includes the chunk framing.
        if declared_digest not in (None, digest) and "transfer-encoding" not in _fields(
            http_header_block
        ):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its digest"
            )
    else:
        content_length = _fields(http_header_block).get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
    url = headers["warc-target-uri"]
    raw_ids = (headers.get(name) for name in ("page-id", "refers-to-page-id"))
    page_id, refers_to = (None if value is None else int(value) for value in raw_ids)
    return {
        "page_id": page_id,
        "url": url.strip("<>") if header_block.startswith(b"WARC/1.0") else url,
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response and with_payload else None,
    }


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow: percent-encode it and map ``s3a`` and ``s3n`` to ``s3``."""
    return quote(re.sub("^s3[an]:", "s3:", hadoop_uri), safe="%/:@[]")


def _parse_payload_sha1(headers: dict[str, str]) -> str | None:
    """Return the payload's SHA-1 in hex if the headers declare one in hex or Base32."""
    match = SHA1_DIGEST_PATTERN.fullmatch(headers.get("warc-payload-digest", ""))
    return match and (match[1] or base64.b32decode(match[2].upper()).hex()).lower()


def _read_captures(
    archives: DataFrame, uri_prefix: str, with_payload: bool
) -> DataFrame:
    """Read response and revisit records from each ``uri_prefix + archive`` file, one per task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            file_system, path = FileSystem.from_uri(to_arrow_uri(uri_prefix + name))
            with file_system.open_input_stream(path, None) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    if capture := parse_record(record, with_payload):
                        rows.append(
                            capture
                            | {"archive": name, "offset": offset, "length": length}
                        )
                        buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = archives.repartitionByRange(max(archives.count(), 1), "archive")
    return partitioned.mapInArrow(read_partition, RECORD_SCHEMA)


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, default_date: str
) -> DataFrame:
    """Return each page's payload, digest, ``capture`` and, for a revisit, the ``original`` capture.

    Only duplicated digests are joined back, so payloads are shuffled only if there are many of them.
    """
    fetched_at = (
        col("fetched_at") if ("fetched_at", "timestamp") in pages.dtypes else lit(None)
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    fetched_at_utc = timestamp_add("SECOND", unix_seconds(fetched_at), epoch)
    date = coalesce(
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(default_date)
    )
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit(DEFAULT_URL))
    page_id = col("page_id").cast("bigint").alias("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        struct(page_id, url.alias("url"), date.alias("date")).alias("capture"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    original = expr(
        "if(original.page_id <=> capture.page_id, NULL, original) AS original"
    )
    return join_dimension(records, materialize(originals), "digest", "left").select(
        *records.columns, original
    )


def _serialize_record(row: dict) -> bytes:
    capture = row["capture"]
    original = row["original"]
    payload = row["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, row["digest"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _escape_url(capture["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["digest"]).decode(),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, row["digest"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + DOUBLE_CRLF


def _make_record_id(capture: dict, digest: bytes) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + DOUBLE_CRLF


def _fields(header_block: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" ") for name, _, value in pairs}


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(READ_BUFFER_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length
