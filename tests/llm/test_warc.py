import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tastemill.llm import capture_index, queries, warc
from tests.llm.corpus import sort_rows, generate_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_rows,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


@given(st.lists(st.lists(st.integers(0, 30), max_size=12), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    merged = capture_index.loser_tree_merge([sorted(run) for run in runs])
    assert list(merged) == sorted(item for run in runs for item in run)


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    archive_dir = tmp_path / "with space"
    # The WARC-like payload and the URL with a line break are synthetic inputs to stress the parser.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀"
    pages = [(n, f"http://a.test/{n}", large_html) for n in (3, 9, 4, None)]
    pages += [
        (10, "http://b.test", small_html),
        (11, "http://b.test", small_html),
        (12, None, None),
    ]
    pages += [
        (13, "http://c.test/a b\r\nX: y", warc_like_html),
        (14, "", ""),
        (15, "ü", generate_text(1, 300_000)),
    ]
    pages += [(16, "http://d.test", "y" * 2000)] * 2
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["digest", "payload", "original", "fetched_at"], lit("other"))
    )
    warc.write_archives(pages_df.coalesce(2), str(archive_dir), max_archive_bytes=1500)
    records_df = warc.read_archives(spark, str(archive_dir))

    restored_df = warc.restore_pages(records_df).select("page_id", "html")
    assert collect_sorted_tuples(restored_df) == sort_rows(
        (page_id, html or "") for page_id, _, html in pages
    )
    rows = collect_rows(records_df)
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    revisits = {
        row["page_id"]: row["refers_to"]
        for row in rows
        if row["record_type"] == "revisit"
    }
    assert revisits == {3: 9, 4: 9, None: 9}
    urls = {row["page_id"]: row["url"] for row in rows}
    assert (urls[12], urls[13]) == ("about:blank", "http://c.test/a%20b%0D%0AX:%20y")
    assert len({row["archive"] for row in rows}) > 2
    original_record_id = next(row["record_id"] for row in rows if row["page_id"] == 9)
    for row in rows:
        payload = payloads[row["page_id"]]
        archive = (archive_dir / row["archive"]).read_bytes()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        record = gzip.decompress(archive[row["offset"] :][: row["length"]])
        assert warc.parse_record(record).items() <= row.items()
        assert (f"WARC-Refers-To: {original_record_id}".encode() in record) == (
            row["page_id"] in revisits
        )

    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))
    # Deliberately truncate one archive.
    truncated_path = archive_dir / rows[0]["archive"]
    truncated_path.write_bytes(truncated_path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        records_df.count()


def make_warc_record(
    record_type, day, block, *extra_headers, content="application/http;msgtype=response"
):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_type}-{day}>",
    ]
    lines += [
        f"WARC-Date: 2024-05-0{day}T00:00:00Z",
        f"Content-Type: {content}",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(warc.DOUBLE_CRLF.join([header, block, b""]))


def test_reads_and_indexes_third_party_warc_files(spark, tmp_path):
    # This crawl is synthetic, as is the digest mismatch at the end of the test.
    sha1 = hashlib.sha1(b"page").hexdigest()
    url_header = "WARC-Target-URI: <http://a.test/>"
    digest_header = f"WARC-Payload-Digest: SHA1:{sha1.upper()}"
    http_headers = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"
    chunked_body = b"4\r\npage\r\n0\r\n\r\n"
    chunked_response = (
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked_body
    )
    crawl_files = {
        "first.warc.gz": [
            make_warc_record(
                "warcinfo", 1, b"software: test", content="application/warc-fields"
            ),
            make_warc_record("request", 1, b"GET / HTTP/1.1\r\n\r\n", url_header),
            make_warc_record("revisit", 3, http_headers, url_header, digest_header),
            make_warc_record(
                "response", 1, http_headers + b"page", url_header, digest_header
            ),
        ],
        "later/a b+c 100%.warc.gz": [
            make_warc_record("response", 2, http_headers + b"page", url_header),
            make_warc_record(
                "response", 4, chunked_response, url_header, digest_header
            ),
            make_warc_record("revisit", 5, b"", url_header),
            make_warc_record("response", 6, b"page", url_header, content="text/plain"),
        ],
        "notes.txt": [b"no archive"],
    }
    (tmp_path / "later").mkdir()
    assert warc.read_crawl(spark, str(tmp_path)).isEmpty()
    for name, records in crawl_files.items():
        (tmp_path / name).write_bytes(b"".join(records))

    runs_df = capture_index.build_sorted_runs(warc.read_crawl(spark, str(tmp_path)))
    history_df = capture_index.build_capture_index(runs_df).filter(
        "url = 'http://a.test/'"
    )
    result_df = history_df.select(
        "capture_number", "record_type", "payload_bytes", "payload_digest"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "response", 4, sha1),
        (2, "response", 4, sha1),
        (3, "revisit", None, sha1),
        (4, "response", len(chunked_body), hashlib.sha1(chunked_body).hexdigest()),
        (5, "revisit", None, None),
        (6, "response", 4, sha1),
    ]

    (tmp_path / "bad.warc.gz").write_bytes(
        make_warc_record("response", 7, http_headers + b"x", url_header, digest_header)
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_crawl(spark, f"{tmp_path}/b*").count()


def test_converts_hadoop_uris_to_arrow_uris():
    assert (
        warc.to_arrow_uri("s3a://bucket/a%20b/é.warc.gz")
        == "s3://bucket/a%20b/%C3%A9.warc.gz"
    )
    assert warc.to_arrow_uri("hdfs://node:8020/s3a:/x") == "hdfs://node:8020/s3a:/x"


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@www.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/?": "org,example)/",
        "": ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )


def test_two_crawls_merge_into_sorted_capture_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(capture_index, "CAPTURES_PER_RANGE", 40)
    pages = [
        (
            n,
            f"http://{'hot' if n % 2 else n % 17}.test/",
            "<p>",
            datetime.fromtimestamp(t, UTC),
        )
        for n, t in enumerate(n * 7919 % 600 * 86_000 for n in range(600))
    ]
    runs = []
    for name, crawl_pages in (("first", pages[:250]), ("second", pages[250:])):
        pages_df = spark.createDataFrame(
            crawl_pages, f"{PAGES_SCHEMA}, fetched_at timestamp"
        )
        warc.write_archives(pages_df, str(tmp_path / name))
        runs.append(
            capture_index.build_sorted_runs(
                warc.read_archives(spark, str(tmp_path / name))
            )
        )
    index_df = capture_index.build_capture_index(runs[0].union(runs[1]))

    sorted_captures = sorted(
        (f"test,{url[7:-6]})/", f"{fetched_at:%Y%m%d%H%M%S}")
        for _, url, _, fetched_at in pages
    )
    url_keys = [key for key, _ in sorted_captures]
    expected = [
        (
            position,
            key,
            timestamp,
            position - url_keys.index(key) + 1,
            url_keys.count(key),
        )
        for position, (key, timestamp) in enumerate(sorted_captures)
    ]
    columns = ["position", "url_key", "timestamp", "capture_number", "n_captures"]
    assert collect_sorted_tuples(index_df.select(*columns)) == expected


def test_empty_input_returns_empty_index(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    runs_df = capture_index.build_sorted_runs(
        warc.read_archives(spark, str(tmp_path / "none"))
    )
    assert capture_index.build_capture_index(runs_df).isEmpty()


def test_report_matches_sql(spark, data_dir):
    expected = query_rows(data_dir, queries.ARCHIVED_PAYLOADS_SQL)
    report_df = queries.archived_captures(spark, data_dir).select(*expected[0])
    assert_same_rows(collect_rows(report_df), expected)
