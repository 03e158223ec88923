"""Predefined report queries for the corpus operators. Each takes a session and a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Where plain SQL can express a result, or the part of it that is fixed by definition, a DuckDB
reference query follows the function, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tastemill.llm import (
    capture_index,
    decontamination,
    licenses,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from tastemill.llm.license_templates import CORE_NAME_TEMPLATES
from tastemill.runtime import new_run_path

N_SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split used to evaluate accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark passages as completion tasks."""
    items = read_table(spark, data_dir, "benchmark")
    return items.selectExpr("item_id", "text AS question", "string(NULL) AS answer")


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the standard tokenizer, loaded from ``TOKENIZER_DIR`` by default."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.pack(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH)


def explode_chunks_with_checksums(sequences: DataFrame) -> DataFrame:
    """Return each document chunk's location, token ids and token id checksum."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.explode_chunks(sequences).select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and CRC, using 24 shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score(
        docs, toxicity.fit(docs, load_training_labels(spark, data_dir))
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "votes",
        "stems",
        "evidence",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and strongest match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, load_benchmark_items(spark, data_dir))
    return decontamination.summarize_contamination(docs, leaks)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's index position."""
    archive_dir = new_run_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    sorted_runs = capture_index.build_sorted_runs(
        warc.read_archives(spark, archive_dir, with_payload=False)
    )
    return capture_index.build_capture_index(sorted_runs).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_number", "n_captures"),
    )


ARCHIVED_PAYLOADS_SQL = """
WITH sized AS (
    SELECT page_id, strlen(ifnull(html, '')) AS payload_bytes,
        sha1(ifnull(html, '')) AS payload_digest, max(page_id) OVER (PARTITION BY html) AS stored
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < stored, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', stored, NULL) AS refers_to
FROM sized
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 2.
    """
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components.select("doc_id", hex_fingerprint, "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's location."""
    sequences = build_training_sequences(read_table(spark, data_dir, "documents"))
    return explode_chunks_with_checksums(sequences).drop("token_ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong-rule matches, plus all reported spans."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{rule.name}'))) AS n_{rule.name}"
        for rule in secret_scan.DETECTION_RULES
        if rule.strong
    )
    return secret_scan.collect_spans_per_document(
        docs, secret_scan.find_secrets(docs)
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('filter(spans, s -> s.strong)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(filter(spans, s -> s.linked))) AS n_linked",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document positions of the three core license names and all detected licenses."""
    license_matches = licenses.scan(read_table(spark, data_dir, "documents"))
    core_spans = F.filter(
        "spans", lambda span: span.template < len(CORE_NAME_TEMPLATES)
    )
    return license_matches.withColumn("core", core_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) AS n_base",
        "bigint(array_min(core.start)) AS first_word",
        "bigint(array_max(core.start)) AS last_word",
        "array_join(sort_array(array_distinct(core.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "ifnull(array_max(spans.score), 0D) AS score",
    )


CORE_LICENSE_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER own = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER own = 'public'
            AND lead(word, 2) OVER own = 'license' THEN 'gpl' END AS label
    FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    ifnull(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and the result's digest."""
    normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        *("doc_id", "n_words", "n_removed"),
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT *, if(place + 50 <= n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING), NULL) AS run
    FROM numbered
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    return quality.assess(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("failed_rules", ",").alias("failed_rules")),
    )
