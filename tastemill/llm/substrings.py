"""Remove substrings duplicated from earlier documents, using de Bruijn graph compaction.

Every window of ``k`` words is an edge between its first and its last ``k - 1`` words, and a text is
a walk along these edges.

1. Compute each window's minimizer, the smallest hash among its shorter word n-grams, which does not
   depend on position. Only windows whose minimizer occurs in at least two documents become rows.
2. An edge is repeated if it occurs in at least two documents. Its source is its position in the
   earliest one.
3. Self-join the repeated edges on their nodes to find the junctions, where a walk enters or leaves.
   The non-branching path between two junctions is a unitig.
4. Join on each unitig's first edge to find all its occurrences. Unitigs that are contiguous in both
   the text and the source are merged into a span.
5. Verify each span against the words in the source, so edge hash collisions never remove text.

The ``place`` column is a word index plus an ``origin`` offset derived from the text hash, which
distinguishes different texts that share a ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    lead,
    min_by,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tastemill.functions.arrays import ranges
from tastemill.functions.buckets import hash_bucket
from tastemill.llm.documents import (
    to_utf8_bytes,
    select_texts_with_hash,
    map_chunks,
    make_text_udf,
)
from tastemill.llm.words import reduce_sliding_windows, split_words, window_hashes
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize, eager_shuffle_cleanup

WINDOW = 50
# Texts are smaller than 2 GiB, so word indices fit in this many bits.
WORD_BITS = 31
NO_ORIGIN = -1
SPANS_PER_PAGE = 4096

TEXT_KEY = ["doc_id", "origin"]
SPAN = "struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint>"
CUT_TEXT = f"n_words bigint, n_removed bigint, kept binary, spans array<{SPAN}>"


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text, spans`` per row, with duplicate substrings removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed, along
    with its trailing whitespace, if it is in a run of ``window`` words that also occurs in the input
    text of a document with a smaller id. The rest of the text is unchanged. ``spans`` lists the
    removed word ranges (0-based, end exclusive) and their positions in the source.

    Null texts are treated as empty, and texts are never truncated. Duplicates within one text or
    among rows with the same id are kept. Rows with a null id are neither modified nor used as a
    source. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # Non-nullable join keys let the last two joins with the texts reuse one shuffle.
    origin = shiftleft(shiftrightunsigned("text_hash", WORD_BITS + 2), WORD_BITS)
    origin = when(isnull("doc_id"), NO_ORIGIN).otherwise(origin).alias("origin")
    texts = select_texts_with_hash(docs).select(
        expr("ifnull(doc_id, 0) AS doc_id"), origin, "text"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        occurrences = materialize(_find_candidate_occurrences(texts, window))
        unitigs = materialize(compact(materialize(find_repeated_edges(occurrences))))
        spans = materialize(_spans(occurrences, unitigs, window))
    removal_result = make_text_udf(_remove_spans, CUT_TEXT)("text", "claims")
    return (
        texts.join(_with_source_digests(spans, texts), TEXT_KEY, "left")
        .withColumn("cut", removal_result)
        .selectExpr(
            f"if(origin = {NO_ORIGIN}, NULL, doc_id) AS doc_id",
            "cut.n_words",
            "cut.n_removed",
            "ifnull(string(cut.kept), text) AS text",
            "cut.spans",
        )
    )


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return ``edge, source_id, source, n_walks, one_way_in`` for edges found in multiple documents.

    ``occurrences`` has ``edge, doc_id, place`` and ``before``, a hash of the preceding word or 0.
    """
    edges = occurrences.groupBy("edge").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        min_by("place", "doc_id").alias("source"),
        count("*").alias("n_walks"),
        expr("min(before) = max(before) AND min(before) != 0 AS one_way_in"),
    )
    return edges.filter("last_id > source_id").drop("last_id")


def compact(edges: DataFrame) -> DataFrame:
    """Return ``edge, source_id, source, n_edges`` for each unitig, keyed by its first edge.

    Edges with consecutive source positions share a node. The node is internal to a unitig if the
    second edge is always preceded by the first, and the first is always followed by the second.
    """
    incoming_edges = edges.selectExpr(
        "source_id", "source + 1 AS source", "n_walks AS n_arriving"
    )
    nodes = edges.join(incoming_edges, ["source_id", "source"], "full")
    junctions = nodes.filter("NOT ifnull(one_way_in AND n_walks = n_arriving, false)")
    next_junction = lead("source").over(
        Window.partitionBy("source_id").orderBy("source")
    )
    paths = junctions.withColumn("n_edges", next_junction - col("source"))
    return paths.filter("edge IS NOT NULL").select(
        "edge", "source_id", "source", "n_edges"
    )


def _origin_expr(place: str) -> str:
    return f"shiftleft(shiftright({place}, {WORD_BITS}), {WORD_BITS}) AS origin"


def _find_candidate_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return every edge occurrence whose minimizer also appears in another document."""
    ngram_size = (window + 2) // 3

    def find_minimizer_runs(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        ngram_hashes = window_hashes(words.hashes()[words.codes], ngram_size)
        counts = np.maximum(words.counts - window + 1, 0)
        window_starts = ranges(words.edges[:-1], counts)
        text_idx = np.arange(len(counts)).repeat(counts)
        minimizers = reduce_sliding_windows(
            ngram_hashes, window - ngram_size + 1, np.minimum
        )[window_starts]
        run_starts = np.flatnonzero(
            np.diff(minimizers, prepend=0) | np.diff(text_idx, prepend=-1)
        )
        position_offsets = chunk["origin"].to_numpy() - words.edges[:-1]
        return {
            "minimizer": minimizers[run_starts],
            "doc_id": chunk["doc_id"].take(text_idx[run_starts]),
            "place": window_starts[run_starts] + position_offsets[text_idx[run_starts]],
            "n_edges": np.diff(run_starts, append=len(window_starts)),
        }

    def expand_runs(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk["text"])
        runs = chunk["stretches"]
        hashes = words.hashes()[words.codes]
        starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
        text_idx = (
            np.arange(len(runs)).repeat(runs.value_lengths().to_numpy()).repeat(counts)
        )
        positions = ranges(starts, counts)
        word_idx = positions % (1 << WORD_BITS)
        window_starts = words.edges[text_idx] + word_idx
        return {
            "edge": window_hashes(hashes, window)[window_starts],
            "doc_id": chunk["doc_id"].take(text_idx),
            "place": positions,
            "before": np.where(
                word_idx > 0, hashes[window_starts - 1].astype(np.int32) | 1, 0
            ),
        }

    texts_with_id = texts.filter(col("origin") != NO_ORIGIN)
    schema = "minimizer bigint, doc_id bigint, place bigint, n_edges bigint"
    minimizer_runs = materialize(map_chunks(texts_with_id, find_minimizer_runs, schema))
    minimizer_flags = minimizer_runs.groupBy("minimizer").agg(
        expr("min(doc_id) < max(doc_id) AS shared")
    )
    shared_runs = (
        join_dimension(
            minimizer_runs, minimizer_flags.filter("shared"), "minimizer", "left_semi"
        )
        .groupBy("doc_id", expr(_origin_expr("place")))
        .agg(sort_array(collect_set(struct("place", "n_edges"))).alias("stretches"))
    )
    candidates = texts_with_id.join(materialize(shared_runs), TEXT_KEY)
    return map_chunks(
        candidates, expand_runs, "edge bigint, doc_id bigint, place bigint, before int"
    )


def _spans(occurrences: DataFrame, unitigs: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, place, length, source_id, source`` for each maximal chain of unitigs."""
    alignment_keys = ["doc_id", "source_id", "shift"]
    cumulative_edges = F.sum("n_edges").over(
        Window.partitionBy(*alignment_keys).orderBy("place")
    )
    return (
        join_dimension(occurrences, unitigs, "edge")
        .filter("doc_id > source_id")
        .selectExpr(
            "doc_id", "source_id", "source - place AS shift", "place", "n_edges"
        )
        .repartition("doc_id")
        .distinct()
        .withColumn("skipped", col("place") + col("n_edges") - cumulative_edges)
        .groupBy(*alignment_keys, "skipped")
        .agg(
            F.min("place").alias("place"),
            (F.sum("n_edges") + window - 1).alias("length"),
        )
        .selectExpr("doc_id", "place", "length", "source_id", "place + shift AS source")
    )


def _with_source_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each text's candidate spans into ``claims``, with a digest of their source words.

    To limit skew, a source referenced by many distinct spans is paged across multiple tasks.
    """

    def compute_digests(chunk: pa.RecordBatch) -> dict:
        requested_spans, digests = chunk["asked"], []
        for text, text_spans in zip(to_utf8_bytes(chunk["text"]), requested_spans):
            words = text.split()
            for source, length in zip(
                *(field.to_pylist() for field in text_spans.values.flatten())
            ):
                digests.append(_hash_span(words, source % (1 << WORD_BITS), length))
        row_idx = np.arange(len(requested_spans)).repeat(
            requested_spans.value_lengths().to_numpy()
        )
        source, length = requested_spans.flatten().flatten()
        source_id = chunk["doc_id"].take(row_idx)
        return {
            "source_id": source_id,
            "source": source,
            "length": length,
            "digest": digests,
        }

    join_keys = ["source_id", "source", "length"]
    source_spans = spans.select(*join_keys).distinct()
    page_counts = source_spans.groupBy("source_id").agg(
        ceil(count("*") / SPANS_PER_PAGE).alias("pages")
    )
    page = hash_bucket(col("pages"), "source", "length").alias("page")
    paged_spans = (
        join_dimension(source_spans, page_counts, "source_id")
        .groupBy(col("source_id").alias("doc_id"), expr(_origin_expr("source")), page)
        .agg(collect_list(struct("source", "length")).alias("asked"))
    )
    schema = "source_id bigint, source bigint, length bigint, digest binary"
    source_digests = map_chunks(
        paged_spans.join(texts, TEXT_KEY), compute_digests, schema
    )
    candidate_span = struct("place", "length", "source_id", "source", "digest")
    return (
        join_dimension(spans, source_digests, join_keys)
        .groupBy("doc_id", expr(_origin_expr("place")))
        .agg(sort_array(collect_list(candidate_span)).alias("claims"))
    )


def _hash_span(words: list[bytes], start: int, length: int) -> bytes:
    return xxh3_128_digest(b" ".join(words[start : start + length]))


def _iter_verified_spans(
    words: list[bytes], claims: pa.StructArray
) -> Iterator[tuple[int, int, int, int]]:
    unique_spans = dict.fromkeys(
        zip(*(field.to_pylist() for field in claims.flatten()))
    )
    for position, length, source_id, source, digest in unique_spans:
        start = position % (1 << WORD_BITS)
        if _hash_span(words, start, length) == digest:
            yield start, start + length, source_id, source % (1 << WORD_BITS)


def _remove_spans(texts: pa.Array, claims: pa.Array) -> list[tuple]:
    """Remove verified spans and return one ``CUT_TEXT`` row per text; ``kept`` is null if unchanged."""
    results = []
    for text, candidate_spans in zip(to_utf8_bytes(texts), claims):
        words = text.split()
        spans = (
            list(_iter_verified_spans(words, candidate_spans.values))
            if candidate_spans.is_valid
            else []
        )
        if not spans:
            results.append((len(words), 0, None, spans))
            continue
        # Index 0 represents the whitespace before the first word.
        is_removed = np.zeros(len(words) + 1, bool)
        for start, end, *_ in spans:
            is_removed[start + 1 : end + 1] = True
        text_bytes = np.frombuffer(text, np.uint8)
        is_space = (text_bytes == 32) | ((text_bytes >= 9) & (text_bytes <= 13))
        byte_to_word = np.cumsum(~is_space & np.append(True, is_space[:-1]))
        results.append(
            (
                len(words),
                is_removed.sum(),
                text_bytes[~is_removed[byte_to_word]].tobytes(),
                spans,
            )
        )
    return results
