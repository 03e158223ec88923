"""Detect benchmark items in training documents using BM25 retrieval and n-gram verification.

Items are indexed in 16-word segments. Each document is split into 32-word passages with 50%
overlap, so any copy of a segment is fully contained in one passage, and each passage is used as a
query. Case, punctuation and whitespace are ignored. The index is shipped to the executors, so
document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    ln,
    make_valid_utf8,
    min_by,
    size,
    struct,
    xxhash64,
)

from tastemill.functions.arrays import positions_within_runs
from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    select_texts_with_hash,
    join_findings,
    make_text_udf,
    sanitized_text,
)
from tastemill.llm.wand import WandIndex
from tastemill.llm.words import split_terms, window_hashes
from tastemill.operators.indexing import with_offsets
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize, create_local_df

SEGMENT_WORDS = 16
NGRAM_SIZE = 3
# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

LEAK_SCHEMA = (
    "item_id bigint, first_word bigint, bm25_share double, "
    "question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for leak detection.

    A passage retrieves every segment for which it scores at least ``min_bm25_share`` of that
    segment's BM25 score against itself. The overlap of a question or answer is the fraction of its
    words covered by trigrams found near that passage. An item has leaked if both overlaps reach
    ``min_overlap``, or if one reaches ``min_lone_overlap`` with at least ``min_lone_words`` words.

    Items shorter than ``min_item_words`` words are skipped because they match by chance. Each index
    shard holds about ``max_index_words`` words of items; every extra shard costs another scan.
    """

    min_bm25_share: float = 0.6
    min_overlap: float = 0.5
    min_lone_overlap: float = 0.8
    min_lone_words: int = 12
    min_item_words: int = 6
    max_index_words: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.min_bm25_share < 1 or self.min_item_words < NGRAM_SIZE:
            raise ValueError(
                f"need 0 < min_bm25_share < 1 and min_item_words >= {NGRAM_SIZE}"
            )


class BenchmarkMatcher:
    """Match texts against one index shard. Items are keyed by their first word's ``offset``."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, settings: DecontaminationConfig
    ):
        items = items.sort_by("offset")
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.words = items["words"].combine_chunks()
        self.n_question = items["n_question"]
        segments, segment_ids = np.unique(postings["segment"], return_inverse=True)
        self.vocabulary, term_ids = np.unique(postings["term"], return_inverse=True)
        self.item_of = np.searchsorted(items["offset"], segments, side="right") - 1
        weights = postings["weight"].to_numpy()
        self.index = WandIndex(
            segment_ids,
            term_ids,
            weights / np.bincount(segment_ids, weights)[segment_ids],
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return one ``LEAK_SCHEMA`` tuple per text and leaked item.

        Each tuple describes the item's highest-scoring verified passage.
        """
        words = split_terms(texts)
        hashes = words.hashes()
        vocab_idx = np.searchsorted(self.vocabulary, hashes) % len(self.vocabulary)
        terms = np.where(
            self.vocabulary[vocab_idx] == hashes, vocab_idx, self.index.no_term
        )
        terms = np.append(terms[words.codes], self.index.no_term).astype(np.int32)

        n_passages = np.maximum((words.counts - 1) // SEGMENT_WORDS, words.counts > 0)
        text_ids = np.arange(len(texts)).repeat(n_passages)
        starts = positions_within_runs(text_ids) * SEGMENT_WORDS
        positions = (words.edges[text_ids] + starts)[:, None] + np.arange(
            2 * SEGMENT_WORDS
        )
        positions[positions >= words.edges[text_ids + 1, None]] = -1
        passage_ids, segment_ids, scores = self.index.search(
            terms[positions], self.settings.min_bm25_share
        )

        best_leaks = [{} for _ in range(len(texts))]
        for hit in np.lexsort((passage_ids, -scores.round(9))):
            row = text_ids[passage_ids[hit]]
            start = starts[passage_ids[hit]]
            item = self.item_of[segment_ids[hit]]
            if item not in best_leaks[row]:
                item_hashes = self.words[item].values.to_numpy()
                text_codes = words.codes[words.edges[row] : words.edges[row + 1]]
                context = text_codes[
                    max(start - 2 * len(item_hashes), 0) : start
                    + 2 * (SEGMENT_WORDS + len(item_hashes))
                ]
                if overlaps := self._verify(
                    item_hashes, self.n_question[item].as_py(), hashes[context]
                ):
                    best_leaks[row][item] = (
                        self.item_ids[item],
                        start,
                        scores[hit],
                        *overlaps,
                    )
        return [list(leaks_by_item.values()) for leaks_by_item in best_leaks]

    def _verify(
        self, item_hashes: np.ndarray, n_question: int, context_hashes: np.ndarray
    ) -> list[float] | None:
        """Return the question and answer overlaps if they meet the leak thresholds, else None."""
        context_ngrams = set(window_hashes(context_hashes, NGRAM_SIZE).tolist())
        matched = [
            ngram in context_ngrams
            for ngram in window_hashes(item_hashes, NGRAM_SIZE).tolist()
        ]
        coverage_masks = np.split(
            np.convolve(matched, np.ones(NGRAM_SIZE)) > 0, [n_question]
        )
        overlaps = [float(mask.mean()) for mask in coverage_masks]
        settings = self.settings
        has_single_part_leak = any(
            overlap >= settings.min_lone_overlap
            and mask.sum() >= settings.min_lone_words
            for overlap, mask in zip(overlaps, coverage_masks)
        )
        return (
            overlaps
            if has_single_part_leak or min(overlaps) >= settings.min_overlap
            else None
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, text_hash`` and the ``LEAK_SCHEMA`` columns per document and leaked item.

    ``items`` has ``item_id, question, answer``. An item whose question or answer has no words is
    treated as a completion task: its first half is the question and its second half the answer.
    ``first_word`` is the start of the best verified passage, the earliest on ties.

    Texts are searched in full regardless of length. Null and empty texts match nothing, null ids
    are preserved, and duplicate documents are matched separately. Items with the same words are
    deduplicated, keeping the lowest id. Empty input produces an empty result.
    """
    texts = select_texts_with_hash(docs)
    shard_results = [
        materialize(
            texts.withColumn("leaks", leaks).select(*DOC_KEY_COLUMNS, inline("leaks"))
        )
        for leaks in _iter_leak_columns(items, settings)
    ]
    empty_df = create_local_df(
        docs.sparkSession, [], f"doc_id bigint, text_hash bigint, {LEAK_SCHEMA}"
    )
    return reduce(DataFrame.union, shard_results, empty_df)


def summarize_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the highest-overlap leak per row of ``docs``.

    Ties go to the lower ``item_id``. The leak columns are null for uncontaminated rows.
    """
    sort_key = struct(
        -col("question_overlap") - col("answer_overlap"), "item_id", "first_word"
    )
    per_document = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        min_by(struct(*leaks.drop(*DOC_KEY_COLUMNS).columns), sort_key).alias("leak"),
    )
    return join_findings(
        select_texts_with_hash(docs).drop("text"), per_document, "left"
    ).selectExpr(
        "doc.doc_id",
        "leak IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "leak.*",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving all columns.

    Rows are filtered without a shuffle. Each index shard scans only the rows that passed the
    previous one.
    """
    for shard_idx, leaks in enumerate(_iter_leak_columns(items, settings)):
        docs = (materialize(docs) if shard_idx else docs).filter(size(leaks) == 0)
    return docs


def _iter_leak_columns(
    items: DataFrame, settings: DecontaminationConfig
) -> Iterator[Column]:
    """Yield one column expression per index shard that finds its leaks in the ``text`` column."""
    sharded_items = _shard_items(items, settings)
    if shards := sorted(
        shard for (shard,) in sharded_items.select("shard").distinct().collect()
    ):
        tables = sharded_items, _build_bm25_postings(sharded_items)
        for shard in shards:
            shard_tables = (
                table.filter(col("shard") == shard).toArrow() for table in tables
            )
            leaks_udf = make_text_udf(
                BenchmarkMatcher(*shard_tables, settings).leaks,
                f"array<struct<{LEAK_SCHEMA}>>",
            )
            yield leaks_udf(sanitized_text())


def _hash_terms(texts: pa.Array) -> list[np.ndarray]:
    words = split_terms(texts)
    return np.split(words.hashes()[words.codes], words.edges[1:-1])


def _shard_items(items: DataFrame, settings: DecontaminationConfig) -> DataFrame:
    """Hash each item's words, deduplicate, and assign index shards by cumulative word offset."""
    hash_udf = make_text_udf(_hash_terms, "array<bigint>")
    hashed_cols = [
        hash_udf(coalesce(make_valid_utf8(name), lit(""))).alias(name)
        for name in ("question", "answer")
    ]
    tokenized = items.select(col("item_id").cast("bigint"), *hashed_cols).selectExpr(
        "item_id",
        "concat(question, answer) AS words",
        "size(words) AS n",
        "if(size(question) IN (0, n), n DIV 2, size(question)) AS n_question",
    )
    deduplicated = tokenized.groupBy("words", "n", "n_question").agg(
        F.min("item_id").alias("item_id")
    )
    eligible = materialize(deduplicated).filter(col("n") >= settings.min_item_words)
    with_sort_key = eligible.withColumn("draw", xxhash64("words", "n_question"))
    positioned = with_offsets(with_sort_key, ["draw"], "n", "offset")
    return materialize(
        positioned.selectExpr("*", f"offset DIV {settings.max_index_words} AS shard")
    )


def _build_bm25_postings(sharded_items: DataFrame) -> DataFrame:
    """Build ``shard, segment, term, weight`` postings, with BM25 statistics across all shards."""
    starts_expr = f"explode(sequence(0, n - 1, {SEGMENT_WORDS})) AS step"
    segments = sharded_items.selectExpr("*", starts_expr).selectExpr(
        "shard",
        f"least(step, greatest(n - {SEGMENT_WORDS}, 0)) AS start",
        "offset + start AS segment",
        f"slice(words, start + 1, {SEGMENT_WORDS}) AS terms",
        "size(terms) AS length",
    )
    n_segments, mean_length = segments.agg(count("*"), avg("length")).first()
    term_counts = segments.withColumn("term", explode("terms"))
    term_counts = term_counts.groupBy("shard", "segment", "length", "term").count()
    doc_freqs = term_counts.groupBy("term").agg(count("*").alias("frequency"))
    idf = ln((n_segments + 1) / (col("frequency") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / mean_length)
    weight = (idf * col("count") * (K1 + 1) / (col("count") + length_norm)).alias(
        "weight"
    )
    postings = join_dimension(term_counts, doc_freqs, "term").select(
        "shard", "segment", "term", weight
    )
    return materialize(postings)
