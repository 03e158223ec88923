"""Quality filters with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a
wiki. Each signal therefore gets per-group outlier thresholds (Tukey fences), based on quartiles
from quantile sketches. Unlike a percentile cutoff, these reject nothing in a group without outliers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from tastemill.llm import sketches
from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    to_utf8_bytes,
    select_texts_with_hash,
    join_findings,
    make_text_udf,
)
from tastemill.runtime import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha()).translate(
    None, WHITESPACE
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of ``COUNT_COLUMNS`` that flags a text when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the interquartile range (IQR), which would otherwise be 0 for
    a signal that is absent from most texts.
    """

    name: str
    ratio: str
    min_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.75, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    QualitySignal("repeated_words", "n_repeat_words / n_words", 0.06),
    QualitySignal("upper_case", "n_upper_words / n_words", 0.08),
    QualitySignal("letterless", "n_letterless_words / n_words", 0.06),
)


@dataclass(frozen=True)
class QualityConfig:
    """Outlier threshold settings. ``reach`` is the IQR multiplier; 3 is Tukey's "far out".

    A group with fewer than ``min_documents`` distinct texts falls back to the merged sketch for its
    language, and a language with fewer falls back to the corpus-wide sketch.
    """

    reach: float = 3.0
    min_documents: int = 100
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS


def compute_text_stats(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for a UTF-8 text, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any 5-gram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    n_repeat_words = 0
    if len(set(ngrams)) < len(ngrams):
        is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), int) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(REPEAT_WINDOW))
        )
    return (
        len(words),
        len(text.translate(None, WHITESPACE + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        sum(map(bytes.isupper, words)),
        len(words) - len(text.translate(None, NON_LETTERS).split()),
    )


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text_hash, group`` (``lang, source``), ``COUNT_COLUMNS`` and ``base_failed``."""

    def compute_batch_stats(texts: pa.Array) -> list[tuple]:
        return list(map(compute_text_stats, to_utf8_bytes(texts)))

    stats_udf = make_text_udf(
        compute_batch_stats, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    texts_df = select_texts_with_hash(docs, struct("lang", "source").alias("group"))
    stats_df = texts_df.withColumn("counts", stats_udf("text")).select(
        *DOC_KEY_COLUMNS, "group", "counts.*"
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return stats_df.withColumn("base_failed", expr(base_failed_expr))


def build_signal_sketches(
    stats_df: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal`` from texts that pass the base rules.

    Texts are deduplicated within each group so that heavy duplication cannot skew the quartiles.
    """
    signal_map = create_map(
        *(col for s in config.signals for col in (lit(s.name), _signal_ratio(s)))
    )
    distinct_df = stats_df.filter("NOT base_failed").drop("doc_id").distinct()
    long_df = distinct_df.select("group", explode(signal_map).alias("signal", "value"))
    return sketches.build_sketches(long_df, ["group", "signal"], "value")


def compute_thresholds(
    group_sketches: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``group`` and ``fences``, a map from signal to its ``low`` and ``high`` thresholds."""
    group_sketches = group_sketches.withColumn("language", struct("group.lang"))

    def estimate_quartiles(keys: list[str], alias: str, min_count: int) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(group_sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return estimates.select(
            *keys, when(F.col("n") >= min_count, struct("q1", "q3")).alias(alias)
        )

    def lookup_signal_field(field: str) -> Column:
        pairs = ((lit(s.name), lit(getattr(s, field))) for s in config.signals)
        return create_map(*(col for pair in pairs for col in pair))[F.col("signal")]

    quartiles = coalesce("of_group", "of_language", "of_corpus")
    margin = config.reach * greatest(
        quartiles.q3 - quartiles.q1, lookup_signal_field("min_spread")
    )
    low = when(lookup_signal_field("two_sided"), quartiles.q1 - margin).otherwise(0.0)
    threshold_entry = struct(
        "signal", struct(low.alias("low"), (quartiles.q3 + margin).alias("high"))
    )
    language_quartiles = estimate_quartiles(
        ["language", "signal"], "of_language", config.min_documents
    )
    return (
        estimate_quartiles(
            ["language", "signal", "group"], "of_group", config.min_documents
        )
        .join(language_quartiles, ["language", "signal"])
        .join(broadcast(estimate_quartiles(["signal"], "of_corpus", 0)), "signal")
        .groupBy("group")
        .agg(map_from_entries(collect_list(threshold_entry)).alias("fences"))
    )


def assess(docs: DataFrame, config: QualityConfig = QualityConfig()) -> DataFrame:
    """Return stats, ``failed_rules`` and ``kept`` for every row of ``doc_id, text, lang, source``.

    Texts with fewer than 10 words or over 20% repeated words fail the base rules, as do null and
    empty texts. Any other text, regardless of length, is kept unless a signal falls outside its
    group's thresholds (bounds are inclusive). A null language or source is a regular grouping value.
    Null ids are preserved, duplicate rows produce duplicate results, and empty input returns no rows.
    """
    stats_df = materialize(compute_document_stats(docs))
    thresholds_df = materialize(
        compute_thresholds(materialize(build_signal_sketches(stats_df, config)), config)
    )

    def flag_violation(signal: QualitySignal) -> Column:
        bounds = F.col("fences")[signal.name]
        return when(
            ~_signal_ratio(signal).between(bounds.low, bounds.high), signal.name
        )

    failed_rules = array_compact(array(*map(flag_violation, config.signals))).alias(
        "failed_rules"
    )
    assessed_df = stats_df.join(thresholds_df, "group", "left").select(
        *stats_df.columns, failed_rules
    )
    return assessed_df.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass :func:`assess`, preserving all input columns."""
    rejected_df = assess(docs, config).filter("NOT kept").select(*DOC_KEY_COLUMNS)
    return join_findings(docs, rejected_df, "left_anti")


def _signal_ratio(signal: QualitySignal) -> Column:
    return when(F.col("n_words") > 0, expr(signal.ratio))
