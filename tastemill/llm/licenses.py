"""Detect license names and notices by diagonal voting, using only Spark SQL expressions.

Document and template word trigrams are joined on their hash. Each match votes for a diagonal (text
position minus template position), so a copy of a template concentrates its votes on one diagonal.
Insertions and deletions shift later matches to a neighboring diagonal, so nearby diagonals are
merged into a band. Each band is then verified by comparing its words with the template's, in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_BROADCAST_ENTRIES,
    select_texts_with_hash,
)
from tastemill.llm.license_templates import TEMPLATES, LicenseTemplate
from tastemill.runtime import materialize, create_local_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Templates with fewer words are treated as license names and require an exact match.
NOTICE_WORDS = 12
MAX_DRIFT = 8
MIN_SCORE = 0.7


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id, n_words, spans`` for every row, scanning the texts once.

    Words are runs of ASCII alphanumerics and non-ASCII characters; only A to Z are lowercased. Each
    span has ``start, end`` (zero-based word offsets, end exclusive), ``template`` (its index),
    ``label`` and ``score``. The score is the number of template words matched in order, divided by
    the greater of the template and span lengths. Notices must score at least ``min_score``, and
    names must score 1.

    Spans are sorted by start, end and template, and spans of different templates may overlap. Texts
    are never truncated; null and empty texts have no words and no spans. Null ids are preserved,
    duplicate rows produce duplicate results, and empty input returns no rows.
    """
    matches = materialize(
        _find_ngram_matches(docs, _build_template_ngrams(docs.sparkSession, templates))
    )
    spans = _verify(
        _aggregate_diagonal_bands(matches.filter("template IS NOT NULL")), min_score
    )
    span = struct("start", "end", "template", "label", "score")
    spans_by_doc = spans.groupBy("document").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return (
        matches.filter("opens_text")
        .join(spans_by_doc, "document", "left")
        .selectExpr(
            "document.doc_id", "bigint(n_words) n_words", "ifnull(spans, array()) spans"
        )
    )


def _tokenize() -> Column:
    """Split ``text`` into words, inside a generator so Spark evaluates the split only once."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    return explode(array(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0))).alias(
        "words"
    )


def _ngram_hash() -> Column:
    """Hash the n-gram of ``size`` words starting at position ``place``."""
    words = [
        expr(f"if(size > {offset}, get(words, place + {offset}), NULL)")
        for offset in range(NGRAM_SIZE)
    ]
    return xxhash64("size", *words).alias("hash")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    return materialize(
        create_local_df(spark, rows, "template int, label string, text string")
        .select("template", "label", _tokenize())
        .selectExpr(
            "*", "size(words) AS length", f"least(length, {NGRAM_SIZE}) AS size"
        )
        .filter("length > 0")
        .withColumn("place", expr("explode(sequence(0, length - size))"))
        .select(
            *("template", "label", "length", "size", _ngram_hash()),
            col("place").alias("source"),
            expr("slice(words, place + 1, size) AS expected"),
        )
    )


def _find_ngram_matches(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return a row per template n-gram match, with one row per text flagged ``opens_text``.

    The flagged row is emitted even if the text has no matches.
    """
    counts_by_size = dict(template_ngrams.groupBy("size").count().collect())
    sizes = sorted(counts_by_size) or [NGRAM_SIZE]
    posting = struct("template", "label", "length", "source", "expected")
    ngram_index = template_ngrams.groupBy("hash").agg(
        collect_list(posting).alias("places")
    )
    if sum(counts_by_size.values()) <= MAX_BROADCAST_ENTRIES:
        ngram_index = broadcast(ngram_index)
    is_first_ngram = f"ifnull(place, 0) = 0 AND size = {sizes[0]}"
    return (
        select_texts_with_hash(docs)
        .select(*DOC_KEY_COLUMNS, _tokenize())
        .select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("size", explode(lit(sizes)))
        .select(
            *(
                *DOC_KEY_COLUMNS,
                "place",
                "size",
                F.size("words").alias("n_words"),
                _ngram_hash(),
            ),
            *(
                expr(f"get(words, place + {offset}) AS word_{offset}")
                for offset in range(NGRAM_SIZE)
            ),
        )
        .join(ngram_index, "hash", "left")
        .filter(f"places IS NOT NULL OR {is_first_ngram}")
        .select("*", posexplode_outer("places"))
        .select(
            *(
                struct(*DOC_KEY_COLUMNS).alias("document"),
                "n_words",
                "place",
                "size",
                "col.*",
            ),
            F.slice(
                array(*(f"word_{offset}" for offset in range(NGRAM_SIZE))), 1, "size"
            ).alias("seen"),
            expr(f"{is_first_ngram} AND ifnull(pos, 0) = 0 AS opens_text"),
        )
    )


def _aggregate_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Group votes into bands of nearby diagonals. Only matches are shuffled, keyed by document."""
    group_keys = ["document", "template", "label", "length", "size"]
    vote = struct("place", "source", expr("seen = expected AS equal"))
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    max_drift = expr(
        f"if(length < {NOTICE_WORDS}, 0, least(length DIV 4, {MAX_DRIFT}))"
    )
    return (
        matches.repartition("document")
        .groupBy(*group_keys, expr("place - source AS diagonal"))
        .agg(collect_set(vote).alias("votes"))
        .withColumn(
            "apart", col("diagonal") - lag("diagonal").over(diagonal_window) > max_drift
        )
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verify(bands: DataFrame, min_score: float) -> DataFrame:
    """Score and filter bands by chaining exact matches that advance in both text and template."""
    size = col("size")

    def build_chain(
        start: Column, end: Column, template_end: Column, covered: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "reached": template_end,
            "covered": covered,
        }
        return struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        end = vote.place + size
        template_end = vote.source + size
        gain = least(size, end - acc.end, template_end - acc.reached)
        extended = build_chain(
            coalesce(acc.start, vote.place), end, template_end, acc.covered + gain
        )
        return when(vote.equal & (gain > 0), extended).otherwise(acc)

    threshold = when(col("length") < NOTICE_WORDS, 1.0).otherwise(min_score)
    chain = aggregate(
        sort_array("votes"), build_chain(*map(lit, (None, 0, 0, 0))), extend_chain
    )
    return (
        bands.filter(F.size("votes") * size >= threshold * col("length"))
        .select("document", "template", "label", "length", inline(array(chain)))
        .withColumn("score", expr("covered / greatest(length, end - start)"))
        .filter(col("score") >= threshold)
    )
