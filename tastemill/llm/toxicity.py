"""Toxicity scoring by weighted k-nearest-neighbor voting on exact TF-IDF cosine similarity.

With a full vocabulary, a text's neighbors would match its language and topic rather than its tone.
Feature selection therefore keeps only word stems that are far more frequent in toxic examples than
in clean ones. All other words map to a single out-of-vocabulary term, so one insult in a long text
carries little weight.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    first,
    lit,
    ln,
    substring,
    xxhash64,
)

from tastemill.llm.cosine_index import CosineIndex
from tastemill.llm.documents import (
    select_texts_with_hash,
    map_chunks,
    make_text_udf,
    sanitized_text,
)
from tastemill.llm.words import split_terms
from tastemill.operators.indexing import with_offsets
from tastemill.runtime import materialize, repartition_for_compute

logger = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7
# Stems are prefixes of these lengths, taken from a word with a trailing space appended.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 32)
# Added to the cosine distance before inverting it, so an identical vector gets a finite weight.
NEAREST_DISTANCE = 0.05
# Prior slope and intercept for Platt scaling.
DEFAULT_PLATT_PARAMS = (8.0, -4.0)

EVIDENCE_TYPE = "array<struct<example_id: bigint, cosine: double, toxic_share: double, weight: double>>"
ASSESSMENT_SCHEMA = (
    f"score double, votes double, stems array<string>, evidence {EVIDENCE_TYPE}"
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for fitting a toxicity model.

    Fitting samples at most ``max_examples`` labelled rows by id hash and indexes as many as fit in
    ``max_postings`` postings. These limits and ``max_stems`` bound the memory used by each task. A
    stem needs a G statistic of at least ``min_significance`` (24 is p < 1e-6) and must be at least
    ``min_lift`` times as frequent in toxic examples as in clean ones.
    """

    neighbors: int = 7
    max_examples: int = 30_000
    max_postings: int = 1_000_000
    max_stems: int = 20_000
    min_significance: float = 24.0
    min_lift: float = 8.0


@dataclass(frozen=True)
class Vocabulary:
    """A prefix-free set of stems. The term id after the last stem is the out-of-vocabulary term."""

    stems: pa.Array
    idf: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.stems) + 1

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, term id, count) arrays, sorted by text and term."""
        words = split_terms(texts)
        padded_words = pc.binary_join_element_wise(
            words.distinct.cast(pa.string()), "", " "
        )
        prefixes = (
            pc.utf8_slice_codeunits(padded_words, 0, length) for length in STEM_LENGTHS
        )
        term_ids = pc.coalesce(
            *(pc.index_in(prefix, self.stems) for prefix in prefixes)
        )
        term_ids = term_ids.fill_null(len(self.stems)).to_numpy()
        flat_indices, counts = np.unique_counts(
            words.owners() * self.size + term_ids[words.codes]
        )
        return *np.divmod(flat_indices, self.size), counts

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's term ids and L2-normalized TF-IDF weights."""
        text_idx, term_ids, counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(text_idx, weights**2))[text_idx]
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return [
            (term_ids[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier. Identical vectors share one index entry and its ``(clean, toxic)`` counts."""

    vocabulary: Vocabulary
    index: CosineIndex
    example_ids: np.ndarray
    tallies: np.ndarray
    neighbors: int
    curve: tuple[float, float] = DEFAULT_PLATT_PARAMS

    def vote(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        leave_out: tuple[int, int] | None = None,
    ) -> tuple[float, list[tuple]]:
        """Return the toxic fraction of the distance-weighted votes, and the neighbors that voted.

        Entries fill the neighbor slots nearest first, and an entry's examples share the slots that
        remain. ``leave_out`` is the ``(entry, label)`` of one example to exclude from the vote.
        """
        entries, cosines = self.index.nearest(
            terms, weights, self.neighbors + bool(leave_out)
        )
        label_counts = self.tallies[entries]
        if leave_out:
            label_counts[entries == leave_out[0], leave_out[1]] -= 1
        n_examples = label_counts.sum(axis=1)
        n_slots = np.diff(np.minimum(n_examples.cumsum(), self.neighbors), prepend=0)
        entries, cosines, n_toxic, n_examples, n_slots = (
            values[n_slots > 0]
            for values in (entries, cosines, label_counts[:, 1], n_examples, n_slots)
        )
        votes = n_slots / (1 - cosines + NEAREST_DISTANCE)
        votes = votes / votes.sum()
        toxic_shares = n_toxic / n_examples
        evidence = (self.example_ids[entries], cosines, toxic_shares, votes)
        return float(votes @ toxic_shares), list(
            zip(*(column.tolist() for column in evidence))
        )

    def assess(self, texts: pa.Array) -> list[tuple]:
        """Return one ``ASSESSMENT_SCHEMA`` row per text, searching each distinct vector only once."""
        cache, assessments = {}, []
        for terms, weights in self.vocabulary.vectors(texts):
            key = terms.tobytes(), weights.tobytes()
            if key not in cache:
                votes, evidence = self.vote(terms, weights)
                stems = self.vocabulary.stems.take(
                    terms[terms < len(self.vocabulary.stems)]
                )
                cache[key] = (
                    _logistic(self.curve, votes),
                    votes,
                    stems.to_pylist(),
                    evidence,
                )
            assessments.append(cache[key])
        return assessments

    def verdict(self) -> Column:
        """Return an ``ASSESSMENT_SCHEMA`` struct column computed from the ``text`` column."""
        return make_text_udf(self.assess, ASSESSMENT_SCHEMA)(sanitized_text())


def fit(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Document frequencies are computed over all ``docs``. Labels that are null, have a null id or
    match no document are ignored. An id with both labels is toxic, and duplicate texts count once
    per label. If there are too few toxic examples to select a stem, a warning is logged and all
    texts with words get the same score. With no toxic examples at all, that score is low.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    vocabulary = _with_idf(Vocabulary(_select_stems(examples, config)), docs)
    if not len(vocabulary.stems):
        logger.warning(
            "the labels single out no toxic stem, so scores cannot tell texts apart"
        )
    entries = _build_index_entries(examples, vocabulary, config.max_postings)
    terms, weights = (entries[name].combine_chunks() for name in ("terms", "weights"))
    flat_columns = (terms.value_lengths(), terms.flatten(), weights.flatten())
    index = CosineIndex(
        *(column.to_numpy() for column in flat_columns), vocabulary.size
    )
    label_counts = np.column_stack([entries["n_clean"], entries["n_toxic"]])
    model = ToxicityModel(
        vocabulary,
        index,
        entries["example_id"].to_numpy(),
        label_counts,
        config.neighbors,
    )
    numbered_entries = entries.append_column("entry", [np.arange(entries.num_rows)])
    return replace(
        model,
        curve=_calibrate(model, docs.sparkSession.createDataFrame(numbered_entries)),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, votes, stems, evidence`` for every row, without a shuffle.

    ``score`` estimates the probability that the whole text is toxic. ``evidence`` lists the voting
    examples, nearest first, with ties broken by the fixed index order. Texts that are null or have
    no words have no neighbors and get the score for zero toxic votes. Rows with null or duplicate
    ids are scored normally, and empty input returns no rows.
    """
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score` is below ``threshold``, preserving all columns."""
    return docs.filter(model.verdict()["score"] < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    grouped = (
        select_texts_with_hash(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text_hash", "toxic")
    )
    return materialize(
        grouped.agg(F.min("doc_id").alias("doc_id"), first("text").alias("text"))
    )


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = split_terms(chunk["text"])
    vocab_size = len(words.distinct)
    text_idx, word_ids = np.divmod(
        np.unique_counts(words.owners() * vocab_size + words.codes).values, vocab_size
    )
    toxic_counts = np.bincount(
        word_ids[chunk["toxic"].to_numpy()[text_idx] == 1], minlength=vocab_size
    )
    return {
        "word": words.distinct,
        "toxic": toxic_counts,
        "clean": np.bincount(word_ids) - toxic_counts,
    }


def _select_stems(examples: DataFrame, config: ToxicityConfig) -> pa.Array:
    """Select the most significant stems. Words count once per example, so repetition has no effect."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = map_chunks(
        examples, _count_words, "word string, toxic bigint, clean bigint"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
    toxic_total, clean_total = word_counts.agg(*sum_exprs).first()
    if not (toxic_total and clean_total):
        return pa.array([], pa.string())

    def g_test_term(col_name: str, total: int) -> Column:
        expected = (col("toxic") + col("clean")) * (total / (toxic_total + clean_total))
        return coalesce(2 * col(col_name) * ln(col(col_name) / expected), lit(0.0))

    prefix_cols = [
        substring(concat("word", lit(" ")), 1, length) for length in STEM_LENGTHS
    ]
    ranked_stems = (
        word_counts.withColumn("stem", explode(array_distinct(array(*prefix_cols))))
        .groupBy("stem")
        .agg(*sum_exprs)
        .withColumn(
            "g", g_test_term("toxic", toxic_total) + g_test_term("clean", clean_total)
        )
        .filter(
            col("toxic") / toxic_total >= config.min_lift * col("clean") / clean_total
        )
        .filter(col("g") >= config.min_significance)
        .orderBy(desc("g"), F.length("stem").desc(), "stem")
    )
    selected_stems, selected_prefixes = set(), set()
    for (stem,) in ranked_stems.select("stem").take(config.max_stems):
        prefixes = {stem[:length] for length in STEM_LENGTHS}
        if stem not in selected_prefixes and selected_stems.isdisjoint(prefixes):
            selected_stems.add(stem)
            selected_prefixes |= prefixes
    return pa.array(sorted(selected_stems), pa.string())


def _with_idf(vocabulary: Vocabulary, docs: DataFrame) -> Vocabulary:
    def count_docs_per_term(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(("term", "n"), np.unique_counts(vocabulary.counts(chunk["text"])[1]))
        )

    partial_counts = map_chunks(
        docs.select(sanitized_text()), count_docs_per_term, "term bigint, n bigint"
    )
    doc_frequency = np.zeros(vocabulary.size)
    for term, total in partial_counts.groupBy("term").sum("n").collect():
        doc_frequency[term] = total
    return replace(vocabulary, idf=1 + np.log((1 + docs.count()) / (1 + doc_frequency)))


def _build_index_entries(
    examples: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> pa.Table:
    """Return the distinct example vectors, sorted by their highest-weighted term."""
    vectorize_udf = make_text_udf(
        vocabulary.vectors, "terms array<bigint>, weights array<double>"
    )
    entries = (
        examples.withColumn("vector", vectorize_udf("text"))
        .groupBy("vector.terms", "vector.weights")
        .agg(
            F.min("doc_id").alias("example_id"),
            expr("count_if(toxic = 0) AS n_clean"),
            expr("count_if(toxic = 1) AS n_toxic"),
        )
        .selectExpr("*", "xxhash64(example_id, weights) AS draw", "size(terms) AS size")
    )
    return (
        with_offsets(entries, ["draw"], "size", "before")
        .filter(f"size > 0 AND before + size <= {max_postings}")
        .selectExpr(
            "*", "terms[array_position(weights, array_max(weights)) - 1] AS heaviest"
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("heaviest", "size", "draw")])
    )


def _calibrate(model: ToxicityModel, entries: DataFrame) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on the examples' leave-one-out votes."""

    def vote_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = []
            for row in batch.to_pylist():
                vector = np.array(row["terms"]), np.array(row["weights"])
                for label, n in enumerate((row["n_clean"], row["n_toxic"])):
                    if n:
                        votes, _ = model.vote(*vector, leave_out=(row["entry"], label))
                        outcomes.append(
                            {"votes": round(votes, 2), "toxic": label, "n": n}
                        )
            yield pa.RecordBatch.from_pylist(outcomes)

    outcomes_df = repartition_for_compute(entries, "entry").mapInArrow(
        vote_leave_one_out, "votes double, toxic bigint, n bigint"
    )
    bins = sorted(outcomes_df.groupBy("votes", "toxic").sum("n").collect())
    votes, labels, n = np.array(bins, float).reshape(-1, 3).T
    targets = np.where(labels, 1 - 1 / (n @ labels + 2), 1 / (n @ (1 - labels) + 2))
    features = np.stack([votes, np.ones(len(votes))])
    params = np.array(DEFAULT_PLATT_PARAMS)
    l2_penalty = 0.1
    for _ in range(100):
        probs = _logistic(params, votes)
        gradient = features @ (n * (probs - targets)) + l2_penalty * (
            params - DEFAULT_PLATT_PARAMS
        )
        hessian = (
            features * n * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _logistic(
    params: tuple[float, float], votes: np.ndarray | float
) -> np.ndarray | float:
    return 1 / (1 + np.exp(-params[0] * votes - params[1]))
