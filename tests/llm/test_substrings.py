import random

import pytest

from tastemill.llm import queries, substrings
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_rows,
    collect_sorted_tuples,
)


def reference_result(rows, window):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngrams_per_doc = [
        [
            " ".join(words[i : i + window])
            for i in range(len(words) - window + 1)
            if doc_id is not None
        ]
        for doc_id, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(tokenized, ngrams_per_doc):
        min_doc_ids |= {
            ngram: min(doc_id, min_doc_ids.get(ngram, doc_id)) for ngram in ngrams
        }
    for (doc_id, words), ngrams in zip(tokenized, ngrams_per_doc):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for j in range(window)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def run_substring_dedup(spark, rows, window):
    result_rows = substrings.remove_duplicate_substrings(
        documents(spark, rows), window
    ).collect()
    return sort_rows((*row[:3], split_words(row.text)) for row in result_rows)


@pytest.mark.parametrize("window", [1, 4, 9])
def test_small_vocabulary_with_heavy_branching_matches_reference(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substrings, "SPANS_PER_PAGE", 5)
    rng = random.Random(window)
    rows = [
        (rng.randrange(-40, 40), generate_text(n, n % 60, 2 + n % 3))
        for n in range(150)
    ]
    rows += rows[:20] + [
        (None, rows[50][1]),
        (90, "a " * 40),
        (91, "a " * 25),
        (92, "a b " * 20),
    ]
    assert run_substring_dedup(spark, rows, window) == sort_rows(
        reference_result(rows, window)
    )


def test_near_duplicates_shared_passages_and_edge_cases_match_reference(spark):
    passage = generate_text(30, 120).split()
    base_words = generate_text(31, 400).split()
    rows = make_edge_case_rows() + [
        (9500, " ".join(generate_text(1, 60_000).split()[-70:])),
        (9501, generate_text(5, 70)),
    ]
    for n in range(30):
        edited = [*base_words[: n * 13], "edit", *base_words[n * 13 + n % 2 :]]
        excerpt = " ".join(passage[n : n + 45 + n])
        rows += [
            (100 - n, " ".join(edited)),
            (200 + n, f"{generate_text(40 + n, n)} {excerpt}\nend{n}"),
        ]
    assert run_substring_dedup(spark, rows, 50) == sort_rows(reference_result(rows, 50))


def test_preserves_whitespace_and_records_span_sources(spark):
    rows = [(1, "x a b c d y"), (2, " Title\n\na  b\tc d\nrest, \n"), (3, None)]
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, rows), 3
    ).select("doc_id", "text", "spans")
    expected = [(*rows[0], []), (2, " Title\n\nrest, \n", [(1, 5, 1, 1)]), (3, "", [])]
    assert collect_sorted_tuples(result_df) == expected


def test_unitigs_end_where_paths_merge_or_diverge(spark):
    paths = {1: [1, 2, 3, 4, 5, 6], 2: [1, 2, 3, 4, 5, 6], 3: [9, 3, 4, 8]}
    edge_rows = [
        (edge, doc_id, position, ([0, *path])[position])
        for doc_id, path in paths.items()
        for position, edge in enumerate(path)
    ]
    edges_df = spark.createDataFrame(
        edge_rows, "edge bigint, doc_id bigint, place bigint, before int"
    )
    unitigs_df = substrings.compact(substrings.find_repeated_edges(edges_df))
    assert collect_sorted_tuples(unitigs_df) == [
        (1, 1, 0, 2),
        (3, 1, 2, 2),
        (5, 1, 4, 2),
    ]


def test_edge_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_window_hashes = substrings.window_hashes
    monkeypatch.setattr(
        substrings, "window_hashes", lambda *args: original_window_hashes(*args) % 3 + 1
    )
    rows = [(n, generate_text(n, 30)) for n in range(10)]
    assert [row[2] for row in run_substring_dedup(spark, rows, 5)] == [0] * 10


def test_empty_input_returns_empty_output(spark):
    assert substrings.remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_report_matches_sql(spark, data_dir):
    expected = query_rows(data_dir, queries.DEDUPLICATED_SUBSTRINGS_SQL)
    assert_same_rows(
        collect_rows(queries.deduplicated_substrings(spark, data_dir)), expected
    )
