import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm import quality, queries, sketches
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    collect_rows,
    collect_pandas,
    query_pandas,
    collect_sorted_tuples,
)

FRAGMENTS = [
    "a b c d e ",
    "a ",
    "b\n",
    "\n",
    "\r",
    " ",
    "#|",
    "É",
    "😀",
    " ",
    "\x1c",
    "\v",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_text_stats_match_reference(text):
    words, lines = split_words(text), text.split("\n")
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for j in range(5)
    }
    assert quality.compute_text_stats(text.encode())[:5] == (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def test_merged_sketches_match_single_sketch_and_preserve_accuracy(spark):
    values = np.append(np.zeros(500), np.random.default_rng(1).lognormal(0, 3, 2501))
    rows = [("all", n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = spark.createDataFrame(rows, "key string, day int, value double")
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["key", "day"], "value"), ["key"]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        sketches.build_sketches(df, ["key"], "value")
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99, "most": 1.0}
    _, n, *estimates = sketches.estimate_quantiles(
        merged_df, ["key"], quantiles
    ).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert n == len(values) and estimates == pytest.approx(exact, rel=0.0101)


def test_quality_thresholds_adapt_to_each_group(spark):
    def make_symbol_heavy_text(seed):
        return generate_text(seed, 60).replace(" ", "* ")

    groups = [
        ("en", "news"),
        ("en", "wiki"),
        (None, None),
        ("en", "tiny"),
        ("xx", "tiny"),
    ]
    rows = [(n, generate_text(n, 60), *groups[0]) for n in range(900)]
    rows += [
        (1000 + n, make_symbol_heavy_text(n), *groups[1 + n % 2]) for n in range(240)
    ]
    rows += [(2000 + n, make_symbol_heavy_text(999), *groups[0]) for n in range(1500)]
    rows += [
        (-1 - n, make_symbol_heavy_text(998), *group) for n, group in enumerate(groups)
    ]
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(quality.assess(documents(spark, rows)))
    }
    failed_rules = [results_by_id[-1 - n]["failed_rules"] for n in range(len(groups))]
    assert failed_rules == [["symbols"], [], [], ["symbols"], ["symbols"]]
    assert all(
        row["kept"] == (doc_id < 2000)
        for doc_id, row in results_by_id.items()
        if doc_id >= 0
    )


def test_edge_case_rows_fail_only_base_rules(spark):
    borderline_text = f"a b c d e {generate_text(7, 40)} a b c d e"
    rows = make_edge_case_rows() + [
        (1, generate_text(1, 9)),
        (2, generate_text(2, 10)),
        (3, borderline_text),
    ]
    docs_df = documents(
        spark, [*rows, (4, f"a b c d e {generate_text(7, 39)} a b c d e")]
    )
    filtered_df = quality.drop_low_quality(docs_df, quality.QualityConfig(reach=10))
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if len(split_words(row[1])) >= 10]
    assert collect_sorted_tuples(filtered_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert quality.assess(documents(spark, [])).isEmpty()


def test_report_keeps_good_documents_and_rejects_bad_ones(spark, data_dir):
    report = collect_pandas(queries.quality_verdicts(spark, data_dir))
    assert not (report.kept & report.base_failed).any()
    labeled = report.merge(query_pandas(data_dir, "FROM labels"))
    assert labeled.kept[(labeled.quality == 1) & ~labeled.base_failed].mean() >= 0.98
    assert labeled.kept[labeled.quality == 0].mean() <= 0.1
