"""A global index of archived captures, built by an external merge of locally sorted runs.

Each task sorts its input captures and writes them as a run. The runs are range-partitioned, and
each partition merges its run segments with a loser tree. Partitioning on the full merge key avoids
skew by spreading the captures of a frequently crawled URL over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

from tastemill.operators.indexing import assign_row_numbers_presorted
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize, get_shuffle_partitions

CAPTURES_PER_RANGE = 200_000


def url_key(url: Column) -> Column:
    """A URL in the sort-friendly form of capture indexes, such as ``org,example)/a?b=1&c=2``.

    It is lower case, without scheme, user, ``www``, default port, closing slash and fragment. Host
    labels are reversed and query arguments sorted.
    """
    pattern = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(lower(url), pattern, n) for n in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        concat_ws(
            "?", regexp_replace(path, "^/|/$", ""), nullif(sorted_query, lit(""))
        ),
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per item per tree level; ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner only updates one
    leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_idx: int) -> tuple:
        return next(
            ((False, item, run_idx) for item in iterators[run_idx]), (True, 0, run_idx)
        )

    if not runs:
        return
    winners = [None] * k + [next_entry(run_idx) for run_idx in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_idx = winners[1]
    while not exhausted:
        yield item
        winner = next_entry(run_idx)
        node = (k + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_idx = winner


def build_sorted_runs(records: DataFrame) -> DataFrame:
    """Drop payloads and materialize archive records as one ``merge_key``-sorted run per partition.

    Rows are ordered by ``url_key``, ``timestamp`` (the digits of the date), record id, archive and
    offset. Runs from different crawls can be unioned and merged later.
    """
    keyed = records.drop("payload").withColumns(
        {
            "url_key": url_key(coalesce("url", lit(""))),
            "timestamp": regexp_replace(coalesce("date", lit("")), r"\D", ""),
        }
    )
    merge_key = concat_ws(
        "\0", "url_key", "timestamp", "record_id", "archive", "offset"
    )
    return materialize(
        keyed.withColumn("merge_key", merge_key).sortWithinPartitions("merge_key")
    )


def build_capture_index(runs: DataFrame) -> DataFrame:
    """Merge runs from :func:`build_sorted_runs` and add ``position, capture_number, n_captures``.

    ``position`` is the zero-based global row number, and ``capture_number`` is the one-based row
    number within a URL key. Duplicate records count as separate captures. A null url or date sorts
    as an empty string. Empty input produces an empty result.
    """
    n_ranges = math.ceil(runs.count() / CAPTURES_PER_RANGE)
    n_ranges = max(n_ranges, get_shuffle_partitions(runs.sparkSession))
    merged = runs.repartitionByRange(n_ranges, "merge_key").mapInArrow(
        _merge_range, runs.schema
    )
    index = assign_row_numbers_presorted(merged.drop("merge_key"), "position").rows
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    capture_number = expr("position - first + 1 AS capture_number")
    return join_dimension(index, url_stats, "url_key").select(
        *index.columns, capture_number, "n_captures"
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's concatenated sorted runs; a new run starts where the key decreases."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        keys = table["merge_key"].to_pylist()
        run_starts = [row for row in range(1, len(keys)) if keys[row] < keys[row - 1]]
        runs = [
            zip(keys[a:b], range(a, b))
            for a, b in pairwise([0, *run_starts, len(keys)])
        ]
        yield from table.take([row for _, row in loser_tree_merge(runs)]).to_batches(
            10_000
        )
