import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries, sharding
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows
from tests.support import collect_rows, query_rows, collect_sorted_tuples


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-5, 2**70))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = sharding.FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.invert(positions)) == list(indices)


def test_permutation_decorrelates_adjacent_indices_in_large_tables():
    indices = np.arange(20_000)
    first, second = (
        sharding.FeistelPermutation(10**13 + 7, seed).apply(indices) for seed in (1, 2)
    )
    assert (
        abs(np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)).max()
        < 0.03
    )
    assert np.bincount(first % 24).min() > 700
    with pytest.raises(ValueError):
        sharding.FeistelPermutation(5).apply(np.array([5]))


def test_row_number_determines_shard_and_slot_for_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (n * 37 - 2**40 * (n % 3), f"text {n}") for n in range(200)
    ]
    docs_df = documents(spark, rows)
    sharded_df = sharding.assign_shards(docs_df, 7, seed=3)
    assignments = collect_sorted_tuples(
        sharded_df.select("row_number", "doc_id", "text", "shard", "slot")
    )

    assert sort_rows(row[1:3] for row in assignments) == sort_rows(rows)
    assert [row[:2] for row in assignments] == list(
        enumerate(row[0] for row in sort_rows(rows))
    )
    positions = sharding.FeistelPermutation(len(rows), 3).apply(np.arange(len(rows)))
    assert [slot * 7 + shard for *_, shard, slot in assignments] == list(positions)
    assert sorted(sharded_df.columns) == sorted([*docs_df.columns, "row_number"])

    resharded_df = sharding.assign_shards(
        documents(spark, rows[::-1], partitions=5), 7, seed=3
    )
    sharding.write_shards(resharded_df, str(tmp_path / "shards"), rows_per_part=20)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        collect_sorted_tuples(
            written_df.select("row_number", "doc_id", "text", "shard", "slot")
        )
        == assignments
    )
    part = pq.read_table(tmp_path / "shards/shard=2/shard_part=0")
    assert part["slot"].to_pylist() == list(range(20))


def test_skewed_ids_bypass_window_and_get_same_assignments(spark, monkeypatch):
    rows = [(None, f"text {n % 40}") for n in range(150)] + [(300, "copy")] * 150
    rows += [(n * 50, f"text {n}") for n in range(150)]
    docs_df = documents(spark, rows)
    columns = ["row_number", "doc_id", "text", "shard", "slot"]
    expected = collect_sorted_tuples(sharding.assign_shards(docs_df, 7).select(columns))

    skewed_row_counts = []
    original_number_within = sharding.number_within

    def spy_number_within(df, *args):
        skewed_row_counts.append(df.count())
        return original_number_within(df, *args)

    monkeypatch.setattr(sharding, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(sharding, "number_within", spy_number_within)
    assert (
        collect_sorted_tuples(sharding.assign_shards(docs_df, 7).select(columns))
        == expected
    )
    assert skewed_row_counts == [sum(doc_id in (None, 300, 350) for doc_id, _ in rows)]


def test_empty_input_returns_empty_output(spark):
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


def test_report_balances_shards_and_preserves_text(spark, data_dir):
    rows = collect_rows(queries.shard_assignments(spark, data_dir))
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in query_rows(data_dir, "FROM documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == expected
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        set(shard_sizes) == set(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row["shard"], row["slot"]) for row in rows} == expected_slots
