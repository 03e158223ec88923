import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tastemill.llm import components, queries, simhash
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import query_rows, collect_sorted_tuples
from tests.support import settings as session_settings


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Map each fingerprint to the minimum of its connected component by comparing all pairs."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        while stack:
            current = stack.pop()
            neighbors = [
                fp
                for fp in fingerprints
                if ((fp ^ current) % 2**64).bit_count() <= radius
            ]
            stack += [fp for fp in neighbors if fp not in roots]
            roots |= dict.fromkeys(neighbors, start)
    return roots


def reference_result(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_components(set(fingerprints), 2)
    doc_ids_by_root = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        doc_ids_by_root.setdefault(roots[fp], set()).add(doc_id)
    component_ids = {
        root: min(ids - {None}, default=None) for root, ids in doc_ids_by_root.items()
    }
    return [
        (row[0], fp, component_ids[roots[fp]]) for row, fp in zip(rows, fingerprints)
    ]


def make_fingerprint_cluster(seed, size, flip_limit):
    rng = random.Random(seed)
    center = rng.getrandbits(64)
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % flip_limit))
        for n in range(size)
    )
    return [(center ^ mask) - 2**63 for mask in masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.array(
        make_fingerprint_cluster(1, 200, 6)
        + make_fingerprint_cluster(2, 131, 9)
        + make_fingerprint_cluster(1, 70, 4),
        np.int64,
    )
    bucket_offsets = np.array([0, 1, 64, 130, 131, 390, len(fingerprints)])
    bucket_ids = np.searchsorted(
        bucket_offsets, np.arange(len(fingerprints)), side="right"
    )
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    expected = np.nonzero(
        np.triu(within_radius & (bucket_ids[:, None] == bucket_ids), 1)
    )
    assert sorted(
        zip(*simhash.find_hamming_pairs(fingerprints, bucket_offsets, radius))
    ) == sorted(zip(*expected))


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = {
        *make_fingerprint_cluster(3, 500, 6),
        *make_fingerprint_cluster(4, 60, 4),
        *make_fingerprint_cluster(5, 200, 40),
    }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")
    edges_df = simhash.build_fingerprint_edges(df, simhash.SimHashConfig(max_bucket=60))
    roots = {
        node: root
        for node, root in reference_components(fingerprints, 2).items()
        if node != root
    }
    assert dict(components.find_connected_components(edges_df).collect()) == roots


def test_connected_components_handle_long_chains_and_large_stars_across_partitions(
    spark,
):
    chain = random.Random(1).sample(range(1000, 2000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500)),
        (7000, 7000),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = components.find_connected_components(
            spark.createDataFrame(edges, components.EDGE_SCHEMA)
        )
    expected = dict.fromkeys([*range(1, 500), 999], 0)
    expected |= dict.fromkeys(sorted(chain)[1:], min(chain))
    assert dict(components_df.collect()) == expected


def test_shingle_hash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("É two words"))).first()
    assert simhash.fingerprint("É  TWO\nwords ".encode(), 3) == expected


def test_edge_case_rows_deduplicate_to_one_per_component(spark):
    base_text = generate_text(50, 3000)
    rows = make_edge_case_rows() + [
        (n, f"{base_text} {generate_text(n, n % 7)}") for n in range(40, 10, -1)
    ]
    rows += [(None, base_text), (60, base_text.upper()), (61, generate_text(4, 70))]
    docs_df = documents(spark, rows)
    expected = reference_result(rows)
    actual = (
        simhash.find_near_duplicates(docs_df)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    actual_unsigned = (
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    )
    assert sort_rows(actual_unsigned) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == sort_rows(
        canonical_rows
    )


def test_empty_input_returns_empty_output(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in query_rows(data_dir, "FROM documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_result(rows)
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_components(spark, data_dir)
    ) == sort_rows(expected)
