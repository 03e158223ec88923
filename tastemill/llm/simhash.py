"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first and their bits are split into ``radius + 1`` bands. Any two
within the Hamming radius match on at least one whole band, so only those sharing a band are
compared. Oversized buckets are split again on their remaining bits, which also loses no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, isnull, struct
from xxhash import xxh64_intdigest

from tastemill.functions.arrays import ranges
from tastemill.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    contract_to_stars,
)
from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    to_utf8_bytes,
    select_texts_with_hash,
    join_findings,
    make_text_udf,
)
from tastemill.operators.grouping import map_groups
from tastemill.operators.joins import join_dimension
from tastemill.runtime import materialize

HASH_SEED = 42
BUCKET_COLUMNS = ["mask", "key"]
ALL_BITS = np.uint64(2**64 - 1)
LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and maximum bucket size."""

    shingle_words: int = 3
    radius: int = 2
    max_bucket: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2**self.radius
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0 and max_bucket >= 2 ** radius"
            )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_hamming_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs ``i < j`` in the same bucket with Hamming distance at most ``radius``.

    Bucket ``b`` spans rows ``offsets[b]`` to ``offsets[b + 1]``. Each word of bit plane ``p`` holds
    bit ``p`` of a block of 64 rows, so one operation compares a probe with the whole block. Distance
    counters are also bit-sliced, and are initialized to overflow once the radius is exceeded. A
    probe exits a block early as soon as all its counters have overflowed.
    """
    padded = (
        np.pad(fingerprints, (0, -len(fingerprints) % 64)).view(np.uint8).reshape(-1, 8)
    )
    bits = np.ascontiguousarray(np.unpackbits(padded, axis=1).T)
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")

    bucket_ends = offsets[1:].repeat(np.diff(offsets))
    rows = np.flatnonzero(np.arange(len(fingerprints)) + 1 < bucket_ends)
    first_block = (rows + 1) // 64
    last_block = (bucket_ends[rows] - 1) // 64
    probe, block = rows.repeat(last_block - first_block + 1), ranges(
        first_block, last_block - first_block + 1
    )
    end_lane, start_lane = (
        np.clip(row - 64 * block, 0, 64) for row in (bucket_ends[probe], probe + 1)
    )
    active_mask = LOW_BIT_MASKS[end_lane] & ~LOW_BIT_MASKS[start_lane]

    counter_width = max(radius.bit_length(), 1)
    initial_bits = (
        np.uint64(2**counter_width - 1 - radius)
        >> np.arange(counter_width, dtype=np.uint64)
    ) & 1
    counters = np.repeat(initial_bits[:, None] * ALL_BITS, len(probe), axis=1)
    for plane in range(0, 64, 2):
        a, b = (
            planes[p][block] ^ bits[p][probe] * ALL_BITS for p in (plane, plane + 1)
        )
        carry = (a & b) | ((a ^ b) & counters[0])
        counters[0] ^= a ^ b
        for level in range(1, counter_width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        active_mask &= ~carry
        active = np.flatnonzero(active_mask)
        probe, block, active_mask, counters = (
            probe[active],
            block[active],
            active_mask[active],
            counters[:, active],
        )

    lanes = np.unpackbits(active_mask.astype("<u8").view(np.uint8), bitorder="little")
    pair, lane = np.divmod(np.flatnonzero(lanes), 64)
    return probe[pair], 64 * block[pair] + lane


def build_fingerprint_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Build ``EDGE_SCHEMA`` edges that transitively connect ``fingerprint`` values within the radius."""

    def find_bucket_edges(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        values = batch["fingerprint"].to_numpy()
        left, right = find_hamming_pairs(values, offsets, config.radius)
        return contract_to_stars(values[left], values[right])

    df = fingerprints_df.selectExpr("fingerprint", "0L AS mask")
    ready_dfs = []
    while True:
        df = _split_buckets(materialize(df.distinct()), config.radius + 1)
        bucket_sizes = df.groupBy(*BUCKET_COLUMNS).count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > config.max_bucket)
        )
        if oversized_buckets.isEmpty():
            return map_groups(
                reduce(DataFrame.unionByName, ready_dfs, df),
                BUCKET_COLUMNS,
                find_bucket_edges,
                EDGE_SCHEMA,
            )
        ready_dfs.append(
            join_dimension(df, oversized_buckets, BUCKET_COLUMNS, "left_anti")
        )
        df = join_dimension(df, oversized_buckets, BUCKET_COLUMNS, "left_semi").select(
            "fingerprint", "mask"
        )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, component_id, is_first`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component. ``is_first`` flags the
    row with that id; if the id is duplicated, the text with the smallest hash is flagged.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Rows with a null id are matched too, but ``component_id`` is null only if all ids in the
    component are null. Duplicate rows produce duplicate results, and empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            fingerprint(text, config.shingle_words) for text in to_utf8_bytes(texts)
        ]

    fingerprint_col = make_text_udf(compute_fingerprints, "bigint")("text").alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        select_texts_with_hash(docs).select(*DOC_KEY_COLUMNS, fingerprint_col)
    )
    roots = find_connected_components(build_fingerprint_edges(fingerprints_df, config))
    clustered_df = join_dimension(
        fingerprints_df,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS)
    representatives = clustered_df.groupBy("root").agg(F.min(sort_key).alias("first"))
    return join_dimension(clustered_df, representatives, "root").select(
        *fingerprints_df.columns,
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one copy of the first row of each :func:`find_near_duplicates` component, with all columns."""
    key_counts = materialize(
        find_near_duplicates(docs, config).groupBy(*DOC_KEY_COLUMNS, "is_first").count()
    )
    unique_df = join_findings(
        docs, key_counts.filter("NOT is_first OR count > 1"), "left_anti"
    )
    duplicate_keys = key_counts.filter("is_first AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_df
    return unique_df.union(
        join_findings(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _split_buckets(df: DataFrame, n_bands: int) -> DataFrame:
    """Explode each row once per band of the bits outside its ``mask``, adding that band to the mask."""

    def extend_masks(masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(masks.to_numpy(), return_inverse=True)
        used_bits = (
            np.unpackbits(unique_masks.view(np.uint8)).reshape(-1, 1, 64).astype(bool)
        )
        band_bits = (~used_bits).cumsum(axis=2) % n_bands == np.arange(n_bands)[:, None]
        extended_masks = (
            np.packbits(used_bits | band_bits).view(np.int64).reshape(-1, n_bands)
        )
        return pa.array(extended_masks.tolist(), pa.list_(pa.int64())).take(inverse)

    exploded_df = df.withColumn(
        "mask", explode(arrow_udf(extend_masks, "array<bigint>")("mask"))
    )
    return exploded_df.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
