"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each task tokenizes and packs its own partition, so tokens are never shuffled. A task keeps a
bounded number of sequences open and closes the fullest at the limit (Csirik and Johnson, 2001).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    inline,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    to_utf8_bytes,
    chunks,
    select_texts_with_hash,
    limit_arrow_batch_size,
)
from tastemill.llm.tokens import CachingWordEncoder

ID_BYTES = 4
# Each partition ends with a partially filled sequence, so smaller partitions are coalesced.
MIN_STREAM_BYTES = 8_000_000

SEQUENCES = (
    "token_ids binary, "
    "pieces array<struct<doc_id bigint, piece int, start bigint, length bigint, offset bigint>>"
)


class DocumentChunk(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Open sequences indexed by remaining capacity.

    ``spaces`` is a bitmask in which bit ``s`` is set while any sequence has ``s`` free token slots.
    """

    def __init__(self):
        self.spaces = 0
        self.count = 0
        self.by_space = defaultdict(list)

    def put(self, space: int, pieces: list[DocumentChunk]) -> None:
        self.by_space[space].append(pieces)
        self.spaces, self.count = self.spaces | 1 << space, self.count + 1

    def take_fullest(
        self, min_space: int = 0
    ) -> tuple[int, list[DocumentChunk]] | None:
        """Pop the fullest sequence with at least ``min_space`` free slots, or return None."""
        candidate_mask = self.spaces >> min_space
        if not candidate_mask:
            return None
        space = min_space + (candidate_mask & -candidate_mask).bit_length() - 1
        pieces, self.count = self.by_space[space].pop(), self.count - 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return space, pieces


def pack_best_fit(
    pieces: Iterable[DocumentChunk], capacity: int, max_open: int
) -> Iterator[list[DocumentChunk]]:
    """Assign each chunk to the fullest open sequence it fits, the most recently used on ties."""
    bins = OpenBins()
    for piece in pieces:
        space, sequence = bins.take_fullest(piece.length) or (capacity, [])
        sequence.append(piece)
        if space == piece.length:
            yield sequence
            continue
        if bins.count == max_open:
            yield bins.take_fullest()[1]
        bins.put(space - piece.length, sequence)
    while bins.count:
        yield bins.take_fullest()[1]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_open: int = 512,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` (uint32) and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. Chunks are sorted longest first within
    each 2 MB of text, which approximates best-fit decreasing. Each partition is sorted by a hash of
    the document key, so a retried task produces the same sequences.

    Null and empty texts are encoded as just ``end_id``. Null ids are preserved, duplicate rows are
    each packed, other columns are ignored, and empty input returns no sequences.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEQUENCES))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DocumentChunk]:
        encoder = CachingWordEncoder(tokenizer_json)
        for rows in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
        ):
            pieces = []
            for doc_id, text in zip(
                rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"])
            ):
                pieces += _split_document(
                    doc_id, encoder.encode(text) + end_bytes, capacity
                )
            yield from sorted(pieces, key=lambda piece: -piece.length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences in batched(
            pack_best_fit(tokenize_and_split(batches), capacity, max_open), 256
        ):
            yield pa.RecordBatch.from_pylist(
                list(map(_build_sequence_row, sequences)), arrow_schema
            )

    limit_arrow_batch_size(docs.sparkSession)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    coalesced_df = select_texts_with_hash(docs).coalesce(
        math.ceil(total_bytes / MIN_STREAM_BYTES)
    )
    sorted_df = coalesced_df.sortWithinPartitions(xxhash64(*DOC_KEY_COLUMNS))
    packed_df = sorted_df.mapInArrow(pack_partition, SEQUENCES)
    return packed_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk: ``doc_id, piece, start, length, offset, sequence_id, token_ids``."""
    slice_expr = (
        f"substring(token_ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    pieces = sequences.select(inline("pieces"), "sequence_id", "token_ids")
    return pieces.withColumn("token_ids", expr(slice_expr))


def _split_document(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[DocumentChunk]:
    for index, start in enumerate(range(0, len(token_ids) // ID_BYTES, capacity)):
        chunk_bytes = token_ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
        yield DocumentChunk(
            doc_id, index, start, len(chunk_bytes) // ID_BYTES, chunk_bytes
        )


def _build_sequence_row(pieces: list[DocumentChunk]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    piece_metadata = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
    return {
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }
