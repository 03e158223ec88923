import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import packing, queries, tokens
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import collect_rows, query_rows, collect_sorted_tuples

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_DEFINITION = (FOLDER / queries.TOKENIZER).read_text("utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = tokens.CachingWordEncoder(TOKENIZER_DEFINITION)
FRAGMENTS = [*"aJIsStÉßÿ×Σİ1'.,!?;:)*%<| \n\t\v\x1c\x85 ́̌̇字😀", "<|endoftext|>"]


def reference_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        for chunk_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_idx, start, len(chunk), zlib.crc32(chunk.tobytes())


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=20)
)
def test_per_word_encoding_matches_full_text_encoding(text):
    assert ENCODER.by_words
    assert np.frombuffer(
        ENCODER.encode(text.encode()), "<u4"
    ).tolist() == reference_token_ids(text)


def test_whitespace_and_case_sensitive_tokenizer_falls_back_to_full_text():
    definition = (FOLDER / "byte_bpe_50k.json").read_text("utf-8")
    text = "Two  Words.\n"
    token_ids = tokens.CachingWordEncoder(definition).encode(text.encode())
    assert np.frombuffer(token_ids, "<u4").tolist() == reference_token_ids(
        text, Tokenizer.from_str(definition)
    )


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_best_fit_matches_naive_bin_packing(lengths, max_open):
    open_bins, closed_bins = [], []
    for length in lengths:
        candidates = [load for load in open_bins if load + length <= 20]
        load = (
            open_bins.pop(open_bins.index(max(candidates))) if candidates else 0
        ) + length
        if load < 20 and len(open_bins) == max_open:
            closed_bins.append(open_bins.pop(open_bins.index(max(open_bins))))
        (closed_bins if load == 20 else open_bins).append(load)
    chunks = [
        packing.DocumentChunk(n, 0, 0, length, b"") for n, length in enumerate(lengths)
    ]
    packed = list(packing.pack_best_fit(chunks, 20, max_open))
    assert [
        sum(chunk.length for chunk in sequence) for sequence in packed
    ] == closed_bins + sorted(open_bins)[::-1]
    assert sorted(chunk for sequence in packed for chunk in sequence) == chunks


def test_packs_edge_case_rows_losslessly_across_multiple_streams(spark, monkeypatch):
    monkeypatch.setattr(packing, "MIN_STREAM_BYTES", 1000)
    rows = (
        make_edge_case_rows()
        + [(n, generate_text(n, n)) for n in range(40)]
        + [(50, "a " * 63), (51, "a " * 64)]
    )
    sequences_df = packing.pack(
        documents(spark, rows), FOLDER / queries.TOKENIZER, 1, 64, max_open=4
    )
    chunks_df = queries.explode_chunks_with_checksums(sequences_df).drop(
        "sequence_id", "offset", "token_ids"
    )
    assert collect_sorted_tuples(chunks_df) == sort_rows(reference_chunks(rows, 64))
    packed = collect_rows(sequences_df)
    assert len({row["sequence_id"] for row in packed}) == len(packed)
    for row in packed:
        *offsets, n_tokens = accumulate(
            (chunk["length"] for chunk in row["pieces"]), initial=0
        )
        assert [chunk["offset"] for chunk in row["pieces"]] == offsets
        assert len(row["token_ids"]) == 4 * n_tokens <= 4 * 64


def test_empty_input_produces_no_sequences(spark):
    assert queries.build_training_sequences(documents(spark, [])).isEmpty()


def test_packed_pieces_uses_near_minimum_sequence_count(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in query_rows(data_dir, "FROM documents")
    ]
    chunks = collect_sorted_tuples(queries.packed_pieces(spark, data_dir))
    assert [chunk[:5] for chunk in chunks] == sort_rows(reference_chunks(rows, 4096))
    min_sequences = math.ceil(sum(chunk[3] for chunk in chunks) / 4096)
    assert len({chunk[5] for chunk in chunks}) <= 1.005 * min_sequences + 1
