"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score verdict text_hash fingerprint component_id shard slot block row first count spans "
    "start kind label group kept origin place doc found toxic n_words mask"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(word_id: int) -> str:
    syllables = "ka ri mo lu ten sho vi pa nur zo".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, non-ASCII and very long text, null IDs, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "  Two\tWORDS\n",
        "İstanbul ΣΟΦΟΣ Straße no break \x1c 漢字 😀 é K nul\x00byte",
        generate_text(1, 60_000),
        "x" * 300_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text(2, 70))
    duplicate_id = first_id + 21
    same_id_rows = [
        (duplicate_id, generate_text(3, 70)),
        (duplicate_id, generate_text(4, 70)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(5, 70)),
        (None, None),
        (-7, generate_text(6, 70)),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in padded_rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    with_length_df = df.withColumn("n_chars", length("text").cast("bigint"))
    return with_length_df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows as tuples with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
