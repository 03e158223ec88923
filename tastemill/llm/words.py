"""The words of a chunk of texts as flat arrays, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tastemill.llm.documents import to_utf8_bytes

# 2^64 divided by the golden ratio, the usual odd multiplier for scattering bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Text ``t`` is the words ``distinct[codes[edges[t] : edges[t + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.edges)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def hashes(self) -> np.ndarray:
        """A signed 64-bit hash of each distinct word."""
        hashes = map(xxh3_64_intdigest, to_utf8_bytes(self.distinct))
        return np.fromiter(hashes, np.uint64, len(self.distinct)).view(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs of characters between ASCII white space, unchanged."""
    lists = pc.ascii_split_whitespace(texts)
    filled = pc.binary_length(lists.values).to_numpy() > 0
    coded = lists.values.filter(filled).dictionary_encode()
    edges = np.append(0, filled.cumsum())[lists.offsets.to_numpy()]
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), edges)


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters, marks and digits of any script, in lower case."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes, which depends on their order."""

    def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> np.uint64(29))) * GOLDEN_RATIO_64 + right

    return reduce_sliding_windows(hashes.view(np.uint64), width, chain).view(np.int64)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every window of ``width`` values by doubling; the last two parts may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
