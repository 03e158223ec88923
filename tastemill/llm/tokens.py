"""Encode texts to token ids using a ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64
TRAILING_PUNCTUATION = b'.,!?;:")]*#$%&'
LETTERS_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
PROBE_TEXT = "A probe:  it's\tÉté, GRÖßE!! a1b22\n(x_y) don't.\r\nMiXed niño; e\u0301 \u0301 aΣ 字. "


class CachingWordEncoder(dict):
    """A lazily populated cache from words to token ids, packed as unsigned 32-bit integers.

    Encoding word by word is several times faster than encoding whole texts. It produces the same
    ids if the tokenizer ignores case and whitespace and splits letters from punctuation, which is
    checked against ``PROBE_TEXT``. Other tokenizers fall back to encoding whole texts.
    """

    __slots__ = ("tokenizer", "tokenize", "packed", "spelling", "by_words")

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize, pre_tokenizer = (
            self.tokenizer.model.tokenize,
            self.tokenizer.pre_tokenizer,
        )
        self.packed = {
            token_id: array("I", [token_id]).tobytes()
            for token_id in self.tokenizer.get_vocab().values()
        }
        letters = (
            filter(LETTERS_PATTERN.match, map(chr, range(256))) if pre_tokenizer else []
        )
        self.spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        self.by_words = self._by_words(PROBE_TEXT.encode()) == self._whole(PROBE_TEXT)

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a UTF-8 text, without adding special tokens."""
        return self._by_words(text) if self.by_words else self._whole(text.decode())

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(TRAILING_PUNCTUATION)
        if not (stripped.isalpha() or LETTERS_PATTERN.fullmatch(stripped.decode())):
            ids = self._whole(word.decode())
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        elif not (decoded := word.decode()).islower():
            ids = self[decoded.lower().encode()]
        else:
            pre_tokenized = (
                decoded if decoded.isascii() else decoded.translate(self.spelling)
            )
            ids = b"".join(
                [self.packed[token.id] for token in self.tokenize(pre_tokenized)]
            )
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _by_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
