"""Delimited text formats for ratings, catalog and play input files.

Spark's CSV reader does not expose line numbers, and it silently accepts stray quotes and malformed
numbers instead of reporting them. Each format is therefore validated with a single regular
expression built from its declared fields, and only valid lines are split.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    get,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    replace,
    split,
    try_validate_utf8,
    when,
)

from tastemill.functions.text import INTEGER_PATTERN
from tastemill.operators.plays import PLAY_COLUMNS

NUMBER_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": rf"{INTEGER_PATTERN}(?:\.[0-9]+)?",
}

# Possessive quantifiers prevent the JVM regex engine from recursing on very long fields.
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format with one record per line.

    ``fields`` maps column names to ``bigint``, ``double`` or ``string``. Empty fields become null
    and whitespace is not trimmed. With ``quoted``, a field may be enclosed in double quotes, with
    embedded quotes escaped by doubling; otherwise quotes are literal characters. The methods take
    a DataFrame with a ``raw_line`` column and, if the format has a header, ``line_no``.
    """

    fields: dict[str, str]
    separator: str
    header: bool = False
    quoted: bool = False
    encoding: str = "UTF-8"

    def rows(self, lines_df: DataFrame) -> DataFrame:
        """Parse valid lines into typed columns, appended after the other input columns."""
        passthrough_cols = [name for name in lines_df.columns if name != "raw_line"]
        valid_df = self._body(lines_df).filter(self._matches(self.fields.values()))
        parsed_cols = [
            self._value(get("_fields", index)).try_cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(self.fields.items())
        ]
        return valid_df.withColumn("_fields", self._split()).select(
            *passthrough_cols, *parsed_cols
        )

    def rejects(self, lines_df: DataFrame) -> DataFrame:
        """Return exactly the non-header lines that :meth:`rows` drops, each with a ``reason``."""
        reason = (
            when(col("_text").isNull(), "bad_encoding")
            .when(col("_text") == "", "blank")
            .when(self._matches(["string"] * len(self.fields)), "bad_number")
            .otherwise("bad_fields")
        )
        is_valid = coalesce(self._matches(self.fields.values()), lit(False))
        text = coalesce("_text", make_valid_utf8(col("raw_line").cast("string")))
        invalid_df = self._body(lines_df).filter(~is_valid).withColumn("reason", reason)
        return invalid_df.select(
            "file_name", "line_no", text.alias("raw_line"), "reason"
        )

    def _body(self, lines_df: DataFrame) -> DataFrame:
        if self.header:
            lines_df = lines_df.filter(col("line_no") > 1)
        if dict(lines_df.dtypes)["raw_line"] == "binary" and self.encoding != "UTF-8":
            return lines_df.withColumn("_text", decode("raw_line", self.encoding))
        return lines_df.withColumn(
            "_text", try_validate_utf8(col("raw_line").cast("string"))
        )

    def _field_pattern(self, dtype: str) -> str:
        if dtype in NUMBER_PATTERNS:
            number_pattern = f"(?:{NUMBER_PATTERNS[dtype]})?"
            return (
                f'(?:"{number_pattern}"|{number_pattern})'
                if self.quoted
                else number_pattern
            )
        separator = re.escape(self.separator)
        return (
            f'(?:{QUOTED_FIELD_PATTERN}|[^{separator}"]*+)'
            if self.quoted
            else f"[^{separator}]*+"
        )

    def _matches(self, dtypes: Iterable[str]) -> Column:
        pattern = re.escape(self.separator).join(
            self._field_pattern(dtype) for dtype in dtypes
        )
        return col("_text").rlike(rf"\A{pattern}\z")

    def _split(self) -> Column:
        separator = re.escape(self.separator)
        if not self.quoted:
            return split("_text", separator)
        field_pattern = lit(f"{separator}({self._field_pattern('string')})")
        return regexp_extract_all(
            concat(lit(self.separator), "_text"), field_pattern, 1
        )

    def _value(self, field: Column) -> Column:
        if self.quoted:
            unquoted = replace(
                field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
            )
            field = when(field.startswith('"'), unquoted).otherwise(field)
        return nullif(field, lit(""))


RATING_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
TITLE_FIELDS = {"item_id": "bigint", "title": "string"}
DETAIL_FIELD_NAMES = [
    "released",
    "video_released",
    "link",
    *(f"genre_{n}" for n in range(19)),
]

RATINGS_TSV = LineFormat(RATING_FIELDS, "\t")
RATINGS_CSV = LineFormat(RATING_FIELDS, ",", header=True, quoted=True)
CATALOG_CSV = LineFormat(
    {**TITLE_FIELDS, "genres": "string"}, ",", header=True, quoted=True
)
CATALOG_PSV = LineFormat(
    {**TITLE_FIELDS, **dict.fromkeys(DETAIL_FIELD_NAMES, "string")},
    "|",
    encoding="ISO-8859-1",
)
PLAYS_TSV = LineFormat(dict.fromkeys(PLAY_COLUMNS, "string"), "\t")
