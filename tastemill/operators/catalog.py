"""Item catalog operations: title lookups and mapping sparse ids to contiguous indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from tastemill.operators.indexing import assign_row_numbers
from tastemill.operators.joins import join_dimension


def get_distinct_item_ids(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null item ids in a catalog."""
    return catalog.select("item_id").dropna().distinct()


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return ``item_id, title, seq`` for each item, keeping the first row by ``seq``."""
    grouped = catalog.dropna(subset="item_id").groupBy("item_id")
    return grouped.agg(min_by("title", "seq").alias("title"), F.min("seq").alias("seq"))


def build_item_dictionary(catalog: DataFrame, start: int = 0) -> DataFrame:
    """Return ``item_idx, item_id, title``, with items indexed from ``start`` in catalog order."""
    indexed = assign_row_numbers(
        deduplicate_catalog(catalog), ["seq"], "item_idx", start
    ).rows
    return indexed.select("item_idx", "item_id", "title")


def with_item_index(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``item_idx`` from the dictionary; it is null for items not in the catalog."""
    joined = join_dimension(
        df, dictionary.select("item_id", "item_idx"), "item_id", "left"
    )
    return joined.select(*df.columns, "item_idx")


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Insert ``title`` after ``item_id``; it is null for items not in the catalog."""
    joined = join_dimension(
        df, deduplicate_catalog(catalog).select("item_id", "title"), "item_id", "left"
    )
    insert_at = df.columns.index("item_id") + 1
    return joined.select(*df.columns[:insert_at], "title", *df.columns[insert_at:])


def filter_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose item is in the catalog."""
    return join_dimension(
        df, get_distinct_item_ids(catalog), "item_id", "left_semi"
    ).select(*df.columns)


def filter_not_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose item is missing from the catalog."""
    return join_dimension(
        df, get_distinct_item_ids(catalog), "item_id", "left_anti"
    ).select(*df.columns)
