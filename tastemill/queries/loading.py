"""Queries that parse raw files, clean logs and merge incoming batches into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import catalog, plays
from tastemill.operators.joins import join_dimension
from tastemill.plans import merge, prepare
from tastemill.queries.dataset import Dataset
from tastemill.queries.shared_sql import (
    DEDUPLICATED_CATALOG,
    LATEST_RATINGS,
    clean_plays_sql,
)
from tastemill.runtime import new_run_path
from tastemill.sources import inputs
from tastemill.sources.outputs import Output

POSITION_COLUMNS = ("file_name", "line_no")

CLEAN_PLAYS_SQL = clean_plays_sql("play_log")


def _split_tsv_sql(lines_table: str) -> str:
    fields_expr = "[nullif(field, '') FOR field IN string_split(raw_line, chr(9))]"
    return f"SELECT *, {fields_expr} AS f FROM {lines_table}"


def _split_csv_sql(lines_table: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^,"]*)'
    return f"""
        SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                   FOR field IN regexp_extract_all(',' || raw_line, ',{field_pattern}', 1)] AS f
        FROM {lines_table} WHERE line_no > 1 AND regexp_full_match(',' || raw_line, '(,{field_pattern})+')
    """


def _is_integer_sql(field: str) -> str:
    return f"regexp_full_match(coalesce({field}, '0'), '[0-9]{{1,18}}')"


def _parse_ratings_sql(fields_query: str) -> str:
    return f"""
        SELECT line_id, file_name, line_no,
               try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
               try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_at
        FROM ({fields_query})
        WHERE len(f) = 4 AND {_is_integer_sql("f[1]")} AND {_is_integer_sql("f[2]")}
          AND regexp_full_match(coalesce(f[3], '0'), '[0-9]{{1,18}}([.][0-9]+)?')
          AND {_is_integer_sql("f[4]")}
    """


_TSV_RATINGS = _parse_ratings_sql(
    _split_tsv_sql("(FROM rating_lines WHERE file_name LIKE '%.tsv')")
)
_CSV_RATINGS = _parse_ratings_sql(
    _split_csv_sql("(FROM rating_lines WHERE file_name LIKE '%.csv')")
)
_CSV_MOVIES = f"""
    SELECT line_id, file_name, line_no, try_cast(f[1] AS BIGINT) AS item_id, f[2] AS title,
           f[3] AS genres
    FROM ({_split_csv_sql("movie_csv_lines")}) WHERE len(f) = 3 AND {_is_integer_sql("f[1]")}
"""
_DEDUPLICATED_CSV_MOVIES = f"""
    FROM ({_CSV_MOVIES}) WHERE item_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY item_id)
"""


def read_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse TSV rating files into typed rows, quarantining malformed lines."""
    source = Dataset(spark, data_dir).delivery("rating_lines", "tsv", ".tsv")
    return inputs.RATINGS.parse(source, Output.fresh(spark, "read_ratings_tsv")).drop(
        "seq"
    )


READ_RATINGS_TSV_SQL = f"SELECT * EXCLUDE (line_id) FROM ({_TSV_RATINGS})"


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV rating files with headers into typed rows, quarantining malformed lines."""
    source = Dataset(spark, data_dir).delivery("rating_lines", "csv", ".csv")
    return inputs.RATINGS.parse(source, Output.fresh(spark, "read_ratings_csv")).drop(
        "seq"
    )


READ_RATINGS_CSV_SQL = f"SELECT * EXCLUDE (line_id) FROM ({_CSV_RATINGS})"


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IDs, titles and genres from quoted CSV catalog files, quarantining malformed lines."""
    source = Dataset(spark, data_dir).delivery("movie_csv_lines", "csv")
    return inputs.CATALOG.parse(source, Output.fresh(spark, "read_catalog_csv")).drop(
        "seq"
    )


READ_CATALOG_CSV_SQL = f"SELECT * EXCLUDE (line_id) FROM ({_CSV_MOVIES})"


def read_catalog_psv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IDs and titles from pipe-separated Latin-1 catalogs, quarantining malformed lines."""
    source = Dataset(spark, data_dir).delivery("movie_psv_lines", "psv")
    catalog_df = inputs.CATALOG.parse(source, Output.fresh(spark, "read_catalog_psv"))
    return catalog_df.select(*POSITION_COLUMNS, "item_id", "title")


READ_CATALOG_PSV_SQL = f"""
    WITH decoded AS (
        SELECT *, [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw_line), '..')]
               AS characters
        FROM movie_psv_lines
    ), fields AS (
        SELECT *, [nullif(x, '') FOR x IN string_split(array_to_string(characters, ''), '|')] AS f
        FROM decoded
    )
    SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS item_id, f[2] AS title
    FROM fields WHERE len(f) = 24 AND {_is_integer_sql("f[1]")}
"""


def read_plays_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse TSV play logs into six string columns, quarantining malformed lines."""
    source = Dataset(spark, data_dir).delivery("play_lines", "tsv")
    return inputs.PLAYS.parse(source, Output.fresh(spark, "read_plays_tsv")).drop("seq")


READ_PLAYS_TSV_SQL = f"""
    SELECT file_name, line_no, f[1] AS userid, f[2] AS played_at, f[3] AS artid, f[4] AS artname,
           f[5] AS traid, f[6] AS traname
    FROM ({_split_tsv_sql("play_lines")}) WHERE len(f) = 6
"""


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid plays; rejected rows are quarantined and counted by reason."""
    source = Dataset(spark, data_dir).source("play_log")
    return prepare.clean_plays(Output.fresh(spark, "clean_plays"), source)


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to each track label, sorted by label so the result is deterministic."""
    return plays.build_track_dictionary(plays.clean(Dataset(spark, data_dir).plays))


TRACK_DICTIONARY_SQL = f"""
    SELECT row_number() OVER (ORDER BY label) - 1 AS track_idx, label
    FROM (SELECT DISTINCT label FROM ({CLEAN_PLAYS_SQL}))
"""


def prepare_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write play counts per user and track, and return them joined with the stored track labels."""
    source = Dataset(spark, data_dir).source("play_log")
    counts, dictionary = prepare.prepare_plays(
        Output.fresh(spark, "prepare_plays"), source
    )
    counts_with_labels = join_dimension(counts, dictionary, "track_idx")
    return counts_with_labels.select("user_id", "track_idx", "label", "play_count")


PREPARE_PLAYS_SQL = f"""
    SELECT user_id, track_idx, label, count(*) AS play_count
    FROM ({CLEAN_PLAYS_SQL}) JOIN ({TRACK_DICTIONARY_SQL}) USING (label) GROUP BY ALL
"""


def reindex_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the catalog's non-contiguous item IDs to dense indices, in catalog order."""
    return catalog.build_item_dictionary(Dataset(spark, data_dir).catalog)


REINDEX_CATALOG_SQL = f"""
    SELECT row_number() OVER (ORDER BY seq) - 1 AS item_idx, item_id, title FROM ({DEDUPLICATED_CATALOG})
"""


def remap_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each movie's dense index to the rating log, for tools that index items by position."""
    dataset = Dataset(spark, data_dir)
    return catalog.with_item_index(
        dataset.ratings, catalog.build_item_dictionary(dataset.catalog)
    )


REMAP_ITEM_IDS_SQL = f"""
    SELECT r.*, item_idx FROM rating_log r LEFT JOIN ({REINDEX_CATALOG_SQL}) USING (item_id)
"""


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV ratings, write them with dense item indices and return them joined with titles."""
    dataset = Dataset(spark, data_dir)
    ratings, dictionary = prepare.prepare_ratings(
        Output.fresh(spark, "prepare_ratings"),
        dataset.delivery("rating_lines", "csv", ".csv"),
        dataset.delivery("movie_csv_lines", "csv"),
    )
    ratings_with_titles = join_dimension(
        ratings, dictionary.drop("item_id"), "item_idx", "left"
    )
    return ratings_with_titles.select(
        *POSITION_COLUMNS, "user_id", "item_id", "item_idx", "rating", "title"
    )


PREPARE_RATINGS_SQL = f"""
    WITH movies AS (
        SELECT item_id, title, row_number() OVER (ORDER BY line_id) - 1 AS item_idx
        FROM ({_DEDUPLICATED_CSV_MOVIES})
    )
    SELECT file_name, line_no, user_id, item_id, item_idx, rating, title
    FROM ({_CSV_RATINGS}) LEFT JOIN movies USING (item_id)
"""


def validate_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating log by validation status, quarantining invalid rows."""
    dataset = Dataset(spark, data_dir)
    output = Output.fresh(spark, "validate_rating_log")
    return prepare.validate_ratings(
        output, dataset.source("rating_log"), dataset.source("movie_catalog")
    )


VALIDATE_RATING_LOG_SQL = """
    WITH judged AS (
        SELECT *, CASE
            WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL THEN 'incomplete'
            WHEN seq < max(seq) FILTER (rating IS NOT NULL) OVER (PARTITION BY user_id, item_id)
                THEN 'overwritten'
            WHEN rating = 0 THEN 'unrated'
            WHEN item_id IN (SELECT item_id FROM movie_catalog) THEN 'ok'
            ELSE 'unknown_item' END AS status
        FROM rating_log
    )
    SELECT status, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items
    FROM judged GROUP BY status
"""


def merge_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming rating files into the stored rating matrix and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = new_run_path(spark, "merge_rating_files")
    batch = dataset.delivery("rating_lines", "tsv", ".tsv")
    return merge.merge_ratings(
        spark, table_path, batch, initial=dataset.source("rating_log")
    )


MERGE_RATING_FILES_SQL = f"""
    WITH changes AS (
        SELECT user_id, item_id, max_by(rating, line_id) AS rating FROM ({_TSV_RATINGS})
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
    )
    SELECT user_id, item_id, coalesce(c.rating, s.rating) AS rating,
           CASE WHEN s.rating IS NULL THEN 'inserted' WHEN c.rating <> s.rating THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM ({LATEST_RATINGS}) s FULL JOIN changes c USING (user_id, item_id)
    WHERE coalesce(c.rating, s.rating) <> 0
"""


def merge_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming catalog files into the stored title dictionary and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = new_run_path(spark, "merge_catalog_files")
    batch = dataset.delivery("movie_csv_lines", "csv")
    return merge.merge_catalog(
        spark, table_path, batch, initial=dataset.source("movie_catalog")
    )


MERGE_CATALOG_FILES_SQL = f"""
    SELECT item_id, row_number() OVER (ORDER BY s.seq NULLS LAST, c.line_id) - 1 AS item_idx,
           if(c.line_id IS NULL, s.title, c.title) AS title,
           CASE WHEN s.seq IS NULL THEN 'inserted'
                WHEN c.line_id IS NOT NULL AND c.title IS DISTINCT FROM s.title THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM ({DEDUPLICATED_CATALOG}) s FULL JOIN ({_DEDUPLICATED_CSV_MOVIES}) c USING (item_id)
"""


def merge_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add incoming play logs to the stored play counts and return the result."""
    dataset = Dataset(spark, data_dir)
    table_path = new_run_path(spark, "merge_play_files")
    batch = dataset.delivery("play_lines", "tsv")
    return merge.merge_plays(
        spark, table_path, batch, initial=dataset.source("play_log")
    )


MERGE_PLAY_FILES_SQL = f"""
    WITH plays AS (
        SELECT *, false AS added FROM ({CLEAN_PLAYS_SQL})
        UNION ALL SELECT *, true FROM ({clean_plays_sql(f"({READ_PLAYS_TSV_SQL})")})
    ), tracks AS (
        SELECT label, bool_and(added) AS is_new_track,
               row_number() OVER (ORDER BY bool_and(added), label) - 1 AS track_idx
        FROM plays GROUP BY label
    )
    SELECT user_id, track_idx, label, count(*) AS play_count,
           count(*) FILTER (added) AS added_plays, is_new_track
    FROM plays JOIN tracks USING (label) GROUP BY ALL
"""
