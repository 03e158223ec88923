"""String expressions for user ids, track labels and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    substr,
    transform,
)

# Eighteen digits always fit in a 64-bit integer.
INTEGER_PATTERN = "[0-9]{1,18}"

# Downstream consumers of the outputs depend on these strings.
USER_ID_PREFIX = "user_"
LABEL_SEPARATOR = " - "
CLUSTER_LABEL_FORMAT = "cluster %s"
REPORT_LINE_FORMAT = "User %s should listen to: [%s]"


def has_numeric_user_id(user_id_col: str) -> Column:
    """Check that only digits follow the five-character prefix, which is not itself validated."""
    return _strip_user_prefix(user_id_col).rlike(rf"\A{INTEGER_PATTERN}\z")


def parse_user_id(user_id_col: str) -> Column:
    """Parse the numeric suffix of a user id; null if it is not a valid integer."""
    return _strip_user_prefix(user_id_col).try_cast("bigint")


def track_label(track_col: str, artist_col: str) -> Column:
    """Build ``track - artist``, used as the track key because the log's own ids are unreliable."""
    return concat_ws(LABEL_SEPARATOR, track_col, artist_col)


def cluster_label(cluster_id_col: str) -> Column:
    """Format a cluster's display name, numbered from 1."""
    return format_string(CLUSTER_LABEL_FORMAT, col(cluster_id_col) + 1)


def report_line(user_id_col: str, names: Column) -> Column:
    """Format a user's recommendations as one readable line, with each name in single quotes."""
    quoted = transform(names, lambda name: concat(lit("'"), name, lit("'")))
    return format_string(REPORT_LINE_FORMAT, col(user_id_col), concat_ws(", ", quoted))


def _strip_user_prefix(user_id_col: str) -> Column:
    return substr(col(user_id_col), lit(len(USER_ID_PREFIX) + 1))
