"""DuckDB SQL fragments shared by multiple queries."""

COMPLETE_RATINGS = """
    SELECT seq, user_id, item_id, rating FROM rating_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

LATEST_RATINGS = f"""
    SELECT user_id, item_id, rating, seq FROM ({COMPLETE_RATINGS})
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, item_id) AND rating <> 0
"""

MEAN_RATINGS = f"""
    SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_rows
    FROM ({COMPLETE_RATINGS}) GROUP BY user_id, item_id HAVING avg(rating) <> 0
"""

DEDUPLICATED_CATALOG = """
    SELECT item_id, title, seq FROM movie_catalog WHERE item_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY item_id)
"""

REQUESTED_VECTORS = (
    "SELECT * FROM user_vectors WHERE user_id IN (SELECT user_id FROM rec_requests)"
)

# Vector similarity and distance expressions; the two tables must be aliased as a and b.
DOT_PRODUCT = "list_dot_product(a.features, b.features)"
DISTANCE = "list_distance(a.features, b.features)"


def clean_plays_sql(table: str) -> str:
    """Build SQL that selects the valid plays from a six-column play log."""
    return f"""
        SELECT try_cast(userid[6:] AS BIGINT) AS user_id, traid,
               traname || ' - ' || artname AS label
        FROM {table}
        WHERE played_at IS NOT NULL AND artid IS NOT NULL AND artname IS NOT NULL
          AND traid IS NOT NULL AND traname NOT IN ('[Untitled]', 'Untitled')
          AND regexp_full_match(userid[6:], '[0-9]{{1,18}}')
    """


def cluster_assignments_sql(entity: str) -> str:
    """Build SQL that assigns each ``user`` or ``item`` to its nearest stored cluster center."""
    return f"""
        SELECT {entity}_id, cluster_id, pow({DISTANCE}, 2) AS squared_distance
        FROM {entity}_vectors a, cluster_centers b
        QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY {DISTANCE}, cluster_id) = 1
    """


def top_n_per_key_sql(query: str, key: str, order_by: str, n: int | str) -> str:
    """Build SQL that selects the top ``n`` rows per key and adds a ``rank`` column."""
    return f"""
        SELECT *, (row_number() OVER (PARTITION BY {key} ORDER BY {order_by}))::INTEGER AS rank
        FROM ({query}) QUALIFY rank <= {n}
    """


def join_titles_sql(query: str) -> str:
    """Build SQL that left-joins catalog titles to ``query`` on ``item_id``."""
    return f"SELECT r.*, c.title FROM ({query}) r LEFT JOIN ({DEDUPLICATED_CATALOG}) c USING (item_id)"
