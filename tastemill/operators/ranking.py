"""Convert scores into ranked lists. Ties are always broken by ascending item id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tastemill.functions.text import report_line
from tastemill.operators.indexing import number_within
from tastemill.operators.matrix import PAIR_COLUMNS

DEFAULT_TOP_N = 5

# Compare scores at this precision so that floating-point summation order doesn't affect ties.
SCORE_DECIMALS = 9


def top_k(
    df: DataFrame, key: str, order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key by a unique ordering, with a 1-based ``rank`` after the key.

    Spark limits each group to ``k`` rows before the shuffle, so skewed keys cost nothing extra.
    This applies only up to a configured threshold; larger ``k`` is ranked across range partitions.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        window = Window.partitionBy(key).orderBy(*order_by)
        ranked = df.withColumn("rank", row_number().over(window))
    else:
        ranked = number_within(df, [key], order_by, "rank")
    other_cols = [name for name in df.columns if name not in (key, "rank")]
    return ranked.filter(col("rank") <= k).select(
        key, col("rank").cast("int"), *other_cols
    )


def top_n_items(
    scores: DataFrame,
    n: int = DEFAULT_TOP_N,
    by: str | Column = "score",
    key: str = "user_id",
) -> DataFrame:
    """Return the ``n`` items with the highest value of ``by`` per key."""
    return top_k(scores, key, [desc(by), "item_id"], n)


def rounded_score() -> Column:
    """Return ``score`` rounded to the precision used for ranking."""
    return F.round("score", SCORE_DECIMALS)


def exclude_seen_items(scores: DataFrame, cells: DataFrame) -> DataFrame:
    """Remove the items that each user has already rated."""
    return scores.join(cells.select(*PAIR_COLUMNS), list(PAIR_COLUMNS), "left_anti")


def collect_by_rank(value: str | Column) -> Column:
    """Return an aggregate expression that collects ``value`` into an array ordered by rank."""
    value = col(value) if isinstance(value, str) else value
    entry = when(col("rank").isNotNull(), struct("rank", value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def nest_recommendations(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per user with a ``recommendations`` array, which may be empty."""
    grouped = (
        users.select("user_id")
        .join(recommendations, "user_id", "left")
        .groupBy("user_id")
    )
    return grouped.agg(
        collect_by_rank(struct("item_id", "score")).alias("recommendations")
    )


def flatten(nested: DataFrame) -> DataFrame:
    """Explode the output of :func:`nest_recommendations` into ``user_id, rank, item_id, score``."""
    exploded = nested.select("user_id", posexplode("recommendations"))
    return exploded.select("user_id", (col("pos") + 1).alias("rank"), "col.*")


def report_lines(
    recommendations: DataFrame, users: DataFrame, name_col: str = "title"
) -> DataFrame:
    """Format one ``report_line`` per user, or per request if ``users`` has a ``request_id``.

    Items with a null name fall back to their id.
    """
    keys = [key for key in ("request_id", "user_id") if key in users.columns]
    names = collect_by_rank(coalesce(name_col, col("item_id").cast("string")))
    grouped = users.select(*keys).join(recommendations, keys, "left").groupBy(*keys)
    return grouped.agg(report_line("user_id", names).alias("report_line"))


def compute_ranking_metrics(
    ranked: DataFrame, relevant: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return one row of metrics for top-``n`` lists against the distinct pairs in ``relevant``.

    Each metric is averaged over users with at least one relevant item. ``ndcg`` discounts hits by
    rank and is 1 for a list that starts with as many relevant items as it can hold.
    """
    joined = relevant.select(*PAIR_COLUMNS).join(
        ranked.select(*PAIR_COLUMNS, "rank"), list(PAIR_COLUMNS), "left"
    )
    user_stats = joined.groupBy("user_id").agg(
        count("*").alias("wanted"),
        count("rank").alias("hits"),
        expr("coalesce(sum(1 / log2(rank + 1)), 0) AS gain"),
    )
    ideal_dcg = (
        f"aggregate(sequence(1, least(wanted, {n})), 0D, (g, r) -> g + 1 / log2(r + 1))"
    )
    return user_stats.selectExpr(
        "count(*) AS n_users",
        "avg(sign(hits)) AS hit_rate",
        f"avg(hits / {n}) AS precision",
        "avg(hits / wanted) AS recall",
        f"avg(gain / {ideal_dcg}) AS ndcg",
    )
