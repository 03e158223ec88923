"""Mergeable quantile sketches as plain tables of ``keys..., bucket, n`` (DDSketch; Masson, 2019).

Buckets grow geometrically, so quantile estimates have at most 1% relative error and a sketch has at
most a few thousand rows. Merging sums the counts and is order-independent, so sketches for
different groups or days can be stored and combined later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, ln, when

RELATIVE_ACCURACY = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Values at or below this threshold fall into bucket 0 and are reported as 0.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of a non-negative column per key, ignoring nulls. Only counts are shuffled."""
    log_index = ln(
        greatest(value_col, lit(MIN_INDEXABLE_VALUE)) / MIN_INDEXABLE_VALUE
    ) / math.log(BUCKET_GROWTH_FACTOR)
    buckets = df.dropna(subset=value_col).groupBy(
        *keys, ceil(log_index).alias("bucket")
    )
    return buckets.agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the count ``n`` and the smallest value whose CDF reaches each named quantile."""
    bucket_value = F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        2 * MIN_INDEXABLE_VALUE / (BUCKET_GROWTH_FACTOR + 1)
    )
    key_window = Window.partitionBy(*keys)
    cdf_df = sketches.withColumns(
        {
            "value": when(col("bucket") > 0, bucket_value).otherwise(0.0),
            "covered": F.sum("n").over(key_window.orderBy("bucket"))
            / F.sum("n").over(key_window),
        }
    )
    quantile_cols = (
        F.min(when(col("covered") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    )
    return cdf_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
