"""Deterministic hash buckets. Unlike ``rand``, they are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a bucket from 0 to ``n_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def explode_buckets(n_buckets: int | Column) -> Column:
    """Replicate the row once for each bucket from 0 to ``n_buckets - 1``."""
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets).cast("bigint") - 1))
