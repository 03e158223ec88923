"""Predefined queries, each a function that takes a SparkSession and a data directory.

Queries that can be expressed in plain SQL have an equivalent DuckDB statement next to the function,
with the same name in uppercase and an ``_SQL`` suffix. The tests compare the two results. Queries
that write output do so in a new directory under the session's shared directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries
