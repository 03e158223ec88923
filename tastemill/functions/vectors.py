"""Arithmetic on ``array<double>`` columns.

Sums are unrolled because higher-order functions such as ``zip_with`` are interpreted, whereas
plain arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, size

# Above this dimension the generated method is too large for the JVM to compile.
MAX_UNROLLED_WIDTH = 32


def get_vector_dim(vectors: DataFrame) -> int:
    """Return the dimension of the ``features`` column, or 0 for an empty DataFrame."""
    row = vectors.select(size("features")).first()
    return row[0] if row else 0


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the dot product of two vector columns; null if either is null."""
    return _sum_elementwise("{a} * {b}", left_col, right_col, dim)


def squared_distance(left_col: str, right_col: str, dim: int) -> Column:
    """Compute the squared Euclidean distance of two vector columns; exactly 0 for equal vectors."""
    return _sum_elementwise("({a} - {b}) * ({a} - {b})", left_col, right_col, dim)


def scale_vector(vector_col: str, weights: list[float]) -> Column:
    """Truncate a vector column to ``len(weights)`` elements and multiply each by its weight."""
    terms = (
        f"{vector_col}[{j}] * {float(weight)!r}D" for j, weight in enumerate(weights)
    )
    return expr(f"array({', '.join(terms)})")


def random_vector(key_col: str, dim: int, seed: int = 0, scale: float = 1.0) -> Column:
    """Generate uniform values between ``-scale`` and ``scale``, deterministic per key and seed."""
    terms = (
        f"xxhash64({key_col}, {j}, {seed}) * {scale / 2**63!r}D" for j in range(dim)
    )
    return expr(f"array({', '.join(terms)})")


def _sum_elementwise(template: str, left_col: str, right_col: str, dim: int) -> Column:
    if 0 < dim <= MAX_UNROLLED_WIDTH:
        terms = (
            template.format(a=f"{left_col}[{j}]", b=f"{right_col}[{j}]")
            for j in range(dim)
        )
        return expr(" + ".join(terms))
    terms = (
        f"zip_with({left_col}, {right_col}, (a, b) -> {template.format(a='a', b='b')})"
    )
    return expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
