"""Dense NumPy reference implementations for test data that fits in memory."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tastemill.queries import shared_sql
from tests.support import query_pandas


def read_complete_ratings(data_dir: str) -> pd.DataFrame:
    return query_pandas(data_dir, f"{shared_sql.COMPLETE_RATINGS} ORDER BY seq")


def get_latest_cells(ratings: pd.DataFrame) -> pd.DataFrame:
    latest = ratings.sort_values("seq").drop_duplicates(
        ["user_id", "item_id"], keep="last"
    )
    return latest[latest.rating != 0]


def titles(data_dir: str) -> pd.Series:
    return (
        query_pandas(data_dir, shared_sql.DEDUPLICATED_CATALOG)
        .set_index("item_id")
        .title.sort_index()
    )


def read_play_cells(data_dir: str) -> pd.DataFrame:
    """Read play counts as user-item matrix cells, using the track label as ``item_id``."""
    plays_sql = shared_sql.clean_plays_sql("play_log")
    columns = "user_id, label AS item_id, count(*)::DOUBLE AS rating"
    return query_pandas(data_dir, f"SELECT {columns} FROM ({plays_sql}) GROUP BY ALL")


def to_dense_matrix(cells: pd.DataFrame) -> pd.DataFrame:
    """Pivot cells into a zero-filled user-item matrix."""
    return cells.pivot(index="user_id", columns="item_id", values="rating").fillna(0.0)


def vectors(df: pd.DataFrame, key: str) -> pd.DataFrame:
    """Stack the ``features`` column into a matrix indexed and sorted by ``key``."""
    return pd.DataFrame(np.stack(df.features), index=df[key]).sort_index()


def read_vectors(path: str, key: str) -> pd.DataFrame:
    return vectors(pd.read_parquet(path), key)


def distances(left, right) -> np.ndarray:
    column_pairs = zip(np.asarray(left).T, np.asarray(right).T)
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in column_pairs))


def sum_pairwise_distances(points) -> float:
    return distances(points, points).sum() / 2


def weighted_sums(
    user_vectors: pd.DataFrame, rater_vectors: pd.DataFrame, matrix: pd.DataFrame
) -> pd.DataFrame:
    weights = 1 / (1 + distances(user_vectors, rater_vectors.loc[matrix.index]))
    return pd.DataFrame(
        weights @ matrix.values, index=user_vectors.index, columns=matrix.columns
    )


def compute_truncated_svd(
    matrix: pd.DataFrame, rank: int = 10
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return the top singular values and right singular vectors. Requires matrix rank >= ``rank``."""
    eigenvalues, left_vectors = np.linalg.eigh(matrix.values @ matrix.values.T)
    sigmas = np.sqrt(eigenvalues[::-1][:rank])
    left_vectors = left_vectors[:, ::-1][:, :rank]
    return sigmas, pd.DataFrame(
        matrix.values.T @ left_vectors / sigmas, index=matrix.columns
    )


def embed(
    matrix: pd.DataFrame, sigmas: np.ndarray, right_vectors: pd.DataFrame
) -> pd.DataFrame:
    return (
        matrix.reindex(columns=right_vectors.index, fill_value=0.0)
        @ right_vectors
        / np.sqrt(sigmas)
    )


def lookup_pairs(matrix: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
    """Look up user-item pairs in a matrix, returning NaN for unknown users or items."""
    row_idx = matrix.index.get_indexer(pairs.user_id)
    col_idx = matrix.columns.get_indexer(pairs.item_id)
    return np.where(
        (row_idx >= 0) & (col_idx >= 0), matrix.values[row_idx, col_idx], np.nan
    )


def solve_ridge(
    matrix: pd.DataFrame, fixed_factors: pd.DataFrame, reg_param: float
) -> pd.DataFrame:
    """Solve a ridge regression for each row's factors, holding the column factors fixed."""
    factors = fixed_factors.loc[matrix.columns].values
    solutions = []
    for row in matrix.values:
        observed = factors[row != 0]
        normal_matrix = observed.T @ observed + reg_param * len(observed) * np.eye(
            factors.shape[1]
        )
        solutions.append(np.linalg.solve(normal_matrix, observed.T @ row[row != 0]))
    return pd.DataFrame(solutions, index=matrix.index)


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_top_n(
    recs: pd.DataFrame, scores: pd.DataFrame, n: int = 5, rtol: float = 1e-9
) -> None:
    """Assert that ``recs`` holds each user's top ``n`` scores in rank order. NaN marks a non-candidate."""
    recs = recs.sort_values(["user_id", "rank"])
    top_scores = -np.sort(-scores.sort_index().values, axis=1)[:, :n]
    assert not recs.duplicated(["user_id", "item_id"]).any()
    assert (recs["rank"] == recs.groupby("user_id").cumcount() + 1).all()
    np.testing.assert_allclose(
        recs.score, top_scores[~np.isnan(top_scores)], rtol=rtol, atol=1e-15
    )
    np.testing.assert_allclose(
        recs.score, lookup_pairs(scores, recs), rtol=rtol, atol=1e-15
    )
