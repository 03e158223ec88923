"""NumPy helpers for code that runs on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Entries per block in pairwise computations, sized to fit in a core's CPU cache.
BLOCK_ENTRIES = 1 << 17

# Squared distances below this fraction of the squared norm have lost precision to cancellation.
CANCELLATION_TOLERANCE = 1e-6


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_binary_buffers(column: pa.ChunkedArray) -> Iterator[pa.Buffer]:
    """Yield zero-copy views of a non-null binary column's values; Arrow scalars would copy them."""
    for chunk in filter(len, column.chunks):
        _, offset_buffer, data = chunk.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64 if chunk.type == pa.large_binary() else np.int32
        )
        for start, end in pairwise(
            offsets[chunk.offset : chunk.offset + len(chunk) + 1].tolist()
        ):
            yield data[start:end]


def iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix of the given shape into cache-sized blocks."""
    step = max(BLOCK_ENTRIES // max(n_columns, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each sorted integer's zero-based position within its run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1))
    return np.arange(len(values)) - starts.repeat(np.diff(starts, append=len(values)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


def lookup_sorted_ids(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``query_ids`` found in the sorted ``ids``, and their indices there."""
    indices = np.searchsorted(ids, query_ids)
    found = (
        ids.take(indices, mode="clip") == query_ids
        if len(ids)
        else np.zeros(len(query_ids), bool)
    )
    return found, indices[found]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def augment_left(matrix: np.ndarray) -> np.ndarray:
    """Augment rows so that ``augment_left(a) @ augment_right(b).T`` gives squared distances."""
    return np.column_stack([matrix, squared_norms(matrix), np.ones(len(matrix))])


def augment_right(matrix: np.ndarray) -> np.ndarray:
    """Build the right operand for :func:`augment_left`, column-major since it is transposed."""
    augmented = np.column_stack(
        [-2 * matrix, np.ones(len(matrix)), squared_norms(matrix)]
    )
    return np.asfortranarray(augmented)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between all rows of two augmented matrices.

    Most distances come from a single matrix product. Very close pairs are recomputed from their
    differences, so equal vectors have a distance of exactly 0.
    """
    sq_distances = left @ right.T
    close_pairs = np.flatnonzero(
        sq_distances < CANCELLATION_TOLERANCE * left[:, -2].max(initial=0)
    )
    if len(close_pairs):
        rows, columns = np.divmod(close_pairs, len(right))
        sq_distances[rows, columns] = squared_norms(
            left[rows, :-2] + right[columns, :-2] / 2
        )
    return np.sqrt(sq_distances, out=sq_distances)


def inverse_distance_weights(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the weights ``1 / (1 + distance)`` between all rows of two augmented matrices."""
    weights = pairwise_distances(left, right)
    weights += 1
    return np.reciprocal(weights, out=weights)


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center (lowest index on ties) and the squared distance to it."""
    nearest = np.empty(len(points), dtype=np.int64)
    min_sq_distances = np.empty(len(points))
    for rows in iter_row_blocks(len(points), len(centers)):
        sq_distances = sum(
            np.subtract.outer(a, b) ** 2 for a, b in zip(points[rows].T, centers.T)
        )
        nearest[rows], min_sq_distances[rows] = sq_distances.argmin(
            axis=1
        ), sq_distances.min(axis=1)
    return nearest, min_sq_distances


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each row's top ``n`` scores, descending; lowest index first on ties."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def sum_rows_by_label(
    labels: np.ndarray, matrix: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum the rows grouped by label, where labels range from 0 to ``n_labels - 1``."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in matrix.T]
    )
