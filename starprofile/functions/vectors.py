"""Euclidean distances: between array columns, and between the rows of NumPy matrices in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_DISTANCE_BATCH_SIZE = 250_000


def squared_distance(a: Column | str, b: Column | str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)


def round_features(features: Column | str) -> Column:
    """Z-scores to twelve decimals, so that points are equal if only rounding noise parts them."""
    return F.transform(features, lambda x: F.rint(x * 1e12) / 1e12)


def deterministic_uniform(key: str, seed: int) -> Column:
    """A random number in [0, 1) that depends only on the key, so reruns and retries agree."""
    return F.expr(f"shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2**53}D")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix with one row each."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def squared_distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances from the rows of ``a`` to those of ``b``, by one matrix product."""
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), (b * b).sum(axis=1)])
    squares = left @ right.T
    return np.maximum(squares, 0, out=squares)


def distance_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances from the rows of ``a`` to those of ``b``; exactly 0 between equal rows."""
    squares = squared_distance_matrix(a, b)
    # The matrix product loses its digits for rows that nearly coincide.
    close = np.flatnonzero(squares <= 1e-6 * (a * a).sum(axis=1, keepdims=True))
    i, j = np.divmod(close, len(b))
    squares[i, j] = ((a[i] - b[j]) ** 2).sum(axis=1)
    return np.sqrt(squares, out=squares)


def find_nearest_centroid(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each row, the index of the nearest centre; the first of several."""
    lengths = (centres**2).sum(axis=1)
    apart = ((centres[:, None] - centres) ** 2).sum(axis=2)
    if np.count_nonzero(apart <= 1e-8 * lengths) > len(centres):
        # The much faster matrix product cannot tell centres this close from each other.
        return np.argmin(
            [((matrix - centre) ** 2).sum(axis=1) for centre in centres], axis=0
        )
    return (matrix @ centres.T - lengths / 2).argmax(axis=1)


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Slices of rows whose distances to ``n_columns`` others fit the processor's cache."""
    step = max(16, _DISTANCE_BATCH_SIZE // n_columns)
    return (slice(first, first + step) for first in range(0, n_rows, step))
