"""The inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantized with its own codebook, and a cell is a pair of codewords, one
from each. Two codebooks of size k give k * k cells for 2 * k distance computations per vector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_ITERATIONS = 12
_RECALL_SAMPLE_SIZE = 2000
_ROW_BATCH_SIZE = 250


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of cells to probe, and the recall measured at that probe count."""

    codebooks: tuple[np.ndarray, ...]
    n_probes: int = 1
    recall: float = 1.0

    @property
    def n_cells(self) -> int:
        return len(self.codebooks[0]) * len(self.codebooks[1])

    def nearest_cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return each vector's ``n`` nearest cells in order, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell in
        one of the grid's rows. Each step is vectorized across all input vectors.
        """
        halves = np.array_split(vectors, 2, axis=1)
        (rows, row_cost), (columns, column_cost) = (
            _find_nearest_codewords(half, codebook, n)
            for half, codebook in zip(halves, self.codebooks)
        )
        column_cost = np.pad(column_cost, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros(rows.shape, np.int64)
        cost = row_cost + column_cost[:, :1]
        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), n), np.int32)
        for step in range(n):
            i = cost[:, : step + 1].argmin(axis=1)
            j = frontier[vector_idx, i]
            cells[:, step] = (
                rows[vector_idx, i] * len(self.codebooks[1]) + columns[vector_idx, j]
            )
            frontier[vector_idx, i] = j + 1
            cost[vector_idx, i] = (
                row_cost[vector_idx, i] + column_cost[vector_idx, j + 1]
            )
        return cells


def fit_index(
    sample: np.ndarray,
    n_codewords: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> MultiIndex:
    """Train the codebooks and increase the probe count until it reaches the target recall.

    The target must be met on two sets of pairs: the least similar matches found in the sample by
    brute force, and synthetic pairs made by rotating sampled vectors in a random direction to a
    similarity of exactly ``min_cosine``.
    """
    rng = np.random.default_rng(seed)
    halves = np.array_split(sample, 2, axis=1)
    index = MultiIndex(
        tuple(_train_codebook(half, n_codewords, rng) for half in halves)
    )
    queries = sample[np.arange(_RECALL_SAMPLE_SIZE) % len(sample)]
    pair_sets = [
        _find_farthest_matches(sample, min_cosine),
        (queries, _rotate_randomly(queries, min_cosine, rng)),
    ]
    n_probes = 1
    while True:
        recalls = np.min(
            [_compute_recall_curve(index, *pairs, n_probes) for pairs in pair_sets],
            axis=0,
        )
        if recalls[-1] >= target_recall:
            cutoff_idx = int(np.searchsorted(recalls, target_recall))
            return replace(
                index, n_probes=cutoff_idx + 1, recall=float(recalls[cutoff_idx])
            )
        n_probes = min(4 * n_probes, index.n_cells)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_codeword_costs(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_codewords(
    points: np.ndarray, codebook: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    costs = _compute_codeword_costs(points, codebook)
    order = np.argsort(costs, axis=1, kind="stable")[:, :n]
    return order, np.take_along_axis(costs, order, axis=1)


def _train_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = rng.choice(points, min(n_codewords, len(points)), replace=False)
    batches = np.array_split(points, len(points) // _RECALL_SAMPLE_SIZE + 1)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [
                _compute_codeword_costs(batch, codebook).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, points)
        np.divide(sums, counts[:, None], out=codebook, where=counts[:, None] > 0)
    return codebook


def _find_farthest_matches(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each of the first ``_RECALL_SAMPLE_SIZE`` vectors with its least similar match, if any."""
    query_indices, neighbor_indices = [], []
    for start in range(0, min(len(sample), _RECALL_SAMPLE_SIZE), _ROW_BATCH_SIZE):
        cosines = sample[start : start + _ROW_BATCH_SIZE] @ sample.T
        np.fill_diagonal(cosines[:, start:], np.inf)
        cosines[cosines < min_cosine] = np.inf
        matched_rows = np.flatnonzero(np.isfinite(cosines).any(axis=1))
        query_indices.append(start + matched_rows)
        neighbor_indices.append(cosines[matched_rows].argmin(axis=1))
    return (
        sample[np.concatenate(query_indices)],
        sample[np.concatenate(neighbor_indices)],
    )


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    if vectors.shape[1] == 1:
        return vectors
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def _compute_recall_curve(
    index: MultiIndex, queries: np.ndarray, neighbors: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return the fraction of neighbors found in the first 1, 2, ... ``n_probes`` cells probed."""
    if not len(queries):
        return np.ones(n_probes)
    hits = index.nearest_cells(queries, n_probes) == index.nearest_cells(neighbors, 1)
    return hits.sum(axis=0).cumsum() / len(queries)
