"""K-Means centroid initialization using k-means|| (Bahmani et al., 2012).

Candidates are sampled in a few passes over all points, favouring points far from the existing
candidates. The same candidates are then reused for every restart and every cluster count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starprofile.functions.vectors import (
    as_matrix,
    distance_matrix,
    round_features,
    deterministic_uniform,
)
from starprofile.operators.groups import top_per_group
from starprofile.runtime import collect_distinct_values, register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLING_ROUNDS = 4
_SAMPLES_PER_CLUSTER = 8
_NUM_RESTARTS = 3


def sample_candidates(points: DataFrame, k: int, seed: int) -> dict[str, np.ndarray]:
    """Sample more than ``k`` distinct candidates per segment, or else all its distinct points."""
    sampled: dict[str, set[tuple]] = defaultdict(set)
    candidates: dict[str, np.ndarray] = {}
    n_samples = _SAMPLES_PER_CLUSTER * k
    for round_number in count(1):
        sample_key = deterministic_uniform(
            "location_id", seed * 1000 + round_number
        ).alias("luck")
        keyed_points = points.select(
            "segment", round_features("features").alias("features"), sample_key
        )
        batch_samples = keyed_points.mapInArrow(
            partial(_sample_batch_candidates, candidates, n_samples),
            keyed_points.schema,
        )
        round_sample = top_per_group(
            batch_samples, ["segment"], ["luck"], n_samples, "place"
        )
        rows = collect_distinct_values(round_sample, "candidates")
        for row in rows:
            sampled[row.segment].add(tuple(row.features))
        candidates = {
            segment: np.array(sorted(vectors)) for segment, vectors in sampled.items()
        }
        if not any(
            round_number < _SAMPLING_ROUNDS or len(sampled[row.segment]) <= k
            for row in rows
        ):
            return candidates


def select_initial_centroids(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates several times and return the lowest-inertia centroids."""
    runs = [
        _fit_weighted_kmeans(candidates, weights, k, rng) for _ in range(_NUM_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centroids: weights
        @ distance_matrix(candidates, centroids).min(axis=1) ** 2,
    )


def split_by_segment(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by segment, yielding ``(segment, batch)`` pairs."""
    for batch in batches:
        for segment in batch["segment"].unique().to_pylist():
            yield segment, batch.filter(pc.equal(batch["segment"], segment))


def _fit_weighted_kmeans(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd's algorithm."""
    centroid_indices = [rng.choice(len(candidates), p=weights / weights.sum())]
    min_sq_distances = distance_matrix(candidates[centroid_indices], candidates)[0] ** 2
    for _ in range(1, k):
        costs = weights * min_sq_distances
        trial_indices = rng.choice(
            len(candidates), size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        trial_sq_distances = np.minimum(
            min_sq_distances,
            distance_matrix(candidates[trial_indices], candidates) ** 2,
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        centroid_indices.append(trial_indices[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]

    centroids = candidates[centroid_indices]
    previous_labels = None
    weighted = np.column_stack([weights, candidates * weights[:, None]])
    for _ in candidates:
        labels = distance_matrix(candidates, centroids).argmin(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        sums = np.eye(k)[labels].T @ weighted
        previous_labels = labels
        np.divide(sums[:, 1:], sums[:, :1], out=centroids, where=sums[:, :1] > 0)
    return centroids


def _sample_batch_candidates(
    candidates: Mapping[str, np.ndarray], n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample up to ``n`` points per batch and segment, weighted by squared distance.

    The points with the lowest sampling key (``luck``) are selected. Each key is an exponential
    variate divided by the point's weight, which avoids an extra pass to sum the weights
    (Efraimidis and Spirakis, 2006).
    """
    for segment, batch in split_by_segment(batches):
        weights = np.ones(len(batch))
        if segment in candidates:
            weights = (
                distance_matrix(as_matrix(batch["features"]), candidates[segment]).min(
                    1
                )
                ** 2
            )
        eligible = np.flatnonzero(weights)
        sample_keys = -np.log1p(-batch["luck"].to_numpy()[eligible]) / weights[eligible]
        selected = np.argsort(sample_keys)[:n]
        yield batch.drop_columns("luck").take(eligible[selected]).append_column(
            "luck", pa.array(sample_keys[selected])
        )
