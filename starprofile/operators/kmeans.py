"""Batched K-Means that shares data passes across initializations, values of k and segments.

``pyspark.ml`` fits one initialization per call and does not accept initial centroids, so a sweep
of nine values of k with ten initializations each would scan the points ninety times per
iteration. Here each iteration of Lloyd's algorithm is one Spark job that updates every
unconverged fit: tasks compute partial sums per cluster, and only those totals are collected.

Points have ``location_id`` and ``features``. An optional ``segment`` column separates data sets
that are clustered independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.functions.vectors import as_matrix, find_nearest_centroid
from starprofile.operators.seeding import (
    select_initial_centroids,
    sample_candidates,
    split_by_segment,
)
from starprofile.runtime import cached, register_pickle_by_value

register_pickle_by_value(__name__)

# Up to this many partitions, partial sums are collected directly; above it, Spark merges them first.
_MAX_DIRECT_PARTITIONS = 32
_TOTALS_SCHEMA = (
    "fit bigint, slot bigint, total double, first_id bigint, n_partitions bigint"
)
_MERGE_AGGREGATIONS = {"total": "sum", "first_id": "min", "n_partitions": "sum"}
# Over-relaxation factor. Any step under twice the distance to the mean still lowers the inertia.
_OVERSHOOT = 1.9


@dataclass(frozen=True)
class KMeansSettings:
    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    # A fit has converged when the sum of its squared centroid shifts is at most this value.
    tolerance: float = 1e-4


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A clustering that assigns every point of a segment to its nearest centroid.

    The cluster statistics are populated after a pass over the points.
    """

    centres: np.ndarray
    segment: str = ""
    start: int = 0
    iterations: int = 0
    means: np.ndarray | None = None
    sizes: np.ndarray | None = None
    inertia: float = np.inf
    # Zero-based label of each cluster, assigned in order of the clusters' smallest location ids.
    cluster_ids: np.ndarray | None = None
    # Offset from each centroid to its cluster mean in the previous iteration.
    last_shifts: np.ndarray | float = 0.0

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def movement(self) -> float:
        return float(((self.means - self.centres) ** 2).sum())


def fit_all_starts(
    points: DataFrame, ks: Sequence[int], settings: KMeansSettings = DEFAULT_SETTINGS
) -> list[KMeansFit]:
    """Fit every initialization for each segment and each k below its distinct point count."""

    def has_converged(fit: KMeansFit) -> bool:
        # Outliers can shrink all other distances below the tolerance, so the inertia
        # reduction from another iteration must also be negligible.
        inertia_reduction = fit.sizes @ ((fit.means - fit.centres) ** 2).sum(axis=1)
        return (
            fit.movement <= settings.tolerance
            and inertia_reduction <= 1e-5 * fit.inertia
        )

    with cached(_select_fit_columns(points)) as cached_points:
        initial_fits = list(_generate_initial_fits(cached_points, ks, settings))
        return _run_iterations(
            cached_points,
            initial_fits,
            has_converged,
            settings.max_iterations,
            _overrelaxed_step,
        )


def select_best_fits(fits: Iterable[KMeansFit]) -> list[KMeansFit]:
    """Return the lowest-inertia fit per segment and k, preferring fits with no empty clusters."""
    best_fits: dict[tuple[str, int], KMeansFit] = {}
    for fit in sorted(fits, key=lambda f: (not f.sizes.all(), f.inertia, f.start)):
        best_fits.setdefault((fit.segment, fit.k), fit)
    return [best_fits[key] for key in sorted(best_fits)]


def fit_from_centroids(
    points: DataFrame, centres: np.ndarray, settings: KMeansSettings = DEFAULT_SETTINGS
) -> KMeansFit:
    """Run Lloyd's algorithm from the given centroids. The result's ``means`` are the final ones."""

    def has_converged(fit: KMeansFit) -> bool:
        return fit.movement <= settings.tolerance

    with cached(_select_fit_columns(points)) as cached_points:
        return _run_iterations(
            cached_points, [KMeansFit(centres)], has_converged, settings.max_iterations
        )[0]


def label(points: DataFrame, fits: Sequence[KMeansFit]) -> DataFrame:
    """Add ``labels``: the point's cluster in each fit of its segment, in the order of ``fits``."""

    def append_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features, segment_fits in _split_by_segment(
            batches, dict(enumerate(fits))
        ):
            labels = [
                fit.cluster_ids[find_nearest_centroid(features, fit.centres)]
                for fit in segment_fits.values()
            ]
            flat_labels = pa.array(np.column_stack(labels).ravel(), pa.int32())
            offsets = np.arange(len(features) + 1) * len(segment_fits)
            yield batch.append_column(
                "labels", pa.ListArray.from_arrays(offsets, flat_labels)
            )

    segmented_df = _with_segment(points)
    schema = f"{segmented_df.schema.toDDL()}, labels array<int>"
    return segmented_df.mapInArrow(append_labels, schema).select(
        *points.columns, "labels"
    )


def _with_segment(points: DataFrame) -> DataFrame:
    return (
        points
        if "segment" in points.columns
        else points.withColumn("segment", F.lit(""))
    )


def _select_fit_columns(points: DataFrame) -> DataFrame:
    return _with_segment(points).select("segment", "location_id", "features")


def _generate_initial_fits(
    points: DataFrame, ks: Sequence[int], settings: KMeansSettings
) -> Iterator[KMeansFit]:
    candidates_by_segment = sample_candidates(points, max(ks), settings.seed)
    # One pass weights each candidate by its number of assigned points and moves it to their mean.
    candidate_fits = [
        KMeansFit(candidates, segment)
        for segment, candidates in sorted(candidates_by_segment.items())
    ]
    for candidate_fit in _run_iterations(
        points, candidate_fits, lambda fit: True, max_iterations=1
    ):
        for start, k in product(range(settings.starts), ks):
            if k < candidate_fit.k:
                rng = np.random.default_rng([settings.seed, k, start])
                yield KMeansFit(
                    select_initial_centroids(
                        candidate_fit.means, candidate_fit.sizes, k, rng
                    ),
                    candidate_fit.segment,
                    start,
                )


def _lloyd_step(fit: KMeansFit) -> KMeansFit:
    return replace(fit, centres=fit.means)


def _overrelaxed_step(fit: KMeansFit) -> KMeansFit:
    """Over-relax the centroid update while successive shifts align, to converge in fewer passes."""
    shifts = fit.means - fit.centres
    is_same_direction = fit.sizes @ (shifts * fit.last_shifts).sum(axis=1) > 0
    centres = fit.centres + _OVERSHOOT * shifts if is_same_direction else fit.means
    return replace(fit, centres=centres, last_shifts=shifts)


def _run_iterations(
    points: DataFrame,
    fits: Sequence[KMeansFit],
    finished: Callable[[KMeansFit], bool],
    max_iterations: int,
    step_fn: Callable[[KMeansFit], KMeansFit] = _lloyd_step,
) -> list[KMeansFit]:
    results, active_fits, n_partitions = list(fits), dict(enumerate(fits)), np.inf
    while active_fits:
        totals_df = points.mapInArrow(
            partial(_compute_partition_totals, active_fits), _TOTALS_SCHEMA
        )
        if n_partitions > _MAX_DIRECT_PARTITIONS:
            totals_df = totals_df.groupBy("fit", "slot").agg(
                *(
                    F.expr(f"{agg_func}({column}) AS {column}")
                    for column, agg_func in _MERGE_AGGREGATIONS.items()
                )
            )
        merged_totals = (
            totals_df.toArrow()
            .to_pandas()
            .groupby(["fit", "slot"])
            .agg(_MERGE_AGGREGATIONS)
        )
        n_partitions = merged_totals.n_partitions.max()
        for fit_id, fit in active_fits.items():
            fit_totals = merged_totals.loc[fit_id]
            results[fit_id] = _update_fit_stats(
                fit, fit_totals.total.to_numpy(), fit_totals.first_id.to_numpy()
            )
        active_fits = {
            fit_id: step_fn(results[fit_id])
            for fit_id in active_fits
            if results[fit_id].iterations < max_iterations
            and not finished(results[fit_id])
        }
    return results


def _compute_partition_totals(
    fits: Mapping[int, KMeansFit], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum point counts, squared distances and offsets from the centroid per fit and cluster."""
    totals = {
        fit_id: np.zeros((fit.k, fit.centres.shape[1] + 2))
        for fit_id, fit in fits.items()
    }
    min_ids = {
        fit_id: np.full(fit.k, np.iinfo(np.int64).max) for fit_id, fit in fits.items()
    }
    for batch, features, segment_fits in _split_by_segment(batches, fits):
        for fit_id, fit in segment_fits.items():
            assignments = find_nearest_centroid(features, fit.centres)
            offsets = features - fit.centres[assignments]
            sq_distances = np.einsum("ij,ij->i", offsets, offsets)
            point_stats = np.column_stack(
                [np.ones(len(features)), sq_distances, offsets]
            )
            totals[fit_id] += np.eye(fit.k)[assignments].T @ point_stats
            np.minimum.at(min_ids[fit_id], assignments, batch["location_id"].to_numpy())
    column_chunks = {
        "fit": [np.full(stats.size, fit_id) for fit_id, stats in totals.items()],
        "slot": [np.arange(stats.size) for stats in totals.values()],
        "total": [stats.ravel() for stats in totals.values()],
        "first_id": [
            np.repeat(min_ids[fit_id], stats.shape[1])
            for fit_id, stats in totals.items()
        ],
        "n_partitions": [np.full(stats.size, 1) for stats in totals.values()],
    }
    yield pa.record_batch(
        {name: np.concatenate(chunks) for name, chunks in column_chunks.items()}
    )


def _update_fit_stats(
    fit: KMeansFit, totals: np.ndarray, min_ids: np.ndarray
) -> KMeansFit:
    """Update a fit from one pass's totals. Inertia is relative to the means, not the centroids."""
    stats = totals.reshape(fit.k, -1)
    sizes, sq_distance_sums = stats[:, 0], stats[:, 1]
    shifts = stats[:, 2:] / np.maximum(sizes, 1)[:, None]
    inertia = max(0.0, sq_distance_sums.sum() - sizes @ (shifts**2).sum(axis=1))
    return replace(
        fit,
        iterations=fit.iterations + 1,
        means=fit.centres + shifts,
        sizes=sizes,
        # The last digits depend on summation order and must not break ties between equal fits.
        inertia=float(f"{inertia:.12g}"),
        cluster_ids=min_ids.reshape(fit.k, -1)[:, 0].argsort().argsort(),
    )


def _split_by_segment(
    batches: Iterator[pa.RecordBatch], fits: Mapping[int, KMeansFit]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[int, KMeansFit]]]:
    """Split batches by segment, yielding the rows, their feature matrix and the segment's fits."""
    for segment, batch in split_by_segment(batches):
        if segment_fits := {
            fit_id: fit for fit_id, fit in fits.items() if fit.segment == segment
        }:
            yield batch, as_matrix(batch["features"]), segment_fits
