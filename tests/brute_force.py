"""Brute-force reference implementations used to verify the distributed numerical methods."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from starprofile.queries.clusters_sql import Z_SCORES
from starprofile.schema import DALYS
from tests.support import run_duckdb_sql


def compute_z_scores(input_dir: str, measure: str = DALYS) -> pd.DataFrame:
    """Return z-scores with one row per location and one column per cause, sorted on both axes."""
    z_scores = run_duckdb_sql(Z_SCORES.replace(DALYS, measure), input_dir).to_pandas()
    return z_scores.pivot(index="location_id", columns="cause_name", values="z")


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(a - row, axis=1) for row in b])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def run_lloyd_kmeans(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(300):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        previous, centroids = centroids, centroids.copy()
        centroids[np.unique(labels)] = cluster_means(points, labels)
        if ((centroids - previous) ** 2).sum() <= 1e-4:
            break
    return centroids


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            inertia(
                points,
                pairwise_distances(points, run_lloyd_kmeans(points, centroids)).argmin(
                    axis=1
                ),
            )
        )
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        distance_sums = np.bincount(labels, np.linalg.norm(points - points[i], axis=1))
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / max(a, b) if a or b else 0
    return scores


def adjusted_rand_index(a: np.ndarray, b: np.ndarray) -> float:
    i, j = np.triu_indices(len(a), 1)
    same_in_a, same_in_b = a[i] == a[j], b[i] == b[j]
    expected_index = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected_index) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected_index
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def distance_to_segment(p: list, a: list, b: list) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    t = min(1, max(0, t))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def douglas_peucker(line: list, tolerance: float) -> list:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return [line[0], line[-1]]
    split_index = distances.index(max(distances))
    return douglas_peucker(line[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        line[split_index:], tolerance
    )


def _orientation(a: list, b: list, c: list) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, point) for point in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _segments_intersect(a: list, b: list, c: list, d: list) -> bool:
    for axis in (0, 1):
        ab_coords = (a[axis], b[axis])
        cd_coords = (c[axis], d[axis])
        if max(ab_coords) < min(cd_coords) or max(cd_coords) < min(ab_coords):
            return False
    return (
        _orientation(a, b, c) * _orientation(a, b, d) <= 0
        and _orientation(c, d, a) * _orientation(c, d, b) <= 0
    )


def is_point_in_ring(point: list, ring: list) -> bool:
    straddling_edges = (
        (a, b) for a, b in pairwise(ring) if (a[1] > point[1]) != (b[1] > point[1])
    )
    return (
        sum(
            (_orientation(a, b, point) > 0) == (b[1] > a[1])
            for a, b in straddling_edges
        )
        % 2
        == 1
    )


def _classify_ring_containment(ring: list, other: list) -> set[bool]:
    """Return whether vertices of `ring` lie inside `other` (True), outside it (False), or both.

    Vertices on the boundary of `other` are ignored.
    """
    non_boundary_points = (
        p
        for p in ring
        if not any(_segments_intersect(p, p, *edge) for edge in pairwise(other))
    )
    return {is_point_in_ring(point, other) for point in non_boundary_points}


def is_valid(polygons: list) -> bool:
    """Check that no ring crosses itself or another and that holes lie inside their shell. Rings may touch."""
    rings = [ring for rings in polygons for ring in rings]
    edges = [
        (ring_index, a, b)
        for ring_index, ring in enumerate(rings)
        for a, b in pairwise(ring)
        if a != b
    ]
    touching_rings = set()
    for (i, a, b), (j, c, d) in combinations(edges, 2):
        if _segments_intersect(a, b, c, d):
            if (
                _orientation(a, b, c) * _orientation(a, b, d) < 0
                and _orientation(c, d, a) * _orientation(c, d, b) < 0
            ):
                return False
            touching_rings.add((i, j))
    if any(
        len(_classify_ring_containment(rings[j], rings[i])) > 1
        for i, j in touching_rings
        if i != j
    ):
        return False
    return all(
        False not in _classify_ring_containment(hole, shell)
        for shell, *holes in polygons
        for hole in holes
    )
