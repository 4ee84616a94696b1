"""Topology-preserving Douglas-Peucker simplification of polygon rings.

All rings in a batch are concatenated into one array of complex numbers ``x + iy`` and processed
together. A *segment* connects two retained points of a ring, at indexes ``start`` and ``end``.
Its *span* is the original polyline between those points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# On sawtooth input each split removes only one point, which takes quadratic time. Beyond this
# depth, spans that still exceed this length are therefore split within their middle half.
_PLAIN_SPLIT_LEVELS = _LONG_STRETCH = 64
_PAIR_BATCH_SIZE = 2**16


def compute_keep_mask(
    points: np.ndarray,
    ring_sizes: np.ndarray,
    ring_shape_ids: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a boolean mask of the points to keep, including the first and last of every ring.

    After standard Douglas-Peucker (1973), a segment is split further while its ring has fewer than
    four points, it intersects another segment of the same shape, or it has moved to the other side
    of another ring. Contacts between rings that exist in the input are allowed.
    """
    ring_ids = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
    shape_ids = ring_shape_ids[ring_ids]
    keep_mask = (np.diff(ring_ids, prepend=-1) != 0) | (
        np.diff(ring_ids, append=-1) != 0
    )

    def get_segments(point_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept_idx = np.flatnonzero(keep_mask & point_mask)
        same_ring = ring_ids[kept_idx[:-1]] == ring_ids[kept_idx[1:]]
        return kept_idx[:-1][same_ring], kept_idx[1:][same_ring]

    min_points = np.minimum(ring_sizes, 4)
    while (
        is_undersized := np.bincount(ring_ids[keep_mask], minlength=len(min_points))
        < min_points
    ).any():
        _split(points, keep_mask, *get_segments(is_undersized[ring_ids]), tolerance)

    needs_check = np.ones(len(points), bool)
    while needs_check.any():
        start, end = get_segments(needs_check)
        has_length = points[start] != points[end]
        start, end = start[has_length], end[has_length]
        has_conflict = _find_topology_conflicts(
            points, start, end, ring_ids[start], shape_ids[start]
        ) & (end > start + 1)
        _split(points, keep_mask, start[has_conflict], end[has_conflict], tolerance)
        needs_check = np.isin(shape_ids, shape_ids[start[has_conflict]])
    return keep_mask


def _split(
    points: np.ndarray,
    keep_mask: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    tolerance: float,
) -> None:
    """Split each segment at its farthest point, then keep splitting until within tolerance."""
    threshold, depth = -1.0, 0
    while (splittable := end > start + 1).any():
        start, end = start[splittable], end[splittable]
        segment_idx, point_idx, offsets = _concat_ranges(start + 1, end)
        origin = points[start][segment_idx]
        segment_vec = points[end][segment_idx] - origin
        point_vec = points[point_idx] - origin
        projection = (point_vec * segment_vec.conj()).real / np.maximum(
            (segment_vec * segment_vec.conj()).real, 1e-300
        )
        distance = np.abs(point_vec - np.clip(projection, 0, 1) * segment_vec)
        max_distance = np.maximum.reduceat(distance, offsets)
        if depth >= _PLAIN_SPLIT_LEVELS:
            span_length = (end - start)[segment_idx]
            is_outer = (
                np.abs(2 * point_idx - (start + end)[segment_idx]) > span_length // 2
            )
            distance[is_outer & (span_length > _LONG_STRETCH)] = -1
        is_farthest = distance == np.maximum.reduceat(distance, offsets)[segment_idx]
        split_idx = np.minimum.reduceat(
            np.where(is_farthest, point_idx, len(points)), offsets
        )
        split_idx = np.where(max_distance > 0, split_idx, (start + end) // 2)
        needs_split = ~(max_distance <= threshold)
        keep_mask[split_idx[needs_split]] = True
        start = np.r_[start[needs_split], split_idx[needs_split]]
        end = np.r_[split_idx[needs_split], end[needs_split]]
        threshold, depth = tolerance, depth + 1


def _find_topology_conflicts(
    points: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    ring_ids: np.ndarray,
    shape_ids: np.ndarray,
) -> np.ndarray:
    """Flag segments that cross or newly touch another segment, or have moved past a ring."""
    a, b = points[start], points[end]
    first_idx = np.searchsorted(ring_ids, ring_ids)
    next_idx = np.where(
        np.diff(ring_ids, append=-1) == 0, np.arange(len(ring_ids)) + 1, first_idx
    )
    turn = (b - a)[next_idx] * (b - a).conj()
    has_conflict = (turn.imag == 0) & (turn.real < 0)
    has_conflict[next_idx[has_conflict]] = True
    for i, j in _iter_candidate_pairs(points, start, end, shape_ids):
        intersects = (
            _segments_intersect(a[i], b[i], a[j], b[j])
            & (next_idx[i] != j)
            & (next_idx[j] != i)
        )
        crosses = _segments_cross(a[i], b[i], a[j], b[j])
        has_conflict[i[crosses]] = has_conflict[j[crosses]] = True
        # A ring with no crossings can only change sides as a whole or between two contact points,
        # so it is enough to test its first segment and the segments at those contacts.
        i, j, intersects = np.r_[i, j], np.r_[j, i], np.r_[intersects, intersects]
        needs_check = (
            intersects | (first_idx[j] == j) & (ring_ids[i] != ring_ids[j])
        ) & ~has_conflict[i]
        i, j = np.tile(i[needs_check], 2), j[needs_check]
        has_conflict[
            i[_sweeps_over_point(points, start[i], end[i], np.r_[a[j], b[j]])]
        ] = True
    return has_conflict


def _iter_candidate_pairs(
    points: np.ndarray, start: np.ndarray, end: np.ndarray, shape_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shape segment pairs whose spans have overlapping bounding boxes.

    Consecutive segments are spatially close, so repeatedly merging adjacent boxes builds a
    bounding volume hierarchy. Only the children of overlapping boxes are compared.
    """
    span_bounds = np.column_stack([start, end]).ravel()
    axes = (points.real, points.imag)
    box_min, box_max = (
        np.stack(
            [
                shape_ids,
                *(ufunc(ufunc.reduceat(x, span_bounds)[::2], x[end]) for x in axes),
            ]
        )
        for ufunc in (np.minimum, np.maximum)
    )
    levels, pending = [], []
    while (n_boxes := box_min.shape[1]) > 1:
        pending.append(
            (len(levels), np.arange(0, n_boxes - 1, 2), np.arange(1, n_boxes, 2))
        )
        levels.append((box_min, box_max))
        pair_starts = np.arange(0, n_boxes, 2)
        box_min = np.minimum.reduceat(box_min, pair_starts, 1)
        box_max = np.maximum.reduceat(box_max, pair_starts, 1)
    while pending:
        level, i, j = pending.pop()
        box_min, box_max = levels[level]
        i = i[j < box_min.shape[1]]
        j = j[j < box_min.shape[1]]
        overlaps = (
            (box_min[:, i] <= box_max[:, j]) & (box_min[:, j] <= box_max[:, i])
        ).all(axis=0)
        i, j = i[overlaps], j[overlaps]
        for offset in range(0, len(i), _PAIR_BATCH_SIZE):
            batch = slice(offset, offset + _PAIR_BATCH_SIZE)
            if level == 0:
                yield i[batch], j[batch]
            else:
                left = 2 * i[batch, None] + [0, 0, 1, 1]
                right = 2 * j[batch, None] + [0, 1, 0, 1]
                pending.append((level - 1, left.ravel(), right.ravel()))


def _segments_cross(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return whether segments ``ab`` and ``cd`` properly cross; touching does not count."""
    return (_orientation(a, b, c) * _orientation(a, b, d) < 0) & (
        _orientation(c, d, a) * _orientation(c, d, b) < 0
    )


def _segments_intersect(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return whether segments ``ab`` and ``cd`` cross or touch."""
    straddles = (_orientation(a, b, c) * _orientation(a, b, d) <= 0) & (
        _orientation(c, d, a) * _orientation(c, d, b) <= 0
    )
    # Collinear segments always straddle, but intersect only if their midpoints are close enough.
    return straddles & (
        np.abs(a - c + b - d) <= (np.abs(b - a) + np.abs(d - c)) * (1 + 1e-9)
    )


def _sweeps_over_point(
    points: np.ndarray, start: np.ndarray, end: np.ndarray, test_points: np.ndarray
) -> np.ndarray:
    """Return whether each segment moved onto or past a test point that its span did not touch."""

    def is_on_segment(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
        return (_orientation(a, b, point) == 0) & (
            ((a - point) * (b - point).conj()).real <= 0
        )

    def crosses_ray(a: np.ndarray, b: np.ndarray, origin: np.ndarray) -> np.ndarray:
        straddles = (a.imag > origin.imag) != (b.imag > origin.imag)
        return straddles & (_orientation(a, b, origin) == np.sign(b.imag - a.imag))

    segment_idx, edge_idx, _ = _concat_ranges(start, end)
    n_crossings, n_contacts = (
        np.bincount(
            segment_idx[
                predicate(
                    points[edge_idx], points[edge_idx + 1], test_points[segment_idx]
                )
            ],
            minlength=len(test_points),
        )
        for predicate in (crosses_ray, is_on_segment)
    )
    segment_args = points[start], points[end], test_points
    return (n_contacts == 0) & (
        is_on_segment(*segment_args) | (n_crossings % 2 != crosses_ray(*segment_args))
    )


def _orientation(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 if a point is left of the line from ``a`` to ``b``, -1 if right, 0 if collinear."""
    segment_vec, point_vec = b - a, point - a
    return np.sign(
        segment_vec.real * point_vec.imag - segment_vec.imag * point_vec.real
    )


def _concat_ranges(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate index ranges and return each element's range id, the indexes and the offsets."""
    sizes = stop - start
    offsets = np.cumsum(sizes) - sizes
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (start - offsets)[range_ids], offsets
