"""Detection of large near-duplicate cliques, which need no pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a *pivot* all match each
other. Only vectors within 1.5 times the threshold angle of the pivot can match any of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_PIVOT_CANDIDATES = 256
_MIN_SAMPLED_MEMBERS = 32
# Keeps both bounds conservative under floating-point error.
_FLOAT_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    pivots: np.ndarray
    angle: float

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks by unit vector and clique: members, and non-members that may match."""
        cosines = vectors @ self.pivots.T
        is_near_pivot = cosines >= math.cos(self.angle / 2) + _FLOAT_MARGIN
        is_member = is_near_pivot & (is_near_pivot.cumsum(axis=1) == 1)
        return is_member, ~is_member & (
            cosines >= math.cos(1.5 * self.angle) - _FLOAT_MARGIN
        )


def find_cliques(sample: np.ndarray, min_cosine: float) -> Cliques:
    """Find large cliques in a shuffled sample. Missing one affects run time but not recall."""
    angle = math.acos(min_cosine)
    pivots = []
    unassigned = np.ones(len(sample), dtype=bool)
    for row in range(min(len(sample), _MAX_PIVOT_CANDIDATES)):
        members = unassigned & (sample @ sample[row] >= math.cos(angle / 2))
        if unassigned[row] and members.sum() >= _MIN_SAMPLED_MEMBERS:
            pivots.append(row)
            unassigned &= ~members
    return Cliques(sample[pivots], angle)
