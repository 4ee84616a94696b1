"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

from __future__ import annotations

import numpy as np

from starprofile.llm.tasks import find_run_starts
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 at bytes i to i + 7."""
    return np.ndarray(max(0, data.nbytes - 7), "<u8", data, strides=(1,))


def group_by_prefix(
    data: np.ndarray, positions: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of ``data`` at ``positions`` by their first ``depth`` bytes.

    ``groups`` holds small integer ids from earlier passes; equal suffixes share an id. Each pass
    sorts within groups by the next digit and drops singleton groups. A digit is as many bytes as
    fit in a 64-bit sort key alongside the group id and the suffix index. ``data`` must extend
    seven bytes past the last byte compared.

    Returns the indices of the tied suffixes in sorted order, and their zero-based group ids.
    """
    words = sliding_uint64_view(data)
    tied = np.arange(len(positions))
    groups = groups.astype(np.uint64)
    offset = 0
    while offset < depth and len(tied):
        index_bits = len(tied).bit_length()
        n_bytes = min(
            (64 - index_bits - int(groups.max()).bit_length()) // 8, depth - offset
        )
        digits = words[positions[tied] + offset].byteswap() >> (64 - 8 * n_bytes)
        keys = (groups << 8 * n_bytes | digits) << index_bits
        keys |= np.arange(len(tied), dtype=np.uint64)
        keys.sort()
        is_group_start = np.ones(len(keys) + 1, dtype=bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) >= 1 << index_bits
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[(keys[still_tied] & (1 << index_bits) - 1).view(np.int64)]
        groups = np.cumsum(is_group_start[still_tied], dtype=np.uint64) - 1
        offset += n_bytes
    return tied, groups.view(np.int64)


def mark_duplicate_prefixes(
    data: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    depth: int,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Flag each suffix that shares its first ``depth`` bytes with one from a smaller doc id."""
    tied, group_ids = group_by_prefix(data, positions, groups, depth)
    tied_doc_ids = doc_ids[tied]
    is_duplicate = np.zeros(len(positions), dtype=bool)
    is_duplicate[tied] = (
        tied_doc_ids
        > np.minimum.reduceat(tied_doc_ids, find_run_starts(group_ids))[group_ids]
    )
    return is_duplicate
