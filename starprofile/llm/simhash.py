"""SimHash near-duplicate detection using a grid join on segment popcounts.

Each fingerprint is split into segments, and each segment's popcount is one coordinate of a point.
The Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Axes are assigned to blocks round-robin; points within distance d differ in at most
d blocks, so they share a cell in the grid on the remaining axes. There is one grid per choice of
d omitted blocks. Fingerprints are compared only for same-cell points within Manhattan distance d.

Identical fingerprints collapse to one point, and tasks return spanning forests, not all edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprofile.llm.columns import text_or_empty, to_utf8_bytes
from starprofile.llm.components import connected_components, union_edges
from starprofile.llm.tasks import map_values, find_run_starts
from starprofile.operators.joins import broadcast_if_small, skew_aware_join
from starprofile.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
    repartition_small_scan,
)

register_pickle_by_value(__name__)

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**15
# Shuffling a point into one more grid costs about as much as this many pairwise comparisons.
_COMPARISONS_PER_ROW = 200


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    seed: int = 42,
    segment_bits: int = 2,
    tile_points: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the smallest id in the connected component. Texts with no words, including null texts, have
    fingerprint 0. A row with a null id has no edges and a null component. Each id should identify
    a single text; otherwise a shared id may merge the components of its texts.

    ``segment_bits`` and ``tile_points`` affect only performance: narrower segments are more
    selective, and a cell with more than ``tile_points`` points is split into tiles across tasks.
    """
    texts = docs.select(
        "doc_id", _text_hash().alias("text_hash"), to_utf8_bytes().alias("text")
    )
    fingerprinted = map_values(
        texts,
        "text",
        lambda text: (fingerprint(text, shingle_words, seed),),
        "fingerprint long",
    )
    fingerprints = materialize(fingerprinted, "fingerprints")
    points, n_points = materialize_and_count(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"), F.count("*").alias("n_docs"))
        .withColumn("point", _encode_popcounts_unary(segment_bits)),
        "points",
    )
    grid_masks = build_grid_masks(n_points, max_distance, segment_bits)
    edges = _build_tiles(points, grid_masks, tile_points).mapInArrow(
        lambda batches: (
            _build_spanning_forest(tiles, max_distance)
            for tiles in _rebatch_by_tile(batches)
        ),
        "node long, parent long",
    )
    component_roots = materialize(
        points.join(connected_components(edges), "node", "left")
        .filter("n_docs > 1 OR root IS NOT NULL")
        .select("fingerprint", F.coalesce("root", "node").alias("root")),
        "classes",
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return skew_aware_join(
        fingerprints, component_roots, ["fingerprint"], "doc_id", "left"
    ).select(*fingerprints.columns, component_id.alias("component_id"))


def deduplicate(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component, the one with the smallest id, plus all rows with a null id.

    The full texts are shuffled only if the set of duplicates is too large to broadcast.
    """
    join_keys = ["doc_id", "text_hash"]
    duplicates = materialize(
        near_duplicates(docs, shingle_words, max_distance)
        .groupBy(join_keys)
        .agg(
            F.expr("any(doc_id = component_id) AS is_first"),
            F.count("*").alias("n_rows"),
        )
        .filter("NOT is_first OR n_rows > 1"),
        "surplus-rows",
    )
    keyed_docs = docs.select(
        "doc_id", _text_hash().alias("text_hash"), F.struct("*").alias("row")
    )
    first_copies = (
        keyed_docs.join(
            broadcast_if_small(duplicates.filter("is_first")), join_keys, "left_semi"
        )
        .withColumn(
            "nth", F.row_number().over(Window.partitionBy(join_keys).orderBy(join_keys))
        )
        .filter("nth = 1")
    )
    non_duplicates = keyed_docs.join(
        broadcast_if_small(duplicates), join_keys, "left_anti"
    )
    return non_duplicates.select("row.*").union(first_copies.select("row.*"))


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Only A to Z are lowercased and only ASCII whitespace separates words. A text shorter than one
    shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(seed))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs justify more, finer grids."""
    n_axes = _FINGERPRINT_BITS // segment_bits
    if segment_bits not in (2, 4, 8, 16) or not 0 <= max_distance <= n_axes - 2:
        raise ValueError(
            "segments need 2, 4, 8 or 16 bits, and to outnumber the distance by two"
        )
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_blocks: int) -> float:
        points_per_cell = n_points * collision_prob ** (
            n_axes * (1 - max_distance / n_blocks)
        )
        return math.comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_ROW + points_per_cell
        )

    # A grid on a single block has too few cells to parallelize across a cluster.
    n_blocks = min(range(max_distance + 2, n_axes + 1), key=estimate_cost)
    axes = [
        (2**segment_bits - 1) << shift
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    ]
    blocks = [sum(axes[i::n_blocks]) for i in range(n_blocks)]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _encode_popcounts_unary(segment_bits: int) -> Column:
    """Encode each segment's popcount in unary, so Hamming distance equals Manhattan distance."""
    popcounts = {
        shift: f"bit_count((fingerprint >>> {shift}) & {2**segment_bits - 1})"
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    }
    return F.expr(
        " | ".join(f"(((1L << {n}) - 1) << {shift})" for shift, n in popcounts.items())
    )


def _build_tiles(
    points: DataFrame, grid_masks: list[int], tile_points: int
) -> DataFrame:
    """Partition and sort points by ``tile``: a whole cell, or a pair of slices of a skewed cell."""
    cells = (
        repartition_small_scan(points)
        .withColumn("grid", F.explode(F.lit(grid_masks)))
        .withColumn("cell", F.expr("xxhash64(grid, point & grid)"))
    )
    skewed_cells = materialize(
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_points).alias("n_slices"))
        .filter("n_slices > 1"),
        "crowded-cells",
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tile = F.xxhash64("cell", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
    return (
        skew_aware_join(cells, skewed_cells, ["cell"], "fingerprint", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(tile.alias("tile"), "node", "fingerprint", "point")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(batch["tile"].to_numpy())[-1]
        pending = [batch.slice(last_tile_start)]
        yield batch.slice(0, last_tile_start)
    yield from pending


def _build_spanning_forest(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of each tile's edges by comparing rows at offsets 1, 2, and so on."""
    tile_ids = tiles["tile"].to_numpy()
    fingerprints, points = (
        tiles[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    nodes, node_index = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    n_following = (
        np.searchsorted(tile_ids, tile_ids, side="right") - np.arange(len(tile_ids)) - 1
    )
    rows = np.argsort(n_following, kind="stable")
    start_by_offset = np.cumsum(np.bincount(n_following))[:-1]
    left_points = points[rows]
    for offset, start in enumerate(start_by_offset, start=1):
        manhattan = np.bitwise_count(
            left_points[start:] ^ points[offset:][rows[start:]]
        )
        candidates = rows[start:][manhattan <= max_distance]
        if len(candidates):
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            union_edges(roots, node_index[matches], node_index[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )
