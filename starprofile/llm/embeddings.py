"""Near-duplicate embedding detection with an inverted multi-index and exact verification.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest cell (as
a *member*) and probes as many nearby cells as the target recall requires (as a *visitor*). Cells
are range-partitioned into shards, and a visitor is sent once to each shard it probes. Oversized
shards are split into tiles that run as separate tasks. Tasks return link counts and spanning
forests instead of the matching pairs.

A large clique of near-duplicates gets a dedicated cell with a negative ID. Its members do not
probe that cell, because :mod:`~starprofile.llm.cliques` already implies the links between them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprofile.llm.cliques import Cliques, find_cliques
from starprofile.llm.components import connected_components, union_edges
from starprofile.llm.multi_index import MultiIndex, fit_index, normalize_rows
from starprofile.llm.tasks import find_run_starts
from starprofile.operators.joins import skew_aware_join
from starprofile.operators.keys import add_row_numbers
from starprofile.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_VECTOR_KEY = ["hash_a", "hash_b"]
_SHARD_KEY = ["label", "n_dims", "shard"]
_VECTORS_PER_CELL = 16
_SAMPLES_PER_CODEWORD = 16
# Size the average shard at a fraction of a tile to leave headroom for its visitors.
_SHARDS_PER_TILE = 4
_COSINE_BATCH_SIZE = 2**20
_VECTOR_BATCH_SIZE = 2048


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    target_recall: float = 0.99,
    sample_size: int = 20_000,
    tile_vectors: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` is at least ``min_cosine``. There are no false positives. Recall is
    ``target_recall`` at the threshold and rises to 1 for identical vectors. ``component_id`` is
    the smallest ID in the connected component, and the row with that ID is kept.

    A row has no links if its ID or label is null, or if its vector is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different dimensions are never linked.
    Duplicate rows are linked to each other like any other exact duplicates.

    The codebooks are trained on at most ``sample_size`` vectors, but all vectors are indexed. Each
    task compares up to roughly ``tile_vectors`` members against as many visitors.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("the cosine and the recall must be above 0 and at most 1")
    hashed_df = _with_vector_hash(vectors)
    distinct_df = add_row_numbers(
        hashed_df.filter("hash_a IS NOT NULL")
        .groupBy(*_VECTOR_KEY, "label", "n_dims", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")),
        ["vec_id", *_VECTOR_KEY],
        "node",
    )
    group_sizes_df = distinct_df.groupBy("label", "n_dims").count()
    n_vectors, max_group_size = (
        n or 1 for n in group_sizes_df.agg(F.sum("count"), F.max("count")).first()
    )
    indexes = {
        n_dims: _fit_index_and_cliques(
            sample, max_group_size, min_cosine, target_recall, seed
        )
        for n_dims, sample in _iter_training_samples(
            distinct_df, sample_size, n_vectors
        )
    }
    indexed_df = _assign_cells(distinct_df, indexes)
    edges_df = materialize(
        _build_tiles(
            indexed_df,
            math.ceil(_SHARDS_PER_TILE * max_group_size / tile_vectors),
            tile_vectors,
        )
        .groupBy(*_SHARD_KEY, "member_slice", "visitor_slice")
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, min_cosine),
            "node long, n long, parent long",
        )
        .union(_build_clique_edges(indexed_df)),
        "verified",
    )
    joined_df = skew_aware_join(
        hashed_df,
        _compute_components(distinct_df, edges_df),
        _VECTOR_KEY,
        "vec_id",
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return joined_df.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_vector_hash(vectors: DataFrame) -> DataFrame:
    """Add ``n_dims`` and a 128-bit hash of label and vector, which is null for invalid rows."""
    is_valid = F.expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    )
    hashes = (F.xxhash64(F.lit(name), "label", "embedding") for name in _VECTOR_KEY)
    return vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.array_size("embedding").alias("n_dims"),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in zip(_VECTOR_KEY, hashes)
        ),
    )


def _iter_training_samples(
    distinct_df: DataFrame, sample_size: int, n_vectors: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n_dims, unit_vectors)`` for each dimension with enough samples to train codebooks."""
    sample = (
        distinct_df.filter(F.pmod("hash_a", math.ceil(n_vectors / sample_size)) == 0)
        .select("hash_b", "n_dims", "embedding")
        .toArrow()
        .sort_by("hash_b")
        .slice(0, sample_size)
    )
    for n_dims, count in zip(
        *np.unique(sample["n_dims"].to_numpy(), return_counts=True)
    ):
        if count >= 2 * _SAMPLES_PER_CODEWORD:
            yield int(n_dims), _extract_unit_vectors(
                sample.filter(pc.field("n_dims") == n_dims)
            )


def _fit_index_and_cliques(
    sample: np.ndarray,
    max_group_size: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> tuple[MultiIndex, Cliques]:
    """Find cliques and fit the index, using one pivot per clique so none dominates the codebooks."""
    cliques = find_cliques(sample, min_cosine)
    is_member, _ = cliques.locate(sample)
    sample = np.vstack([cliques.pivots, sample[~is_member.any(axis=1)]])
    target_codewords = round(math.sqrt(max_group_size / _VECTORS_PER_CELL))
    n_codewords = max(2, min(target_codewords, len(sample) // _SAMPLES_PER_CODEWORD))
    index = fit_index(sample, n_codewords, min_cosine, target_recall, seed)
    log.info(
        "%d of %d cells give a recall of %.3f",
        index.n_probes,
        index.n_cells,
        index.recall,
    )
    return index, cliques


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(
        pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    )


def _assign_cells(
    distinct_df: DataFrame, indexes: dict[int, tuple[MultiIndex, Cliques]]
) -> DataFrame:
    """Add each vector's ``home`` cell and the ``cells`` it probes.

    Dimensions too rare to have an index fall back to a single cell.
    """

    def assign_batch(batch: pa.RecordBatch, n_dims: int) -> pa.RecordBatch:
        cells = np.zeros((len(batch), 1), np.int32)
        n_cells = 1
        is_member = probes_clique = np.empty((len(batch), 0), dtype=bool)
        if n_dims in indexes:
            (index, cliques), vectors = indexes[n_dims], _extract_unit_vectors(batch)
            cells = index.nearest_cells(vectors, index.n_probes)
            n_cells = index.n_cells
            is_member, probes_clique = cliques.locate(vectors)
        clique_cells = -1 - np.indices(probes_clique.shape, np.int32)[1]
        home_cells = cells[:, 0].copy()
        home_cells[is_member.any(axis=1)] = clique_cells[is_member]
        probe_mask = np.hstack([np.ones(cells.shape, dtype=bool), probes_clique])
        offsets = np.r_[0, probe_mask.sum(axis=1).cumsum()]
        probed_cells = pa.ListArray.from_arrays(
            offsets, np.hstack([cells, clique_cells])[probe_mask]
        )
        new_columns = {
            "home": home_cells,
            "cells": probed_cells,
            "n_cells": np.full(len(batch), n_cells),
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | new_columns
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTOR_BATCH_SIZE):
                for n_dims in chunk["n_dims"].unique().to_pylist():
                    yield assign_batch(
                        chunk.filter(pc.equal(chunk["n_dims"], n_dims)), n_dims
                    )

    input_df = distinct_df.select("node", "label", "n_dims", "n_copies", "embedding")
    cell_schema = StructType.fromDDL("home int, cells array<int>, n_cells long")
    return materialize(
        input_df.mapInArrow(
            assign_partition, StructType([*input_df.schema, *cell_schema])
        ),
        "cells",
    )


def _build_clique_edges(indexed_df: DataFrame) -> DataFrame:
    members_df = indexed_df.filter("home < 0")
    clique_key = ["label", "n_dims", "home"]
    totals_df = members_df.groupBy(clique_key).agg(F.sum("n_copies"), F.min("node"))
    cliques_df = materialize(
        totals_df.toDF(*clique_key, "n_in_clique", "parent"), "cliques"
    )
    joined_df = skew_aware_join(members_df, cliques_df, clique_key, "node")
    return joined_df.selectExpr("node", "n_in_clique - n_copies AS n", "parent")


def _build_tiles(indexed_df: DataFrame, n_shards: int, tile_vectors: int) -> DataFrame:
    """Replicate rows so that each visitor-member pair of a shard appears in exactly one tile."""

    def explode_by_shard(cells_sql: str, is_member: bool) -> DataFrame:
        shard_sql = f"IF(cell < 0, cell, cell * {n_shards}L div n_cells)"
        shards = F.expr(f"array_distinct(transform({cells_sql}, cell -> {shard_sql}))")
        return (
            indexed_df.withColumn("shard", F.explode(shards))
            .withColumn(
                "cells", F.expr(f"filter({cells_sql}, cell -> {shard_sql} = shard)")
            )
            .withColumn("is_member", F.lit(is_member))
        )

    sharded_df = explode_by_shard("array(home)", True).union(
        explode_by_shard("cells", False)
    )
    oversized_shards_df = materialize(
        sharded_df.groupBy(_SHARD_KEY)
        .agg(
            F.expr(f"ceil(count_if(is_member) / {tile_vectors}) AS member_slices"),
            F.expr(f"ceil(count_if(NOT is_member) / {tile_vectors}) AS visitor_slices"),
        )
        .filter("member_slices > 1 OR visitor_slices > 1"),
        "crowded-shards",
    )
    tiles_df = skew_aware_join(
        sharded_df, oversized_shards_df, _SHARD_KEY, "node", "left"
    )
    for role, has_role in (
        ("member", F.col("is_member")),
        ("visitor", ~F.col("is_member")),
    ):
        n_slices = F.greatest(f"{role}_slices", F.lit(1))
        hashed_slice = F.array(F.pmod(F.xxhash64("node"), n_slices))
        all_slices = F.sequence(F.lit(0), n_slices - 1)
        tiles_df = tiles_df.withColumn(
            f"{role}_slice",
            F.explode(F.when(has_role, hashed_slice).otherwise(all_slices)),
        )
    return tiles_df.drop("home", "n_cells", "member_slices", "visitor_slices")


def _verify_candidate_pairs(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare visitors with the members of the cells they probe.

    A pair is counted only when the visitor has the smaller node ID, to avoid double counting.
    """
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    vectors = _extract_unit_vectors(tile)
    n_copies = tile["n_copies"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    cells = pc.list_flatten(tile["cells"]).to_numpy()
    order = np.argsort(cells, kind="stable")
    rows_by_cell = pc.list_parent_indices(tile["cells"]).to_numpy()[order]
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for rows in np.split(rows_by_cell, find_run_starts(cells[order])[1:]):
        members = rows[is_member[rows]]
        visitors = rows[~is_member[rows]]
        n_batches = len(members) * len(visitors) // _COSINE_BATCH_SIZE + 1
        for batch in np.array_split(visitors, n_batches):
            is_linked = vectors[batch] @ vectors[members].T >= min_cosine
            is_linked &= node_idx[batch, None] < node_idx[members]
            if is_linked.any():
                n_links[node_idx[batch]] += is_linked @ n_copies[members]
                n_links[node_idx[members]] += n_copies[batch] @ is_linked
                roots_differ = roots[node_idx[batch], None] != roots[node_idx[members]]
                left, right = np.nonzero(is_linked & roots_differ)
                union_edges(roots, node_idx[batch[left]], node_idx[members[right]])
    return pa.table({"node": nodes, "n": n_links, "parent": nodes[roots]}).filter(
        n_links > 0
    )


def _compute_components(distinct_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for distinct vectors with an exact or near duplicate."""
    root_ids_df = distinct_df.selectExpr("node AS root", "vec_id AS root_id")
    components_df = skew_aware_join(
        connected_components(edges_df.filter("parent < node")),
        root_ids_df,
        ["root"],
        "node",
    )
    return materialize(
        distinct_df.join(
            edges_df.groupBy("node").agg(F.sum("n").alias("n_others")), "node", "left"
        )
        .selectExpr("*", "n_copies - 1 + coalesce(n_others, 0) AS n_links")
        .filter("n_links > 0")
        .join(components_df, "node", "left")
        .selectExpr(
            *_VECTOR_KEY, "n_links", "coalesce(root_id, vec_id) AS component_id"
        ),
        "classes",
    )
