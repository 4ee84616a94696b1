"""Blockwise comparison of two sets of points without materializing a row per pair."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starprofile.runtime import collect_distinct_values, nested_literal

BLOCK_ROWS = 4096


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    reduce_tile: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``reduce_tile`` to tiles that cover each left-right pair in a ``cell`` exactly once.

    Cells are numbered from 0. Both sides of a cell are hashed by ``location_id`` into blocks of
    about ``block_rows``, and a tile pairs one block from each side. A skewed cell is therefore
    split into many tiles instead of one large task. ``reduce_tile`` should return only a few rows
    per left point, and one of its inputs may be empty.
    """
    block_counts = (
        left.selectExpr("cell", "true AS is_left")
        .union(right.selectExpr("cell", "false"))
        .groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(is_left) / {block_rows}) AS left"),
            F.expr(f"ceil(count_if(NOT is_left) / {block_rows}) AS right"),
        )
    )
    counts_by_cell = {
        row.cell: row.asDict() for row in collect_distinct_values(block_counts, "cells")
    }
    n_blocks = nested_literal(
        [
            counts_by_cell.get(cell)
            for cell in range(max(counts_by_cell, default=0) + 1)
        ],
        "array<struct<left: bigint, right: bigint>>",
    )

    def group_by_tile(points: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = (
            points.withColumn("n_blocks", F.get(n_blocks, "cell"))
            .filter(f"n_blocks.{other_side} > 0")
            .selectExpr(
                *points.columns,
                f"pmod(xxhash64(location_id), n_blocks.{side}) AS {side}_block",
                f"explode(sequence(0L, n_blocks.{other_side} - 1)) AS {other_side}_block",
            )
        )
        # Re-alias columns to avoid ambiguous references, as both sides often share a source table.
        return replicated.toDF(*replicated.columns).groupBy(
            "cell", "left_block", "right_block"
        )

    tiles = group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
    return tiles.applyInArrow(reduce_tile, schema)
