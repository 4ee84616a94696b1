"""Packing of documents into training sequences with shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths, whose size depends on the
sequence length rather than the corpus size (Krell et al., 2021). The plan maps the n-th piece of
each length to a position in a sequence. Pieces are then ranked within their length and joined to
the plan in a single shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprofile.llm.columns import to_utf8_bytes
from starprofile.llm.storage import checkpoint_to_parquet, get_shuffle_partitions
from starprofile.llm.tasks import WorkerSingleton, map_arrays
from starprofile.llm.word_encoder import CachingWordEncoder, packed
from starprofile.operators.joins import broadcast_by_row_count
from starprofile.runtime import (
    nested_literal,
    register_pickle_by_value,
    create_dataframe,
)

register_pickle_by_value(__name__)

_TOKEN_ID_BYTES = 4


class Placement(NamedTuple):
    """An assignment of ``n_pieces`` consecutively ranked pieces to consecutive sequences, one each.

    From each piece, ``length`` tokens starting at index ``skip`` are written at ``offset``.
    """

    piece_length: int
    first_rank: int
    n_pieces: int
    skip: int
    length: int
    first_sequence: int
    offset: int


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token.
    Duplicate rows are packed separately. Documents are split every ``capacity`` tokens, and
    elsewhere only if the padding fraction would otherwise exceed ``max_padding``.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, its ``start`` in the document,
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    Sequences are numbered from 0 and filled contiguously from offset 0.
    """
    pieces = checkpoint_to_parquet(
        _tokenize_and_split(docs, tokenizer_path, capacity, eos_id), "pieces"
    )
    histogram = dict(pieces.groupBy("piece_length").count().collect())
    plan = shortest_pack_first(histogram, capacity, max_padding)
    # Bucket ranks into bands so that the range join checks only a few placements per piece.
    n_placements = Counter(placement.piece_length for placement in plan)
    band_sizes = {
        length: math.ceil(n / n_placements[length]) for length, n in histogram.items()
    }
    relative_rank = F.col("rank") - F.col("first_rank")
    token_ids = F.substring(
        "ids", F.col("skip") * _TOKEN_ID_BYTES + 1, F.col("length") * _TOKEN_ID_BYTES
    )
    return (
        _rank_within_length(pieces, histogram)
        .withColumn("band_size", _lookup_by_length(band_sizes))
        .withColumn("band", F.expr("rank div band_size"))
        .join(
            _build_banded_plan(docs.sparkSession, plan, band_sizes),
            ["piece_length", "band"],
        )
        .filter((relative_rank >= 0) & (relative_rank < F.col("n_pieces")))
        .select(
            "doc_id",
            "doc_tokens",
            (F.col("start") + F.col("skip")).alias("start"),
            "length",
            token_ids.alias("token_ids"),
            (F.col("first_sequence") + relative_rank).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces into ``token_ids``, with document starts in ``offsets``.

    A sequence is padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    n_tokens = F.col("n_tokens")
    n_padding = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        token_ids,
        ((n_tokens + n_padding) * _TOKEN_ID_BYTES).cast("int"),
        F.lit(packed([pad_id])),
    )
    return (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            n_padding.alias("n_padding"),
            F.col("pieces.offset").alias("offsets"),
            padded.alias("token_ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Build a packing plan that assigns pieces, longest first, to the least-filled packs.

    A *pattern* represents a range of packs with the same layout. Placing a length moves some or
    all of its count to a new pattern. Pieces that fit in no existing pack open new ones. Once the
    pack limit implied by ``max_padding`` is reached, they are split to fill the largest gap.
    """
    n_tokens = sum(length * count for length, count in histogram.items())
    max_packs = math.ceil(n_tokens / (capacity * (1 - max_padding)))
    pending = sorted((-length, length, 0, count) for length, count in histogram.items())
    patterns: list[tuple[int, int, int]] = []
    plan, n_packs = [], 0
    while pending:
        neg_length, piece_length, first_rank, n_pending = heapq.heappop(pending)
        length = -neg_length
        if n_packs < max_packs and not (
            patterns and patterns[0][0] + length <= capacity
        ):
            n_new_packs = min(
                math.ceil(n_pending / (capacity // length)), max_packs - n_packs
            )
            heapq.heappush(patterns, (0, n_packs, n_new_packs))
            n_packs += n_new_packs
        pack_length, first_pack, n_pattern_packs = heapq.heappop(patterns)
        n_placed = min(n_pending, n_pattern_packs)
        placed_length = min(length, capacity - pack_length)
        skip = piece_length - length
        plan.append(
            Placement(
                piece_length,
                first_rank,
                n_placed,
                skip,
                placed_length,
                first_pack,
                pack_length,
            )
        )
        heapq.heappush(patterns, (pack_length + placed_length, first_pack, n_placed))
        if n_placed < n_pattern_packs:
            heapq.heappush(
                patterns,
                (pack_length, first_pack + n_placed, n_pattern_packs - n_placed),
            )
        if n_placed < n_pending:
            heapq.heappush(
                pending,
                (neg_length, piece_length, first_rank + n_placed, n_pending - n_placed),
            )
        if placed_length < length:
            heapq.heappush(
                pending, (placed_length - length, piece_length, first_rank, n_placed)
            )
    return plan


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    encoder = WorkerSingleton(
        docs.sparkSession, CachingWordEncoder, Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        piece_bytes = capacity * _TOKEN_ID_BYTES
        for ids in encoder.get().encode(texts):
            ids += packed([eos_id])
            yield len(ids) // _TOKEN_ID_BYTES, [
                ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)
            ]

    texts_df = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return (
        map_arrays(
            texts_df, "text", tokenize_batch, "doc_tokens long, pieces array<binary>"
        )
        .select("doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids"))
        .select(
            "doc_id",
            "doc_tokens",
            (F.col("number").cast("long") * capacity).alias("start"),
            F.expr(f"length(ids) div {_TOKEN_ID_BYTES}").alias("piece_length"),
            F.coalesce("doc_id", F.monotonically_increasing_id()).alias("spread_by"),
            "ids",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length, salting frequent lengths to avoid skew."""
    target_slices = 2 * get_shuffle_partitions(pieces.sparkSession)
    n_pieces = sum(histogram.values())
    n_tokens = sum(k * n for k, n in histogram.items())
    n_slices = {
        length: math.ceil(target_slices * n * max(1 / n_pieces, length / n_tokens))
        for length, n in histogram.items()
    }
    slice_key = ["piece_length", "slice"]
    salted_df = pieces.withColumn(
        "slice", F.pmod(F.hash("spread_by", "start"), _lookup_by_length(n_slices))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("piece_length").orderBy("slice")
    )
    offsets_df = (
        salted_df.groupBy(slice_key)
        .count()
        .select(*slice_key, (running_total - F.col("count")).alias("before"))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy(slice_key).orderBy("spread_by", "start", "ids")
    )
    return (
        salted_df.withColumn("nth", rank_in_slice)
        .join(broadcast_by_row_count(offsets_df, sum(n_slices.values())), slice_key)
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    )


def _lookup_by_length(values: Mapping[int, int]) -> Column:
    table = [values.get(length, 1) for length in range(max(values, default=0) + 1)]
    return nested_literal(table, "array<bigint>")[F.col("piece_length")]


def _build_banded_plan(
    spark: SparkSession, plan: list[Placement], band_sizes: Mapping[int, int]
) -> DataFrame:
    rows = []
    for placement in plan:
        band_size = band_sizes[placement.piece_length]
        first_rank = placement.first_rank
        bands = range(
            first_rank // band_size,
            (first_rank + placement.n_pieces - 1) // band_size + 1,
        )
        rows += [(*placement, band) for band in bands]
    schema = dict.fromkeys([*Placement._fields, "band"], "bigint")
    return broadcast_by_row_count(create_dataframe(spark, rows, **schema), len(rows))
