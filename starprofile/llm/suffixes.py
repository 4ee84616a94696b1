"""Exact substring deduplication across documents, using a depth-limited suffix sort.

All suffixes in the corpus are sorted with an MSD radix sort that stops at the window length.
The groups that are still tied at that depth are exactly the repeated windows.

The leading digits come from each window's key (see :mod:`~starprofile.llm.strips`). Their passes
run as shuffles and produce buckets small enough for one task. Within a bucket the sort continues
on the raw bytes, so hash collisions cannot affect the result. Before every shuffle, strips that
duplicate one from an earlier document are resolved to spans locally, so a heavily duplicated
passage is shuffled only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.llm.columns import bind_once, to_utf8_bytes
from starprofile.llm.radix import mark_duplicate_prefixes
from starprofile.llm.storage import checkpoint_to_parquet, get_shuffle_partitions
from starprofile.llm.strips import StripFormat
from starprofile.llm.tasks import (
    enumerate_repeats,
    split_ranges_by_size,
    find_run_starts,
    rebatch_by_bytes,
)
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PACK_SCHEMA = "lane long, places binary, text binary, settled binary"
_SPAN_FIELDS = ("doc_id", "variant", "start", "end")
# A bucket is skewed if it holds more than this multiple of its target window count.
_SKEW_FACTOR = 4
# Sorting this many suffixes at a time keeps the radix passes in the CPU cache.
_SORT_WINDOWS = 2**15


def find_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_bytes: int = 4 * 2**20,
    fan_out: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte of UTF-8 text is removed if it lies in a substring of ``window`` bytes that also occurs
    in a document with a smaller id. Spans are the maximal runs of removed bytes, given as byte
    offsets with an exclusive end. Repeats within a document, or among rows with the same id, are
    not removed. Null texts are treated as empty. Rows with a null id are excluded from matching.

    The remaining arguments only affect performance: a task sorts about ``bucket_bytes`` of text
    at a time, and each shuffle partitions the suffixes up to ``fan_out`` ways.
    """
    docs_with_spans = _with_spans(docs, window, bucket_bytes, fan_out)
    content = to_utf8_bytes("row.text")
    return docs_with_spans.select(
        "row.doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        "spans",
        F.concat_ws("", _split_around_spans(content, F.col("spans")))
        .cast("binary")
        .alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_bytes: int = 4 * 2**20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``.

    All rows are returned, even if their text ends up empty. A partially removed multi-byte
    character is dropped entirely, and the remaining segments are joined with a space so they do
    not run together. Texts without spans, including nulls, are unchanged.
    """
    docs_with_spans = _with_spans(docs, window, bucket_bytes, fan_out)
    segments = F.transform(
        _split_around_spans(to_utf8_bytes("row.text"), F.col("spans")),
        lambda segment: F.coalesce(
            F.try_validate_utf8(segment),
            F.btrim(F.make_valid_utf8(segment), F.lit("\ufffd")),
        ),
    )
    joined = F.concat_ws(" ", F.array_remove(segments, ""))
    text = F.when(F.size("spans") > 0, joined).otherwise(F.col("row.text"))
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    if window < 8 or fan_out < 2:
        raise ValueError(
            "a window needs at least 8 bytes, and a shuffle at least 2 ways"
        )
    n_bytes, has_id_conflicts = _compute_corpus_stats(docs)
    # A hash distinguishes different texts with the same id. It is only computed when needed.
    variant = F.xxhash64("text") if has_id_conflicts else F.lit(0).cast("long")
    join_keys = ["doc_id", "variant"]
    rows = docs.select(
        F.col("doc_id").cast("long"),
        variant.alias("variant"),
        F.struct("*").alias("row"),
    )
    texts = rows.filter("doc_id IS NOT NULL").select(
        *join_keys, to_utf8_bytes("row.text").alias("text")
    )
    n_buckets = max(
        math.ceil(n_bytes / bucket_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    layout = _mark_skewed_buckets(
        texts, StripFormat(window, n_buckets), _SKEW_FACTOR * bucket_bytes
    )
    repeated_spans = _DistributedSorter(layout, bucket_bytes, fan_out).repeated_spans(
        texts
    )
    merged_spans = checkpoint_to_parquet(
        repeated_spans.repartition(*join_keys)
        .groupBy(join_keys)
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
        .select(
            *join_keys, _merge_intervals(F.col("starts"), F.col("ends")).alias("spans")
        ),
        "repeated-spans",
    )
    return rows.join(merged_spans, join_keys, "left").selectExpr(
        "row", "coalesce(spans, array()) AS spans"
    )


def _compute_corpus_stats(docs: DataFrame) -> tuple[int, bool]:
    """Return the total text size in bytes, and whether any id has multiple distinct texts."""
    text_hash = F.xxhash64("text")
    stats_by_id = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length("text")).alias("n_bytes"),
        (F.min(text_hash) != F.max(text_hash)).alias("is_shared"),
    )
    n_bytes, has_id_conflicts = stats_by_id.agg(
        F.sum("n_bytes"), F.bool_or("is_shared")
    ).first()
    return n_bytes or 0, bool(has_id_conflicts)


def _mark_skewed_buckets(
    texts: DataFrame, layout: StripFormat, max_windows: int
) -> StripFormat:
    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in rebatch_by_bytes(batches, "text"):
            runs = [
                pa.table({"bucket": layout.bucket(keys), "n": lengths})
                for *_, lengths, keys in layout.runs(docs)
            ]
            if runs:
                by_bucket = pa.concat_tables(runs).group_by("bucket", use_threads=False)
                yield from by_bucket.aggregate([("n", "sum")]).to_batches()

    bucket_sizes = (
        texts.mapInArrow(count_windows, "bucket long, n_sum long")
        .groupBy("bucket")
        .sum("n_sum")
    )
    skewed_buckets = (
        bucket_sizes.filter(F.col("sum(n_sum)") > max_windows)
        .toArrow()["bucket"]
        .to_numpy()
    )
    if not len(skewed_buckets):
        return layout
    is_skewed = np.zeros(layout.n_buckets, dtype=bool)
    is_skewed[skewed_buckets] = True
    return replace(layout, crowded=np.packbits(is_skewed).tobytes())


class _SortPayload(NamedTuple):
    """Strips that still need sorting, and spans already resolved as duplicates."""

    strips: np.ndarray
    settled: np.ndarray


@dataclass(frozen=True)
class _DistributedSorter:
    """Runs the radix sort passes, shuffling packed strips by ``lane`` (one lane per bucket).

    After a pass, the strips for each range of ``range_size`` buckets are salted across the lanes
    of that range. Each later pass narrows the ranges until the lane equals the bucket. Spans that
    are already resolved are carried through the shuffles in the same packed rows.

    Their assignment to packed rows depends on input order, so each pass sorts its input. A task
    retried after an executor loss then sends exactly the same data to every lane.
    """

    layout: StripFormat
    block_windows: int
    fan_out: int

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        range_sizes = [1]
        while range_sizes[0] * self.fan_out < self.layout.n_buckets:
            range_sizes.insert(0, range_sizes[0] * self.fan_out)
        sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
        packed = sorted_texts.mapInArrow(
            lambda batches: self._first_pass(batches, range_sizes[0]), _PACK_SCHEMA
        )
        for range_size in range_sizes[1:]:
            packed = self._next_pass(packed, range_size)
        span_schema = ", ".join(f"{field} long" for field in _SPAN_FIELDS)
        return packed.groupBy("lane").applyInArrow(
            lambda lane: self._last_passes(lane), span_schema
        )

    def _first_pass(
        self, texts: Iterable[pa.RecordBatch], range_size: int
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            strips
            for docs in rebatch_by_bytes(texts, "text")
            for strips in self.layout.cut(docs)
        )
        for salt, first_chunk in enumerate(
            chunks, start=TaskContext.get().partitionId()
        ):
            block = [first_chunk]
            n_windows = first_chunk["n_windows"].sum()
            while (
                n_windows < self.block_windows
                and (chunk := next(chunks, None)) is not None
            ):
                block.append(chunk)
                # Short strips use as much memory as full ones, so count them as at least half full.
                n_windows += max(
                    chunk["n_windows"].sum(), len(chunk) * self.layout.max_windows // 2
                )
            yield self._deal(
                _SortPayload(_concat_records(block), _empty_spans()), range_size, salt
            )

    def _next_pass(self, packed: DataFrame, range_size: int) -> DataFrame:
        def repartition_lane(lane: pa.Table) -> pa.Table:
            lane = lane.sort_by([(name, "ascending") for name in lane.column_names])
            return pa.table(
                self._deal(self._gather(lane), range_size, lane["lane"][0].as_py())
            )

        return packed.groupBy("lane").applyInArrow(repartition_lane, _PACK_SCHEMA)

    def _deal(
        self, payload: _SortPayload, range_size: int, salt: int
    ) -> pa.RecordBatch:
        strips, resolved_spans = self._settle_copies(*payload)
        lanes = (
            self.layout.bucket(strips["key"]) // range_size * range_size
            + salt % range_size
        )
        order = np.argsort(lanes, kind="stable")
        lane_starts = find_run_starts(lanes[order])
        # Always emit at least one row, to carry the resolved spans even if no strips remain.
        parts = np.split(order, lane_starts[1:])
        locations, text = zip(*(self.layout.pack(strips.take(part)) for part in parts))
        return pa.record_batch(
            {
                "lane": [lanes[part[0]] if len(part) else salt for part in parts],
                "places": locations,
                "text": text,
                "settled": [
                    chunk.tobytes()
                    for chunk in np.array_split(resolved_spans, len(parts))
                ],
            }
        )

    def _gather(self, lane: pa.Table) -> _SortPayload:
        """Unpack a lane, deduplicating its strips whenever too many are buffered."""
        resolved_spans = np.frombuffer(b"".join(lane["settled"].to_pylist()), np.int64)
        resolved_spans = resolved_spans.reshape(-1, len(_SPAN_FIELDS))
        parts, n_buffered = [], 0
        limit = _SKEW_FACTOR * self.block_windows // self.layout.max_windows
        for locations, text in zip(
            lane["places"].to_pylist(), lane["text"].to_pylist()
        ):
            parts.append(self.layout.unpack(locations, text))
            n_buffered += len(parts[-1])
            if n_buffered > limit:
                strips, resolved_spans = self._settle_copies(
                    _concat_records(parts), resolved_spans
                )
                parts = [strips]
                n_buffered = len(strips)
                limit = max(limit, 2 * len(strips))
        return _SortPayload(_concat_records(parts), resolved_spans)

    def _settle_copies(
        self, strips: np.ndarray, resolved_spans: np.ndarray
    ) -> _SortPayload:
        """Replace strips that exactly duplicate one from an earlier document with spans."""
        rows, groups = _find_shared_key_strips(strips)
        depth = self.layout.offset_of("text") + self.layout.width
        offsets = rows * strips.itemsize
        doc_ids = strips["doc_id"][rows]
        duplicate_rows = np.sort(
            rows[mark_duplicate_prefixes(strips, offsets, groups, depth, doc_ids)]
        )
        spans = self._spans(
            strips, duplicate_rows, 0, strips["n_windows"][duplicate_rows]
        )
        remaining_rows = np.delete(np.arange(len(strips)), duplicate_rows)
        return _SortPayload(
            strips.take(remaining_rows), np.concatenate([resolved_spans, spans])
        )

    def _last_passes(self, lane: pa.Table) -> pa.Table:
        strips, resolved_spans = self._settle_copies(*self._gather(lane))
        rows, groups = _find_shared_key_strips(strips)
        n_windows = strips["n_windows"][rows]
        doc_ids = strips["doc_id"][rows]
        bounds = np.append(find_run_starts(groups), len(rows))
        spans = [resolved_spans]
        for start, end in split_ranges_by_size(
            np.add.reduceat(n_windows, bounds[:-1]), _SORT_WINDOWS
        ):
            strip_idx, window_idx = enumerate_repeats(
                n_windows[bounds[start] : bounds[end]]
            )
            strip_idx += bounds[start]
            offsets = (
                rows[strip_idx] * strips.itemsize
                + self.layout.offset_of("text")
                + window_idx
            )
            is_duplicate = mark_duplicate_prefixes(
                strips,
                offsets,
                groups[strip_idx] - start,
                self.layout.window,
                doc_ids[strip_idx],
            )
            spans.append(
                self._spans(
                    strips, rows[strip_idx[is_duplicate]], window_idx[is_duplicate], 1
                )
            )
        return pa.table(dict(zip(_SPAN_FIELDS, np.concatenate(spans).T)))

    def _spans(
        self,
        strips: np.ndarray,
        rows: np.ndarray,
        offset: np.ndarray | int,
        n_windows: np.ndarray | int,
    ) -> np.ndarray:
        """Return the byte spans covering ``n_windows`` windows per strip, merging contiguous runs."""
        doc_ids = strips["doc_id"][rows]
        variants = strips["variant"][rows]
        starts = strips["start"][rows] + offset
        stops = starts + n_windows
        is_boundary = np.ones(len(rows) + 1, dtype=bool)
        is_boundary[1:-1] = (
            np.diff(doc_ids) | np.diff(variants) | (starts[1:] - stops[:-1])
        )
        is_first = is_boundary[:-1]
        ends = stops[is_boundary[1:]] + self.layout.window - 1
        return np.column_stack(
            [doc_ids[is_first], variants[is_first], starts[is_first], ends]
        )


def _find_shared_key_strips(strips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the strips whose key occurs in multiple documents.

    Returns their indices, grouped by key, and the zero-based group id of each.
    """
    index_bits = len(strips).bit_length()
    packed = np.sort(
        strips["key"] << index_bits | np.arange(len(strips), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    key_starts = find_run_starts(packed >> index_bits)
    doc_ids = strips["doc_id"][order]
    is_shared = np.minimum.reduceat(doc_ids, key_starts) != np.maximum.reduceat(
        doc_ids, key_starts
    )
    groups, positions = enumerate_repeats(
        np.diff(key_starts, append=len(order))[is_shared]
    )
    return order[key_starts[is_shared][groups] + positions], groups


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, several times faster than field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _empty_spans() -> np.ndarray:
    return np.empty((0, len(_SPAN_FIELDS)), np.int64)


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: start > F.coalesce(F.get(ends, i - 1), F.lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: end < F.coalesce(F.get(starts, i + 1), end + 1)
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _split_around_spans(content: Column, spans: Column) -> Column:
    """Return the segments outside the spans, as strings that may start or end mid-character."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    return bind_once(
        content,
        lambda data: F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        ),
    )
