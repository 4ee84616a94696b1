"""A compact format for shuffling suffixes without copying the text for each one.

Only a suffix's fixed-length prefix, its *window*, is compared. The window's *key* is the smallest
hash of its short substrings (a minimizer; Roberts et al., 2004). Equal windows have equal keys,
so the key can serve as the leading digit of a radix sort. Adjacent windows usually share a key
too, and each such run is shuffled as a single *strip* of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starprofile.llm.radix import sliding_uint64_view
from starprofile.llm.tasks import enumerate_repeats, find_run_starts
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_LOCATION_FIELDS = ("doc_id", "variant", "start", "n_windows")
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Hash in batches of this size so the working arrays fit in the CPU cache.
_BATCH_BYTES = 2**16
_BATCH_STRIPS = 2**11


@dataclass(frozen=True)
class StripFormat:
    """Record layout for strips of ``window``-byte windows, hash-partitioned into ``n_buckets``.

    ``crowded`` is a bitmap of the buckets skewed by a very common substring. Windows in those
    buckets are shuffled individually, keyed by a hash of the whole window.
    """

    window: int
    n_buckets: int
    crowded: bytes = b""

    @property
    def anchor(self) -> int:
        """The length of the substrings hashed to select a window's minimizer."""
        return min(max(self.window // 3, 8), 32)

    @property
    def max_windows(self) -> int:
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        return self.window + self.max_windows - 1

    @property
    def dtype(self) -> np.dtype:
        """The record dtype. Zero-padded content comes first, so equal strips share a byte prefix."""
        content_fields = [("n_windows", "<i4"), ("text", "u1", self.width)]
        location_fields = [("start", "<i4"), ("doc_id", "<i8"), ("variant", "<i8")]
        return np.dtype([*content_fields, *location_fields, ("key", "<u8")], align=True)

    def offset_of(self, field: str) -> int:
        return self.dtype.fields[field][1]

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((((keys * _HASH_MULTIPLIER) >> 32) * self.n_buckets) >> 32).view(
            np.int64
        )

    def runs(self, docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield runs of consecutive windows that share a key, one chunk of text at a time.

        Each item holds the chunk's bytes, followed by per-run arrays: offset in the chunk, row
        index, offset in that row's text, window count and key.
        """
        texts = docs["text"].cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        start_limits = text_offsets[1:] - self.window + 1
        breaks = np.concatenate([text_offsets, start_limits])
        for chunk_start in range(text_offsets[0], text_offsets[-1], _BATCH_BYTES):
            n = min(_BATCH_BYTES, text_offsets[-1] - chunk_start)
            chunk = np.frombuffer(data_buffer, np.uint8)[
                chunk_start : chunk_start + n + self.width
            ]
            chunk = np.pad(chunk, (0, n + self.width - len(chunk)))
            hashes = _hash_substrings(sliding_uint64_view(chunk), self.anchor)
            keys = _sliding_minimum(hashes, self.max_windows)[:n]
            chunk_breaks = (
                breaks[(breaks > chunk_start) & (breaks < chunk_start + n)]
                - chunk_start
            )
            run_starts = np.sort(
                np.concatenate([find_run_starts(keys), chunk_breaks]), kind="stable"
            )
            lengths = np.diff(run_starts, append=n)
            rows = (
                np.searchsorted(text_offsets, run_starts + chunk_start, side="right")
                - 1
            )
            valid = np.flatnonzero(
                (run_starts + chunk_start < start_limits[rows]) & (lengths > 0)
            )
            run_starts, rows = run_starts[valid], rows[valid]
            yield chunk, run_starts, rows, run_starts + chunk_start - text_offsets[
                rows
            ], lengths[valid], keys[run_starts]

    def cut(self, docs: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Split the texts into strips that cover every window exactly once, in input order."""
        doc_ids = docs["doc_id"].to_numpy()
        variants = docs["variant"].to_numpy()
        for chunk, run_starts, rows, doc_offsets, lengths, keys in self.runs(docs):
            is_skewed = self._is_crowded(keys)
            capacity = np.where(is_skewed, 1, self.max_windows)
            run_index, strip_index = enumerate_repeats(-(-lengths // capacity))
            offset_in_run = strip_index * capacity[run_index]
            strips = np.empty(len(run_index), self.dtype)
            strips["n_windows"] = np.minimum(
                lengths[run_index] - offset_in_run, capacity[run_index]
            )
            text = sliding_window_view(chunk, self.width)[
                run_starts[run_index] + offset_in_run
            ]
            strips["text"] = text * self._in_use(strips)
            strips["start"] = doc_offsets[run_index] + offset_in_run
            strips["doc_id"], strips["variant"] = (
                doc_ids[rows[run_index]],
                variants[rows[run_index]],
            )
            strips["key"] = keys[run_index]
            self._rekey(strips, is_skewed[run_index])
            yield strips

    def pack(self, strips: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize strips to compressed locations and text. Keys are recomputed on unpacking."""
        locations = np.stack([strips[field] for field in _LOCATION_FIELDS]).astype(
            "<i8"
        )
        locations[0] = np.diff(locations[0], prepend=0)
        byte_planes = (
            locations.view(np.uint8).reshape(len(locations), -1, 8).transpose(0, 2, 1)
        )
        text = strips["text"][self._in_use(strips)]
        return zstandard.compress(byte_planes.tobytes(), 1), zstandard.compress(text, 1)

    def unpack(self, locations: bytes, text: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(locations), np.uint8)
        columns = byte_planes.reshape(len(_LOCATION_FIELDS), 8, -1).transpose(0, 2, 1)
        strips = np.zeros(columns.shape[1], self.dtype)
        for field, column in zip(_LOCATION_FIELDS, columns):
            strips[field] = np.frombuffer(column.tobytes(), "<i8")
        strips["doc_id"] = np.cumsum(strips["doc_id"])
        strips["text"][self._in_use(strips)] = np.frombuffer(
            zstandard.decompress(text), np.uint8
        )
        for start in range(0, len(strips), _BATCH_STRIPS):
            batch = strips[start : start + _BATCH_STRIPS]
            batch["key"] = _hash_substrings(
                self._first_windows(batch), self.anchor
            ).min(axis=1)
        self._rekey(strips, self._is_crowded(strips["key"]))
        return strips

    def _in_use(self, strips: np.ndarray) -> np.ndarray:
        masks = np.tri(self.max_windows, self.width, self.window - 1, dtype=bool)
        return masks.take(strips["n_windows"] - 1, axis=0)

    def _first_windows(self, strips: np.ndarray) -> np.ndarray:
        shape = (len(strips), self.window - 7)
        strides = (strips.itemsize, 1)
        return np.ndarray(shape, "<u8", strips, self.offset_of("text"), strides)

    def _is_crowded(self, keys: np.ndarray) -> np.ndarray:
        if not self.crowded:
            return np.zeros(len(keys), dtype=bool)
        byte, bit = np.divmod(self.bucket(keys), 8)
        return np.frombuffer(self.crowded, np.uint8)[byte] & (0x80 >> bit) != 0

    def _rekey(self, strips: np.ndarray, is_skewed: np.ndarray) -> None:
        if is_skewed.any():
            strips["key"][is_skewed] = _hash_substrings(
                self._first_windows(strips)[is_skewed], self.window
            )[:, 0]


def _hash_substrings(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring, given the 64-bit word at each byte offset."""
    words = np.ascontiguousarray(words)
    n = words.shape[-1] - length + 8
    hashes = words[..., length - 8 :] * _HASH_MULTIPLIER
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 32
        hashes += words[..., offset : offset + n]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
