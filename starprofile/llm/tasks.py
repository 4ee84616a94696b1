"""Helpers for code that runs in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

T = TypeVar("T")

_BATCH_BYTES = 2 * 2**20


class WorkerSingleton(Generic[T]):
    """An object that is lazily built once per Python worker and reused across tasks.

    ``arguments`` are broadcast, so they must be plain data of a bounded size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["arguments"])
        return worker_state["built"]


class BoundedCache(dict):
    """A dict that memoizes ``compute(key)`` for a bounded number of short keys.

    When full, it evicts the newest entries, since frequent words tend to be seen first.
    """

    __slots__ = ("_compute", "_capacity", "_longest_key")

    def __init__(
        self, compute: Callable, capacity: int = 600_000, longest_key: int = 48
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key: Sequence) -> Any:
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 4 + 1):
                self.popitem()
        if len(key) <= self._longest_key:
            self[key] = value
        return value


def map_values(
    df: DataFrame, column: str, func: Callable[[bytes], tuple], result_schema: str
) -> DataFrame:
    """Replace a non-null binary column with the columns that ``func`` computes from each value.

    ``result_schema`` is a DDL string describing the new columns.
    """
    return map_arrays(
        df, column, lambda values: map(func, values.to_pylist()), result_schema
    )


def map_arrays(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Iterable[tuple]],
    result_schema: str,
) -> DataFrame:
    """Like :func:`map_values`, but call ``func`` on batches of a few megabytes of values."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)
    result_types = arrow_schema.types[len(df.columns) - 1 :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, column):
            result_columns = zip(*func(batch[column]))
            arrays = [
                *batch.drop_columns(column).columns,
                *map(pa.array, result_columns, result_types),
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about two megabytes of a binary column."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), _BATCH_BYTES
        ):
            yield batch.slice(start, end - start)
    # An idle worker would otherwise keep the buffers of its largest batch.
    pa.default_memory_pool().release_unused()


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes sum to at most ``target_size`` plus one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise([*find_run_starts(offsets // target_size).tolist(), len(sizes)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
