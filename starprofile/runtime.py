"""Shared job utilities: scratch storage, write row counts and size checks for data transfers."""

from __future__ import annotations

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

K = TypeVar("K")
V = TypeVar("V")

# Limit for low-cardinality values (causes, measures, clusters, etc.) that do not grow with the
# fact table.
MAX_CATEGORIES = 100_000
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_TEMP_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("short_lived_scratch")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starprofile-")
        sc.setCheckpointDir(checkpoint_dir)
    scratch_dir = (
        f"{_get_application_dir(sc, checkpoint_dir)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )
    _TEMP_SCRATCH_DIRS.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created within the context."""
    scratch_dirs: list[str] = []
    token = _TEMP_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _TEMP_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = resolve_hadoop_path(spark.sparkContext, scratch_dir)
            file_system.delete(path, True)


@cache
def _get_application_dir(sc: SparkContext, checkpoint_dir: str) -> str:
    app_dir = f"{checkpoint_dir.rstrip('/')}/starprofile-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(sc, app_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return app_dir


def resolve_hadoop_path(sc: SparkContext, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any path that Spark can read."""
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count without a second pass."""
    observation = Observation()
    write_fn(rows.observe(observation, F.expr("count(1) AS n_rows")))
    return observation.get["n_rows"]


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    Unlike a cache, the copy survives executor loss, and its file sizes tell the
    optimizer whether it is small enough to broadcast.
    """
    return materialize_and_count(rows, prefix)[0]


def materialize_and_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    n_rows = write_and_count(rows, lambda df: df.write.parquet(path))
    return spark.read.schema(rows.schema).parquet(path), n_rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_file_size_within(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether ``rows`` is backed by input files totalling at most ``max_bytes``."""
    sc, n_bytes = rows.sparkSession.sparkContext, 0
    for file in rows.inputFiles():
        file_system, path = resolve_hadoop_path(sc, unquote(file))
        n_bytes += file_system.getFileStatus(path).getLen()
        if n_bytes > max_bytes:
            return False
    return n_bytes > 0


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small for Spark to split automatically."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if is_file_size_within(rows, n_cores * _MIN_SPLIT_BYTES)
        else rows
    )


def collect_distinct_values(rows: DataFrame, description: str) -> list[Row]:
    """Collect already distinct rows to the driver, raising if they exceed ``MAX_CATEGORIES``."""
    collected = rows.take(MAX_CATEGORIES + 1)
    if len(collected) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} {description}")
    return collected


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a small DataFrame from Python rows; ``columns`` maps each name to its SQL type."""
    rows = list(rows)
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(
        table, ", ".join(" ".join(item) for item in columns.items())
    )


def nested_literal(value: Any, sql_type: str) -> Column:
    """Build an array, map or struct literal, sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently and return their results by key."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
