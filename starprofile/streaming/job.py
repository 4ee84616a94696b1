"""Base class, source reader and backfill helper for the streaming jobs.

Records can arrive weeks late and must still be processed, so no job sets a watermark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starprofile.runtime import new_scratch_path
from starprofile.schema import EXPORT_ROWS
from starprofile.sources.warehouse import Warehouse

_STREAMING_CONF = {
    # State never expires, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, a small cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """A streaming job over export records, with its tables and checkpoint in the warehouse."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, rows: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. By default, it processes the available records and stops."""
        writer = self.writer(rows).trigger(**(trigger or {"availableNow": True}))
        with _apply_streaming_conf(rows.sparkSession):
            return writer.start(
                checkpointLocation=f"{self.warehouse.path}/progress/{self.name}"
            )


def read_landing_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int = 2**37
) -> DataFrame:
    """Stream export records from the Parquet files arriving in a landing directory."""
    reader = spark.readStream.schema(EXPORT_ROWS.ddl)
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)


def replay(job: StreamJob, history_df: DataFrame, waves: int = 3) -> DataFrame:
    """Backfill a new job from historical records in arrival order and return its result.

    Records are split into ``waves`` equal intervals of ``received_at``. The job stops after each
    interval and resumes from its checkpoint, as it does when run on a schedule.
    """
    spark = history_df.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    time_range_df = history_df.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    )
    min_micros, max_micros = (micros or 0 for micros in time_range_df.first())
    boundaries = {
        min_micros + (max_micros + 1 - min_micros) * i // waves
        for i in range(waves + 1)
    }
    for start, end in pairwise(sorted(boundaries)):
        interval = (F.timestamp_micros(F.lit(micros)) for micros in (start, end - 1))
        history_df.filter(F.col("received_at").between(*interval)).write.mode(
            "append"
        ).parquet(landing_dir)
        job.start(read_landing_stream(spark, landing_dir)).awaitTermination()
    return job.result()


@contextmanager
def _apply_streaming_conf(spark: SparkSession) -> Iterator[None]:
    """Apply streaming defaults to queries started in this context, keeping session overrides."""
    unset_keys = [key for key in _STREAMING_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAMING_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
