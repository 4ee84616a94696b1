"""Exactly-once ingestion and data quality monitoring for incoming records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starprofile.operators import records
from starprofile.schema import GRAIN_COLUMNS, EXPORT_ROWS, VALUE_COLUMNS
from starprofile.sources.warehouse import Warehouse
from starprofile.streaming.job import StreamJob

_NUM_SALT_BUCKETS = 1024


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by record ID, regardless of how far apart duplicates arrive.

    Unlike batch deduplication, the streaming operator does no partial aggregation before its
    shuffle. A first pass is therefore salted by input partition, so that a heavily duplicated
    record cannot overload a single task.
    """
    salted_df = stream_df.withColumn(
        "_share", F.spark_partition_id() % _NUM_SALT_BUCKETS
    )
    return records.deduplicate_records(
        salted_df.dropDuplicates(["record_id", "_share"]).drop("_share")
    )


class IngestJob(StreamJob):
    """Append each record exactly once, as a fact or to quarantine with a rejection reason.

    Both outputs are partitions of one file sink, so each batch commits to them atomically. The
    state store holds only the record IDs seen so far.
    """

    name = "ingested_records"

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        validated_df = records.add_rejection_reason(deduplicate_stream(rows))
        routed_df = validated_df.selectExpr(
            "*", "IF(reason IS NULL, 'loaded', 'quarantined') AS status"
        )
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        loaded_df = self._stored("loaded").withColumn(
            "year", F.col("year").try_cast("smallint")
        )
        return loaded_df.select(
            "record_id", "export_id", *GRAIN_COLUMNS, *VALUE_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        return self._stored("quarantined")

    @property
    def _path(self) -> str:
        return f"{self.warehouse.path}/{self.name}"

    def _stored(self, status: str) -> DataFrame:
        schema_ddl = f"{EXPORT_ROWS.ddl}, reason string, status string"
        stored_df = self.warehouse.spark.read.schema(schema_ddl).parquet(self._path)
        return stored_df.filter(F.col("status") == status).drop("status")


class DeliveryQualityJob(StreamJob):
    """Count total rows and distinct, invalid and late records per UTC release date."""

    name = "delivery_quality"
    _COUNTS = ("n_rows", "n_records", "n_invalid", "n_late")

    def __init__(self, warehouse: Warehouse, late_after_hours: int = 168) -> None:
        super().__init__(warehouse)
        self.late_after_hours = late_after_hours
        counts_ddl = ", ".join(f"{column} bigint" for column in self._COUNTS)
        warehouse.create(self.name, f"release_day date, {counts_ddl}")

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        delay_expr = "unix_micros(received_at) - unix_micros(released_at)"
        flagged_df = rows.withColumn("is_valid", records.is_valid()).selectExpr(
            "record_id",
            "date_from_unix_date(int(floor(unix_seconds(released_at) / 86400))) AS release_day",
            "int(NOT is_valid) AS invalid",
            f"int({delay_expr} > {self.late_after_hours * 3_600_000_000}) AS late",
        )
        all_rows_df = flagged_df.selectExpr("release_day", "1", "0", "0", "0")
        deduplicated_df = deduplicate_stream(flagged_df).selectExpr(
            "release_day", "0", "1", "invalid", "late"
        )
        daily_counts_df = (
            all_rows_df.toDF("release_day", *self._COUNTS)
            .union(deduplicated_df)
            .groupBy("release_day")
            .agg(*(F.sum(column).alias(column) for column in self._COUNTS))
        )
        return daily_counts_df.writeStream.outputMode("complete").foreachBatch(
            self._store
        )

    def _store(self, daily_counts_df: DataFrame, batch_id: int) -> None:
        self.warehouse.replace(self.name, daily_counts_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)
