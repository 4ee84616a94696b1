"""Storage helpers for corpus-sized intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starprofile.runtime import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ZSTD_LEVEL_OPTION = "parquet.compression.codec.zstd.level"


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to compressed Parquet in shared scratch space and read it back.

    The checkpoint survives executor loss, so Spark is configured to delete the upstream shuffle
    files immediately. Otherwise they would fill the disks until the next garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option(_ZSTD_LEVEL_OPTION, 1).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
