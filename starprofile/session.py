"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One location can hold a large share of the facts, so always optimize skewed joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing call sites adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("starprofile")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
