"""Read and write the map's JSON lookup: (measure, cause, country code) to name and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LAYER_SCHEMA = (
    "measure_name string, cause_name string, "
    "entries map<string, struct<name: string, val: double>>"
)


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Write one JSON record per layer. An empty layer has ``"entries": {}``."""
    lookup.write.json(path)


def write_nested_lookup(
    lookup: DataFrame, path: str, max_entries: int = 500_000
) -> None:
    """Write one JSON object nested by measure, cause and code; raise if too large to embed in a page."""
    n_entries = lookup.selectExpr("coalesce(sum(size(entries)), 0)").first()[0]
    if n_entries > max_entries:
        raise ValueError(
            f"{n_entries} entries are too many for one document; use write_lookup"
        )

    def collect_map(key_col: str, value_col: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key_col, value_col)))

    measures = lookup.groupBy("measure_name").agg(
        collect_map("cause_name", "entries").alias("causes")
    )
    measures.select(F.to_json(collect_map("measure_name", "causes"))).write.text(path)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup as one row per entry. An empty layer yields one row with null entry columns."""
    layers = spark.read.schema(_LAYER_SCHEMA).json(path, mode="FAILFAST")
    return layers.selectExpr(
        "*", "explode_outer(entries) AS (iso3_code, entry)"
    ).selectExpr(
        "measure_name",
        "cause_name",
        "iso3_code",
        "entry.name AS location_name",
        "entry.val",
    )
