"""Read-only access to a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starprofile.schema import TABLES, TableSpec


class TableSource(Protocol):
    """Interface for looking up tables by name."""

    def table(self, name: str) -> DataFrame: ...


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, ignoring extra columns."""
    return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")


@dataclass(frozen=True)
class FolderTableSource:
    """A table source backed by one ``<name>.parquet`` file or directory per table."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, TABLES[name])


@dataclass(frozen=True, eq=False)
class OverlayTableSource:
    """A table source that overrides one table with ``rows`` and delegates the rest to ``others``."""

    others: TableSource
    name: str
    rows: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.rows if name == self.name else self.others.table(name)
