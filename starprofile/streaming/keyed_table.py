"""Upserts into a Parquet table, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators.groups import last_per_key
from starprofile.sources.warehouse import Warehouse, build_partition_filter

# Skip the IN filter above this many values, as the batch would read most of its buckets' files anyway.
_MAX_LISTED_VALUES = 10_000
# Spark uses the same UUID in the names of all files from one write.
_BUCKET_FILE_PATTERN = re.compile(r"/bucket=(\d+)/part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``key``, chosen by ``pick`` using ``order``.

    Upserts append, and reads deduplicate by key. The result depends only on the row values, so
    late, duplicate and replayed batches need no special handling.

    The integer key column ``sorted_by`` distributes rows across ``n_buckets`` partitions and
    sorts their files, so key lookups skip most of the table. After ``compact_every`` writes, a
    bucket is compacted to remove superseded rows. The number of buckets must not change once
    the table exists.
    """

    warehouse: Warehouse
    name: str
    columns: str
    key: Sequence[str]
    order: Sequence[str]
    sorted_by: str = "location_id"
    pick: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = last_per_key
    compact_every: int = 50
    n_buckets: int = 16

    def __post_init__(self) -> None:
        self.warehouse.create(
            self.name,
            f"{self.columns}, bucket int",
            partition_by=["bucket"],
            sort_by=list(dict.fromkeys([self.sorted_by, *self.key])),
        )

    def winners(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and deduplicate to one row per key."""
        columns = self.warehouse.table(self.name).drop("bucket").columns
        return self.pick(df.select(*columns), self.key, self.order)

    def upsert(self, updates_df: DataFrame) -> None:
        self.warehouse.append(self.name, self._with_bucket(updates_df))
        if buckets_to_compact := [
            (bucket,)
            for bucket, n in self._n_writes().items()
            if n >= self.compact_every
        ]:
            df = self.warehouse.table(self.name).filter(
                build_partition_filter(["bucket"], buckets_to_compact)
            )
            compacted_df = self._with_bucket(self.winners(df))
            self.warehouse.replace_partitions(
                self.name, compacted_df, buckets_to_compact
            )

    def current(self) -> DataFrame:
        return self.winners(self.warehouse.table(self.name))

    def current_among(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df``, whose columns must include ``sorted_by``."""
        df = self.warehouse.table(self.name)
        values = keys_df.select(self.sorted_by).distinct().take(_MAX_LISTED_VALUES + 1)
        if 0 < len(values) <= _MAX_LISTED_VALUES:
            in_list = ", ".join(str(value) for (value,) in values)
            df = df.filter(f"{self.sorted_by} IN ({in_list})")
            buckets = {(value % self.n_buckets,) for (value,) in values}
        else:
            buckets = self._with_bucket(keys_df).select("bucket").distinct().collect()
        pruned_df = df.filter(build_partition_filter(["bucket"], buckets))
        return self.winners(
            pruned_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(self.sorted_by, self.n_buckets))

    def _n_writes(self) -> Counter[int]:
        files = self.warehouse.table(self.name).inputFiles()
        bucket_writes = {_BUCKET_FILE_PATTERN.search(file).groups() for file in files}
        return Counter(int(bucket) for bucket, _ in bucket_writes)
