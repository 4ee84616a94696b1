"""A Spark database of versioned Parquet tables that supports appends and safe overwrites."""

from __future__ import annotations

import hashlib
import json
import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from functools import partial
from string import Formatter
from threading import Lock
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprofile.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    new_scratch_path,
    write_and_count,
)
from starprofile.schema import TABLES, TableSpec
from starprofile.sources.tables import read_table

_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS
_SUCCESS_MARKER = "/_SUCCESS"
_LAYOUT_FILE = "/_layout.json"


class _TableLayout(NamedTuple):
    columns: str
    partition_by: Sequence[str]
    sort_by: Sequence[str]


class Warehouse:
    """Tables and exported files under one root directory, registered as a catalog database.

    Each table is stored in ``<path>/<name>/v<number>``. An overwrite writes the next version
    before updating the catalog location, so a job can read the table it overwrites, and a job
    that fails midway leaves the previous version active. Partition overwrites work the same
    way, using a *patch* directory ``v<number>.p<number>``.

    A table missing from the session's catalog is registered at its latest committed version.
    Only one job may write to a table at a time.

    Superseded directories are retained unless ``keep_superseded`` sets a per-table limit. Even
    then, only directories written by this instance are deleted, which suits long-running jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        keep_superseded: int | None = None,
    ) -> None:
        self.spark = spark
        self.keep_superseded = keep_superseded
        self._files, root = resolve_hadoop_path(spark.sparkContext, path)
        self.path = self._files.makeQualified(root).toString()
        self.database = (
            database or f"star_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.path)}"
        )
        if database:
            location = unquote(spark.catalog.getDatabase(database).locationUri)
            if location != self.path:
                raise ValueError(f"the database {database} already lies in {location}")
        self._layouts: dict[str, _TableLayout] = {}
        self._adopting = Lock()
        self._own_folders: dict[str, list[str]] = defaultdict(list)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def reopened(self) -> Warehouse:
        """Reopen the same path with an empty catalog database, as a new application would."""
        return Warehouse(self.spark, self.path, f"star_{secrets.token_hex(8)}")

    def identifier(self, name: str) -> str:
        """Return the qualified table name for use in ``spark.sql``."""
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Check whether the table exists, registering it in the catalog if only its files do."""
        # A previous job may also have failed between writing files and updating the catalog.
        if name not in self._layouts and (version_dir := self.current_folder(name)):
            with self._adopting:
                if name not in self._layouts:
                    self._register(
                        name, self._stored_layout(name, version_dir), version_dir
                    )
        return name in self._layouts or self.spark.catalog.tableExists(
            self.identifier(name)
        )

    def table(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise LookupError(f"no table {name} in {self.path}")
        return self.spark.table(self.identifier(name))

    def sql(self, query: str) -> DataFrame:
        """Run a query with table names as placeholders, e.g. ``SELECT * FROM {dim_age}``."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(query, **{name: self.table(name) for name in table_names})

    def create(
        self, name: str, schema_ddl: str, **layout_options: Sequence[str]
    ) -> None:
        """Create an empty table from a DDL column list if it does not already exist.

        ``partition_by`` (integer columns only) and ``sort_by`` default to the table's spec.
        """
        if not self.exists(name):
            layout = _get_declared_layout(name, schema_ddl)._replace(**layout_options)
            version_dir = self._begin_version(name, layout)
            self._write_text(version_dir + _SUCCESS_MARKER, "")
            self._register(name, layout, version_dir)

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows by column name and return the row count. Missing columns are set to null."""
        self.create(name, df.schema.toNullable().toDDL())
        # Hadoop commits all completed task files under one attempt ID, which defaults to 0.
        # A unique ID prevents this write from committing files left behind by a killed one.
        attempt_option = f"'mapreduce.job.application.attempt.id' = '{1 + secrets.randbelow(2**31 - 1)}'"
        insert_sql = f"INSERT INTO {self.identifier(name)} WITH ({attempt_option}) SELECT * FROM {{rows}}"
        sorted_df = _repartition_and_sort(self._aligned(name, df), self._layout(name))
        n_rows = write_and_count(
            sorted_df, lambda output_df: df.sparkSession.sql(insert_sql, rows=output_df)
        )
        self.spark.catalog.refreshTable(self.identifier(name))
        return n_rows

    def append_missing(
        self, name: str, df: DataFrame, key: Sequence[str], among: Column | str = "true"
    ) -> int:
        """Append only rows whose key is not already in the table, making retries idempotent.

        ``among`` is an optional predicate that limits the scan to rows that could have those keys.
        """
        if self.exists(name):
            df = df.join(self.table(name).filter(among), list(key), "left_anti")
        return self.append(name, df)

    def replace(self, name: str, df: DataFrame) -> int:
        """Overwrite the table, creating it if needed, and return the row count."""
        if self.exists(name):
            self._refuse_managed(name)
        layout = self._layout(name)._replace(columns=df.schema.toNullable().toDDL())
        version_dir = self._begin_version(name, layout)
        n_rows = _write_and_count(df, layout, version_dir)
        self._register(name, layout, version_dir)
        self._drop_superseded(name)
        return n_rows

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Iterable[Sequence[int]]
    ) -> int:
        """Overwrite the given partitions, leaving all other partitions unchanged."""
        df = self._aligned(name, df)
        layout = self._layout(name)
        if not (partitions := list(partitions)):
            return 0
        version_dir = self.current_folder(name)
        patch_dir = self._next_numbered(f"{version_dir}.p")
        self._own_folders[name].append(patch_dir)
        for values in partitions:
            # A partition that ends up empty still needs a directory to supersede its old files.
            segments = (
                f"{column}={value}"
                for column, value in zip(layout.partition_by, values)
            )
            self._files.mkdirs(self._path("/".join([patch_dir, *segments])))
        n_rows = _write_and_count(
            df.filter(build_partition_filter(layout.partition_by, partitions)),
            layout,
            patch_dir,
        )
        self._point_partitions_at(name, self._partition_folders(layout, [patch_dir]))
        self._drop_superseded(name)
        return n_rows

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return the row count of each."""
        write_tasks = {
            name: partial(self.replace, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def ensure_column(self, name: str, column: str, sql_type: str) -> bool:
        """Add a nullable column if it is missing, and return whether it was added."""
        is_missing = column not in self.table(name).columns
        if is_missing:
            self.spark.sql(
                f"ALTER TABLE {self.identifier(name)} ADD COLUMN `{column}` {sql_type}"
            )
            if version_dir := self.current_folder(name):
                layout = self._layout(name)._replace(
                    columns=self.table(name).schema.toDDL()
                )
                self._write_text(version_dir + _LAYOUT_FILE, json.dumps(layout))
        return is_missing

    def update(self, name: str, updates_df: DataFrame, key: Sequence[str]) -> int:
        """Update matching rows with the non-key columns of ``updates_df`` and return their count.

        Keys in ``updates_df`` must be unique. Nothing is inserted, and other rows and columns
        are unchanged.
        """
        target_df = self.table(name)
        update_columns = [column for column in updates_df.columns if column not in key]
        n_matched = target_df.join(updates_df, list(key), "left_semi").count()
        if n_matched:
            new_values_df = updates_df.select(
                *key, F.struct(*update_columns).alias("_new")
            )
            merged_df = target_df.join(new_values_df, list(key), "left").withColumns(
                {
                    c: F.expr(f"IF(_new IS NULL, `{c}`, _new.`{c}`)")
                    for c in update_columns
                }
            )
            self.replace(name, merged_df.select(*target_df.columns))
        return n_matched

    def current_folder(self, name: str) -> str | None:
        """Return the directory of the latest committed version of a table or export, if any."""
        return max(self._finished(f"{self.path}/{name}/v"), default=None)

    def next_folder(self, name: str) -> str:
        """Return the next version's directory. It becomes current once Spark commits the write."""
        return self._next_numbered(f"{self.path}/{name}/v")

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        target_dtypes = self.table(name).dtypes
        input_columns = set(df.columns)
        if unknown_columns := input_columns - dict(target_dtypes).keys():
            raise ValueError(
                f"{name} has no column {', '.join(sorted(unknown_columns))}"
            )
        column_exprs = {column: f"`{column}`" for column in input_columns}
        return df.selectExpr(
            *(
                f"CAST({column_exprs.get(column, 'NULL')} AS {dtype}) `{column}`"
                for column, dtype in target_dtypes
            )
        )

    def _layout(self, name: str) -> _TableLayout:
        return self._layouts.get(name) or _get_declared_layout(name, "")

    def _stored_layout(self, name: str, version_dir: str) -> _TableLayout:
        """Read a version's layout file, or infer the layout if it was written externally."""
        if self._files.exists(layout_path := self._path(version_dir + _LAYOUT_FILE)):
            with closing(self._files.open(layout_path)) as stream:
                return _TableLayout(*json.loads(stream.readAllBytes()))
        if self._layout(name).partition_by:
            return _get_declared_layout(name, TABLES[name].ddl)
        stored_df = self.spark.read.option("mergeSchema", True).parquet(version_dir)
        return _get_declared_layout(name, stored_df.schema.toDDL())

    def _begin_version(self, name: str, layout: _TableLayout) -> str:
        version_dir = self.next_folder(name)
        self._own_folders[name].append(version_dir)
        self._write_text(version_dir + _LAYOUT_FILE, json.dumps(layout))
        return version_dir

    def _refuse_managed(self, name: str) -> None:
        identifier = self.identifier(name)
        if self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(
                f"{identifier} was not made here, and dropping it would delete files"
            )

    def _register(self, name: str, layout: _TableLayout, version_dir: str) -> None:
        """Register a version in the catalog, recreating the entry only if the schema changed."""
        identifier = self.identifier(name)
        storage_clause = f"LOCATION {_quote_sql_string(version_dir)}"
        is_registered = self.spark.catalog.tableExists(identifier)
        if is_registered:
            self._refuse_managed(name)
        if is_registered and _schema_matches_layout(
            self.spark.table(identifier), layout
        ):
            self.spark.sql(f"ALTER TABLE {identifier} SET {storage_clause}")
        else:
            if is_registered:
                self.spark.sql(f"DROP TABLE {identifier}")
            if layout.partition_by:
                storage_clause += f" PARTITIONED BY ({', '.join(layout.partition_by)})"
            self.spark.sql(
                f"CREATE TABLE {identifier} ({layout.columns}) USING parquet {storage_clause}"
            )
        if layout.partition_by:
            partition_dirs = self._partition_folders(
                layout, [version_dir, *self._finished(f"{version_dir}.p")]
            )
            self._point_partitions_at(name, partition_dirs, drop_others=True)
        self._layouts[name] = layout

    def _partition_folders(
        self, layout: _TableLayout, roots: Sequence[str]
    ) -> dict[str, str]:
        """Map each partition, e.g. ``a=1/b=2``, to its directory in the last root containing it."""
        partition_glob = "/".join(f"{column}=*" for column in layout.partition_by)
        matches = (
            (root, path)
            for root in roots
            for path in self._glob(f"{root}/{partition_glob}")
        )
        return {path.removeprefix(f"{root}/"): path for root, path in matches}

    def _point_partitions_at(
        self, name: str, partition_dirs: Mapping[str, str], drop_others: bool = False
    ) -> None:
        identifier = self.identifier(name)
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        }
        locations = {
            key: f"LOCATION {_quote_sql_string(path)}"
            for key, path in partition_dirs.items()
        }
        alter_clauses = [
            f"{_format_partition_spec(key)} SET {locations[key]}"
            for key in partition_dirs.keys() & registered
        ]
        if new_partitions := [
            f"{_format_partition_spec(key)} {locations[key]}"
            for key in partition_dirs.keys() - registered
        ]:
            alter_clauses.append(f"ADD {' '.join(new_partitions)}")
        if drop_others:
            alter_clauses += [
                f"DROP {_format_partition_spec(key)}"
                for key in registered - partition_dirs.keys()
            ]
        for clause in alter_clauses:
            self.spark.sql(f"ALTER TABLE {identifier} {clause}")

    def _drop_superseded(self, name: str) -> None:
        if self.keep_superseded is None:
            return
        version_dir = self.current_folder(name)
        layout = self._layout(name)
        patched_partitions = self._partition_folders(
            layout, self._finished(f"{version_dir}.p")
        )
        active_dirs = {
            version_dir,
            *(path.removesuffix(f"/{key}") for key, path in patched_partitions.items()),
        }
        superseded_dirs = [
            path for path in self._own_folders[name] if path not in active_dirs
        ]
        for path in superseded_dirs[::-1][self.keep_superseded :]:
            self._files.delete(self._path(path), True)
            self._own_folders[name].remove(path)

    def _finished(self, prefix: str) -> list[str]:
        return [
            path.removesuffix(_SUCCESS_MARKER)
            for path in self._glob(prefix + _VERSION_GLOB + _SUCCESS_MARKER)
        ]

    def _next_numbered(self, prefix: str) -> str:
        latest_dir = max(self._glob(prefix + _VERSION_GLOB), default="0")
        return f"{prefix}{int(latest_dir[-_VERSION_DIGITS:]) + 1:0{_VERSION_DIGITS}}"

    def _glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def _write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(text.encode())

    def _path(self, path: str) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)


def create_temp_warehouse(
    spark: SparkSession, source_dir: str, *tables: TableSpec
) -> Warehouse:
    """Copy tables into a temporary warehouse, for trying out a job that modifies them."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_all(
        {table.name: read_table(spark, source_dir, table) for table in tables}
    )
    return warehouse


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Sequence[int]]
) -> Column:
    """Build a predicate matching the given partitions, in a form that allows partition pruning."""
    predicates = (
        " AND ".join(map("{} = {}".format, columns, values)) for values in partitions
    )
    return F.expr(" OR ".join(predicates) or "false")


def _get_declared_layout(name: str, schema_ddl: str) -> _TableLayout:
    spec = TABLES.get(name) or TableSpec(name, {})
    return _TableLayout(schema_ddl, spec.partition_by, spec.sort_by)


def _schema_matches_layout(df: DataFrame, layout: _TableLayout) -> bool:
    expected_schema = StructType.fromDDL(layout.columns)
    ordered_fields = sorted(
        expected_schema, key=lambda field: field.name in layout.partition_by
    )
    return df.schema.simpleString() == StructType(ordered_fields).simpleString()


def _repartition_and_sort(df: DataFrame, layout: _TableLayout) -> DataFrame:
    """Range-partition and sort by the layout's columns to enable data skipping on lookups."""
    sort_columns = (*layout.partition_by, *layout.sort_by)
    return (
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        if sort_columns
        else df
    )


def _write_and_count(df: DataFrame, layout: _TableLayout, output_dir: str) -> int:
    """Write to a newly initialized version or patch directory and return the row count."""

    def write(output_df: DataFrame) -> None:
        output_df.write.parquet(output_dir, "append", list(layout.partition_by))

    return write_and_count(_repartition_and_sort(df, layout), write)


def _format_partition_spec(key: str) -> str:
    segments = (segment.partition("=") for segment in key.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, _, value in segments)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
