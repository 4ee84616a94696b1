"""Helpers for building test inputs and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starprofile.schema import TABLES

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def capture_executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    yield plans
    newest_first = get_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())


def write_tables(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table in ``TABLES`` as Parquet; those missing from ``tables`` are empty."""
    for name, table in TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in table.columns.items()
            }
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def run_duckdb_sql(sql: str, directory: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows as tuples, sorted by double columns last to tolerate floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == "double"
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_matches_sql(result_df: DataFrame, sql: str, directory: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_duckdb_sql(sql, directory)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{directory}: found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{directory}: {len(actual)} rows, not {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
