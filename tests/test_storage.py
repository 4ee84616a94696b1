import gzip
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starprofile.operators import layers
from starprofile.operators.groups import cross_join_categories
from starprofile.operators.keys import add_row_numbers
from starprofile.operators.star import Star
from starprofile.queries.maps_sql import LAYER_LOOKUP
from starprofile.runtime import (
    materialize,
    new_scratch_path,
    scratch_scope,
    create_dataframe,
)
from starprofile.schema import EXPORT_LINES, FACTS
from starprofile.sources.export_csv import read_export, write_lines
from starprofile.sources.lookup_json import write_nested_lookup
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import Warehouse
from tests.support import (
    capture_executed_plans,
    run_duckdb_sql,
    override_spark_conf,
    to_sorted_tuples,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_id_text_df(spark, *rows):
    return create_dataframe(spark, rows, id="bigint", text="string")


def test_append_resolves_columns_by_name_and_fills_missing_with_null(spark, warehouse):
    warehouse.create("things", "text string, note string, id bigint")
    assert warehouse.append("things", create_id_text_df(spark, (1, "a"))) == 1
    assert to_sorted_tuples(spark.sql(f"FROM {warehouse.identifier('things')}")) == [
        ("a", None, 1)
    ]
    with pytest.raises(ValueError, match="no column other"):
        warehouse.append("things", spark.range(1).toDF("other"))


def test_update_changes_only_matched_rows(spark, warehouse):
    warehouse.replace("things", create_id_text_df(spark, (1, "a"), (2, "b"), (3, "c")))
    assert warehouse.ensure_column("things", "note", "string")
    assert not warehouse.ensure_column("things", "note", "string")
    assert (
        warehouse.update(
            "things", create_id_text_df(spark, (1, "x"), (2, None), (9, "y")), ["id"]
        )
        == 2
    )
    assert to_sorted_tuples(warehouse.table("things")) == [
        (1, "x", None),
        (2, None, None),
        (3, "c", None),
    ]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace("things", spark.range(2))
    with pytest.raises(SPARK_EXCEPTIONS):
        warehouse.replace(
            "things", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert warehouse.table("things").count() == 2
    assert warehouse.reopened().table("things").count() == 2
    warehouse.replace("things", spark.range(3))
    assert warehouse.reopened().table("things").count() == 3


def test_append_does_not_commit_orphaned_task_files(spark, warehouse):
    warehouse.append("things", spark.range(2))
    # Simulate the output left by a job that was killed after one of its tasks committed.
    orphaned_task_dir = (
        f"{warehouse.current_folder('things')}/_temporary/0/task_1_0001_m_000000"
    )
    spark.range(2, 4).write.parquet(orphaned_task_dir)
    warehouse.append("things", spark.range(2, 4))
    assert to_sorted_tuples(warehouse.table("things")) == [(0,), (1,), (2,), (3,)]


def test_empty_table_and_added_column_persist_after_reopen(warehouse):
    warehouse.create("things", "id bigint")
    warehouse.ensure_column("things", "note", "string")
    assert warehouse.reopened().table("things").dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]


def test_replace_does_not_drop_table_from_catalog(spark, warehouse):
    warehouse.replace("things", spark.range(2))
    with capture_executed_plans(spark) as plans:
        warehouse.replace("things", spark.range(3))
    assert "DropTable" not in "".join(plans) and warehouse.table("things").count() == 3


def test_retention_deletes_only_superseded_directories_from_current_run(
    spark, warehouse
):
    warehouse.create("things", "id bigint, part int", partition_by=["part"])
    retention_warehouse = Warehouse(spark, warehouse.path, keep_superseded=1)
    for i, partition in enumerate([0, 1, 1, 1]):
        df = spark.range(i, i + 1).selectExpr("id", f"{partition} AS part")
        retention_warehouse.replace_partitions("things", df, [[partition]])
    version_dirs = sorted(
        os.listdir(f"{retention_warehouse.path.removeprefix('file:')}/things")
    )
    assert version_dirs == [
        "v00000001",
        *(f"v00000001.p0000000{version}" for version in (1, 3, 4)),
    ]
    assert to_sorted_tuples(warehouse.reopened().table("things")) == [(0, 0), (3, 1)]


def test_database_cannot_be_reused_with_different_path(spark, warehouse, tmp_path):
    assert Warehouse(spark, warehouse.path, warehouse.database).path == warehouse.path
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, str(tmp_path), warehouse.database)


def test_managed_table_is_never_dropped(spark, warehouse):
    spark.range(2).write.saveAsTable(warehouse.identifier("theirs"))
    with pytest.raises(ValueError, match="would delete files"):
        warehouse.replace("theirs", spark.range(3))
    assert warehouse.table("theirs").count() == 2


def test_reopen_discovers_partitioned_tables_under_path_with_special_characters(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's a (new) 100% path"))
    facts_df = read_table(spark, awkward_dir, FACTS)
    warehouse.append(FACTS.name, facts_df)
    assert to_sorted_tuples(
        warehouse.reopened().table(FACTS.name).select(*FACTS.columns)
    ) == to_sorted_tuples(facts_df)
    assert (
        warehouse.reopened().sql("SELECT * FROM {fact_burden}").count()
        == facts_df.count()
    )
    with pytest.raises(LookupError):
        warehouse.table("other")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(3).coalesce(1), "brief").inputFiles()
    assert (
        not os.path.exists(scoped_file.removeprefix("file:"))
        and unscoped_df.count() == 3
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 50)) AS file", "id"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, ["file", "id"], "no", start=2**33)
    assert to_sorted_tuples(numbered_df) == [
        (i, *row) for i, row in enumerate(to_sorted_tuples(df), 2**33)
    ]


def test_cross_join_rejects_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr("starprofile.operators.groups.MAX_CATEGORIES", 3)
    assert (
        cross_join_categories(spark.range(2), spark.range(3).toDF("kind")).count() == 6
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="more than 3 values of kind"):
        cross_join_categories(spark.range(2), spark.range(4).toDF("kind")).collect()


def test_line_numbers_are_preserved_across_splits_and_file_formats(spark, tmp_path):
    lines = [
        f'{line_no},"Côte ""{line_no}"", x"' if line_no % 7 else ""
        for line_no in range(2, 3000)
    ]
    text = "\r\n".join(["year,location_name", *lines])
    (tmp_path / "a b+c.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "empty.csv").touch()
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        records_df = read_export(spark, str(tmp_path))
    assert to_sorted_tuples(
        records_df.select("file_name", "line_no", "year", "location_name", "val")
    ) == [
        (name, line_no, line_no, f'Côte "{line_no}", x', None)
        for name in ("a b+c.csv", "packed.csv.gz")
        for line_no in range(2, 3000)
        if line_no % 7
    ]


def test_splitting_files_into_parts_preserves_records(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, EXPORT_LINES)
    write_lines(lines_df, str(tmp_path / "whole"))
    write_lines(lines_df, str(tmp_path / "cut"), lines_per_part=16)
    export_dfs = (read_export(spark, str(tmp_path / name)) for name in ("whole", "cut"))
    unsplit_rows, split_rows = (
        to_sorted_tuples(df.drop("source_file")) for df in export_dfs
    )
    assert unsplit_rows and split_rows == unsplit_rows


def test_nested_lookup_keeps_empty_layers_and_enforces_size_limit(
    spark, awkward_dir, tmp_path
):
    values_df = layers.compute_layer_values(
        layers.filter_map_rates(Star.from_folder(spark, awkward_dir))
    )
    lookup_df = layers.lookup(values_df, layers.build_layer_grid(values_df))
    write_nested_lookup(lookup_df, str(tmp_path / "small"))
    expected = {}
    for measure, cause, code, name, val in to_sorted_tuples(
        run_duckdb_sql(LAYER_LOOKUP, awkward_dir)
    ):
        entries = expected.setdefault(measure, {}).setdefault(cause, {})
        if code is not None:
            entries[code] = {"name": name, "val": val}
    (part_file,) = (tmp_path / "small").glob("part-*")
    assert json.loads(part_file.read_text()) == expected
    with pytest.raises(ValueError, match="too many"):
        write_nested_lookup(lookup_df, str(tmp_path / "large"), max_entries=3)
