"""Tests for batch job outputs, input rejection and failure recovery."""

import csv
import json
from itertools import product
from pathlib import Path

import pytest

from starprofile import cli
from starprofile.operators.integrity import IntegrityError, audit_star
from starprofile.operators.resolve import add_overrides
from starprofile.operators.star import Star, flatten
from starprofile.plans import dashboard, deliveries, enrich, load, maps, stages, upkeep
from starprofile.queries.common_sql import IS_VALID
from starprofile.queries.loading_sql import LOADED_DELIVERIES
from starprofile.runtime import materialize, create_dataframe
from starprofile.schema import (
    DALYS,
    EXPORT_FIELDS,
    EXPORT_ROWS,
    FACT_COLUMNS,
    FACTS,
    GAZETTEER,
    DIM_LOCATION,
    STAR_TABLES,
)
from starprofile.sources.geojson import read_feature_collections
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import Warehouse, create_temp_warehouse
from tests.support import assert_matches_sql, to_sorted_tuples


def write_export(path, location_ids, year=2023):
    """Write a CSV with two DALYs rates per location. Even and odd IDs form distinct clusters."""
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(EXPORT_FIELDS)
        for location_id, cause_id in product(location_ids, (1, 2)):
            val = 100 * ((location_id + cause_id) % 2) + location_id
            names = (
                f"Cause {cause_id}",
                f"Land {location_id}",
                DALYS,
                "Rate",
                "All ages",
                "Both",
            )
            writer.writerow(
                (cause_id, location_id, 1, 1, 1, 1, *names, year, val, val + 1, val - 1)
            )
    return str(path)


@pytest.fixture
def inputs(tmp_path):
    """Write a six-location export, a gazetteer missing the last, its override, and one polygon."""
    gazetteer_lines = "".join(f"Land {i},L0{i},name\n" for i in range(1, 6))
    (tmp_path / "gazetteer.csv").write_text("alias,iso3_code,kind\n" + gazetteer_lines)
    (tmp_path / "overrides.csv").write_text("alias,iso3_code\nLand 6,L06\n")
    geometry = {
        "type": "Polygon",
        "coordinates": [[[0, 0], [1, 0.01], [2, 0], [2, 2], [0, 0]]],
    }
    feature = {"type": "Feature", "properties": {"ISO_A3": "L01"}, "geometry": geometry}
    feature_collection = {"type": "FeatureCollection", "features": [feature]}
    (tmp_path / "world.geojson").write_text(json.dumps(feature_collection, indent=2))
    write_export(tmp_path / "export.csv", range(1, 7))
    return tmp_path


def inject_append_failure(monkeypatch, table_name):
    original_append = Warehouse.append

    def failing_append(self, name, df):
        if name == table_name:
            raise InterruptedError
        return original_append(self, name, df)

    monkeypatch.setattr(Warehouse, "append", failing_append)


def read_json_lines(warehouse, name):
    output_dir = Path(warehouse.current_folder(name).removeprefix("file:"))
    lines = (
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )
    return [json.loads(line) for line in lines]


def count_violations(warehouse):
    return sum(row[2] for row in to_sorted_tuples(audit_star(Star(warehouse))))


def test_incremental_load_ingests_each_file_once_and_continues_fact_ids(
    warehouse, tmp_path
):
    write_export(tmp_path / "first.csv", [1, 2])
    write_export(tmp_path / "bad.csv", [9], year=202300)
    report = load.load_csv(warehouse, str(tmp_path))
    assert (
        report.n_read,
        report.n_added[FACTS.name],
        report.n_added["dim_location"],
    ) == (6, 4, 2)

    write_export(tmp_path / "second.csv", [2, 3])
    with pytest.raises(load.AlreadyLoadedError, match="first.csv"):
        load.load_csv(warehouse, str(tmp_path))
    assert load.load_csv(warehouse, str(tmp_path), skip_loaded=True).first_fact_id == 5
    assert to_sorted_tuples(warehouse.table(FACTS.name).select("fact_id")) == [
        (n,) for n in range(1, 9)
    ]
    expected_locations = [(n, f"Land {n}", None, None) for n in (1, 2, 3)]
    assert to_sorted_tuples(warehouse.table("dim_location")) == expected_locations
    quarantined_df = warehouse.table(load.QUARANTINED_LINES_TABLE).drop("line_text")
    assert to_sorted_tuples(quarantined_df) == [
        ("bad.csv", line, "year: out_of_range") for line in (2, 3)
    ]


def test_load_can_be_retried_after_failure_before_fact_write(
    warehouse, tmp_path, monkeypatch
):
    export_path = write_export(tmp_path / "export.csv", [1, 2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_append_failure(patch, FACTS.name)
        load.load_csv(warehouse, export_path)
    warehouse = warehouse.reopened()
    added_counts = load.load_csv(warehouse, export_path).n_added
    assert {name: n for name, n in added_counts.items() if n} == {FACTS.name: 4}
    assert count_violations(warehouse) == 0


def test_retry_after_partial_fact_write_matches_uninterrupted_load(
    warehouse, tmp_path, monkeypatch
):
    export_path = write_export(tmp_path / "export.csv", [1, 2, 3])
    original_append = Warehouse.append

    def partial_append(self, name, df):
        if name != FACTS.name:
            return original_append(self, name, df)
        original_append(self, name, df.filter("fact_id IN (2, 5)"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", partial_append)
        load.load_csv(warehouse, export_path)
    load.load_csv(warehouse.reopened(), export_path, skip_loaded=True)
    facts_df = (
        warehouse.reopened()
        .table(FACTS.name)
        .select("fact_id", "location_id", "cause_id")
    )
    assert to_sorted_tuples(facts_df) == [
        (i, *ids) for i, ids in enumerate(product((1, 2, 3), (1, 2)), 1)
    ]


def test_files_are_identified_by_content_even_when_fully_quarantined(
    warehouse, tmp_path
):
    export_paths = []
    for i, year in enumerate((2023, 202300, 202301)):
        (tmp_path / str(i)).mkdir()
        export_paths.append(write_export(tmp_path / str(i) / "export.csv", [1], year))
        assert load.load_csv(warehouse, export_paths[-1], skip_loaded=True).n_read == 2
    assert warehouse.table(load.QUARANTINED_LINES_TABLE).count() == 4
    with pytest.raises(load.AlreadyLoadedError):
        load.load_csv(warehouse, export_paths[-1])
    assert (
        dashboard.refresh_dashboard(warehouse, Star(warehouse.reopened()))[
            "cluster_lookup"
        ]
        == 1
    )


def test_merge_rewrites_only_affected_partition(spark, sample_dir):
    warehouse = create_temp_warehouse(spark, sample_dir, *STAR_TABLES)
    facts_df = warehouse.table(FACTS.name)
    old_files = set(facts_df.inputFiles())
    n_facts = facts_df.count()
    revision_df = flatten(
        Star(warehouse), facts_df.orderBy("fact_id").limit(1)
    ).selectExpr(
        "* EXCEPT (val)",
        "val + 1 AS val",
        "1L record_id",
        "1L export_id",
        "now() released_at",
    )
    load.merge_revisions(warehouse, revision_df := materialize(revision_df, "revision"))
    revised_row = revision_df.first()
    facts_df = warehouse.reopened().table(FACTS.name)
    partition = (
        f"measure_id={revised_row.measure_id}/metric_id={revised_row.metric_id}/"
    )
    assert (
        old_files - set(facts_df.inputFiles())
        == {file for file in old_files if partition in file}
        != old_files
    )
    assert to_sorted_tuples(warehouse.table(load.MERGE_CHANGES_TABLE)) == [
        (revised_row.fact_id, "updated")
    ]
    assert facts_df.count() == n_facts


def test_archiving_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    warehouse = create_temp_warehouse(spark, awkward_dir, FACTS)
    n_facts = warehouse.table(FACTS.name).count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", raise_interrupted)
        upkeep.archive_superseded(warehouse)
    first, second = (upkeep.archive_superseded(warehouse.reopened()) for _ in range(2))
    assert (
        first.n_archived
        == n_facts - first.n_kept
        == warehouse.table(upkeep.ARCHIVE_TABLE).count()
        > 0
    )
    assert second == upkeep.ArchiveResult(first.n_kept, 0)


def test_all_unmatched_names_are_persisted(spark, warehouse):
    location_rows = [(i, f"Atlantis {i}") for i in range(250)]
    locations_df = create_dataframe(
        spark, location_rows, location_id="bigint", location_name="string"
    )
    warehouse.replace(DIM_LOCATION.name, locations_df)
    gazetteer_df = create_dataframe(
        spark, [("Niger", "NER", "name")], **GAZETTEER.columns
    )
    enrich.enrich_codes(warehouse, gazetteer_df)
    unmatched_df = warehouse.reopened().table(enrich.UNMATCHED_NAMES_TABLE)
    assert to_sorted_tuples(unmatched_df) == to_sorted_tuples(
        locations_df.select("location_name")
    )


def test_load_aborts_on_duplicate_dimension_keys(spark, warehouse, tmp_path):
    duplicates_df = create_dataframe(
        spark, [(1, "a"), (1, "b")], cause_id="bigint", cause_name="string"
    )
    warehouse.replace("dim_cause", duplicates_df)
    with pytest.raises(IntegrityError, match="dimension keys"):
        load.load_csv(warehouse, write_export(tmp_path / "export.csv", [1]))
    assert (
        warehouse.table("dim_location").isEmpty()
        and warehouse.table(FACTS.name).isEmpty()
    )


def test_merge_revisions_is_idempotent(spark, sample_dir):
    warehouse = create_temp_warehouse(spark, sample_dir, *STAR_TABLES)
    records_df = read_table(spark, sample_dir, EXPORT_ROWS)
    load.merge_revisions(warehouse, records_df)
    merged_rows = to_sorted_tuples(warehouse.table(FACTS.name).select(*FACT_COLUMNS))
    assert count_violations(warehouse) == 0

    assert not any(load.merge_revisions(warehouse, records_df).n_added.values())
    assert warehouse.table(load.MERGE_CHANGES_TABLE).isEmpty()
    assert (
        to_sorted_tuples(warehouse.table(FACTS.name).select(*FACT_COLUMNS))
        == merged_rows
    )
    invalid_sql = f"SELECT DISTINCT record_id FROM export_rows WHERE NOT {IS_VALID}"
    quarantined_df = warehouse.table(load.QUARANTINED_RECORDS_TABLE).select("record_id")
    assert_matches_sql(quarantined_df, invalid_sql, sample_dir)


@pytest.mark.parametrize(
    "table",
    [
        deliveries.DELIVERED_FACTS_TABLE,
        load.QUARANTINED_RECORDS_TABLE,
        deliveries.LOADED_DELIVERIES_TABLE,
    ],
)
def test_delivery_load_resumes_after_failure_at_any_write(
    spark, warehouse, awkward_dir, monkeypatch, table
):
    records_df = read_table(spark, awkward_dir, EXPORT_ROWS)
    assert (
        deliveries.ResumableLoader(warehouse).run(
            records_df.filter("export_id IN (0, 4)")
        )
        == 2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_append_failure(patch, table)
        deliveries.ResumableLoader(warehouse).run(records_df)
    restarted_loader = deliveries.ResumableLoader(warehouse.reopened())
    assert [restarted_loader.run(records_df), restarted_loader.run(records_df)] == [
        4,
        0,
    ]
    assert_matches_sql(restarted_loader.summary(), LOADED_DELIVERIES, awkward_dir)


def test_delivery_validation_records_rejection_reasons(spark, warehouse, awkward_dir):
    results_df = deliveries.validate_and_store_deliveries(
        warehouse, read_table(spark, awkward_dir, EXPORT_ROWS)
    )
    reasons = dict(
        to_sorted_tuples(warehouse.table(deliveries.REJECTED_DELIVERIES_TABLE))
    )
    assert list(reasons) == [3, 4, 5]
    for row in results_df.filter("NOT accepted").collect():
        assert f"invalid records: {row.n_invalid}" in reasons[row.export_id]
        assert ("several names" in reasons[row.export_id]) == (row.n_conflicts > 0)


def test_codes_are_published_only_when_all_names_resolve(spark, warehouse):
    location_rows = [(1, "Niger"), (2, "Atlantis")]
    locations_df = create_dataframe(
        spark, location_rows, location_id="bigint", location_name="string"
    )
    warehouse.replace(DIM_LOCATION.name, locations_df)
    gazetteer_df = create_dataframe(
        spark, [("Niger", "NER", "name")], **GAZETTEER.columns
    )
    result = enrich.enrich_codes(warehouse, gazetteer_df)
    assert (result.published, to_sorted_tuples(result.unmatched)) == (
        False,
        [("Atlantis",)],
    )
    assert to_sorted_tuples(warehouse.table(DIM_LOCATION.name)) == location_rows

    overrides_df = create_dataframe(
        spark, [("Atlantis", "ATL")], alias="string", iso3_code="string"
    )
    for _ in range(2):
        assert (
            enrich.enrich_codes(
                warehouse, add_overrides(gazetteer_df, overrides_df)
            ).n_updated
            == 2
        )
        stored_rows = to_sorted_tuples(warehouse.table(DIM_LOCATION.name))
        assert stored_rows == [(1, "Niger", "NER"), (2, "Atlantis", "ATL")]


def test_location_merges_and_overrides_are_idempotent(spark, awkward_dir):
    warehouse = create_temp_warehouse(spark, awkward_dir, DIM_LOCATION)
    records_df, gazetteer_df = (
        read_table(spark, awkward_dir, table) for table in (EXPORT_ROWS, GAZETTEER)
    )
    actions, snapshots = [], []
    for _ in range(2):
        actions.append(
            {
                action
                for _, action in to_sorted_tuples(
                    load.merge_locations(warehouse, records_df)
                )
            }
        )
        assert enrich.apply_overrides(warehouse, gazetteer_df) > 0
        snapshots.append(to_sorted_tuples(warehouse.table(DIM_LOCATION.name)))
    assert "inserted" in actions[0] and actions[1] == {"unchanged"}
    assert snapshots[0] == snapshots[1]


def test_refresh_overwrites_dashboard_tables(spark, warehouse, awkward_dir):
    star = Star.from_folder(spark, awkward_dir)
    full_counts = dashboard.refresh_dashboard(warehouse, star)
    single_year_counts = dashboard.refresh_dashboard(warehouse, star.only(year=2020))
    assert 0 < single_year_counts["kpi_totals"] < full_counts["kpi_totals"]
    assert {
        name: warehouse.table(name).count() for name in full_counts
    } == single_year_counts


def test_retry_after_unrecorded_load_stage_does_not_duplicate_facts(
    spark, warehouse, inputs, monkeypatch
):
    stage_args = (
        str(inputs / "export.csv"),
        spark.read.csv(str(inputs / "gazetteer.csv"), header=True),
        read_feature_collections(spark, str(inputs / "world.geojson")),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_append_failure(patch, stages.STAGE_RUNS_TABLE)
        stages.run_stages(warehouse, *stage_args)
    warehouse = warehouse.reopened()
    assert stages.run_stages(warehouse, *stage_args, until="load") == ["load"]
    assert stages.run_stages(warehouse, *stage_args, until="load") == []
    assert warehouse.table(FACTS.name).count() == 12


def test_only_stages_with_changed_inputs_are_rerun(spark, warehouse, inputs):
    exports_dir = inputs / "exports"
    exports_dir.mkdir()
    write_export(exports_dir / "first.csv", range(1, 5))
    gazetteer_df = spark.read.csv(str(inputs / "gazetteer.csv"), header=True)
    features_df = read_feature_collections(spark, str(inputs / "world.geojson"))

    def run_pipeline(k):
        executed_stages = stages.run_stages(
            warehouse.reopened(), str(exports_dir), gazetteer_df, features_df, k
        )
        cluster_ids = [
            row[-1]
            for row in to_sorted_tuples(
                stages.get_location_outcomes(warehouse.reopened())
            )
        ]
        return executed_stages, len(cluster_ids), len(set(cluster_ids) - {None})

    assert run_pipeline(k=2) == (list(stages.STAGES), 4, 2)
    assert run_pipeline(k=3) == (["cluster"], 4, 3)
    assert run_pipeline(k=3) == ([], 4, 3)
    write_export(exports_dir / "unknown land.csv", [6])
    assert run_pipeline(k=2) == (["load"], 5, 3)
    assert "enrich" not in stages.get_finished_stages(warehouse.reopened())


def test_cli_end_to_end_from_csv_to_dashboard(spark, inputs):
    warehouse_path = str(inputs / "store")
    run_args = ["run", warehouse_path, "--k", "2", f"--exports={inputs}/export.csv"]
    run_args += [
        f"--gazetteer={inputs}/gazetteer.csv",
        f"--boundaries={inputs}/world.geojson",
    ]
    assert cli.main(run_args) == 1
    assert cli.main([*run_args, f"--overrides={inputs}/overrides.csv"]) == 0
    assert cli.main(["dashboard", warehouse_path]) == 0
    assert cli.main(["load", warehouse_path, f"--exports={inputs}/export.csv"]) == 1

    warehouse = Warehouse(spark, warehouse_path).reopened()
    assert [row[-1] for row in to_sorted_tuples(warehouse.table("cluster_lookup"))] == [
        0,
        1,
        0,
        1,
        0,
        1,
    ]
    ((feature,),) = (
        collection["features"]
        for collection in read_json_lines(warehouse, maps.GEOJSON_OUTPUT)
    )
    assert feature["properties"] == {"iso3_code": "L01"}
    assert feature["geometry"]["coordinates"] == [[[0, 0], [2, 0], [2, 2], [0, 0]]]
    lookup = {
        layer["cause_name"]: layer["entries"]
        for layer in read_json_lines(warehouse, maps.LOOKUP_OUTPUT)
    }
    assert lookup["Cause 1"]["L06"] == {"name": "Land 6", "val": 106}
    assert len(read_json_lines(warehouse, maps.LEGENDS_OUTPUT)) == 12
    assert read_json_lines(warehouse, maps.CAUSES_OUTPUT) == [
        {"cause_name": f"Cause {i}", "cause_pos": i} for i in (1, 2)
    ]
