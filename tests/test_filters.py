"""Tests for filtering the star schema, as done by dashboard filters and map selectors."""

import pytest

from starprofile.operators.integrity import audit_star
from starprofile.operators.reports import compare_to_global
from starprofile.operators.star import Star
from starprofile.queries import maps, maps_sql, reports, reports_sql
from starprofile.queries.checks_sql import CONSTRAINT_VIOLATIONS
from tests import awkward
from tests.support import assert_matches_sql, write_tables


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.kpi_totals, reports_sql.KPI_TOTALS),
        (reports.rank_causes, reports_sql.CAUSE_RANKS),
        (reports.location_totals, reports_sql.LOCATION_TOTALS),
        (reports.cluster_cause_matrix, reports_sql.CLUSTER_CAUSE_MATRIX),
    ],
    ids=["totals", "ranks", "locations", "matrix"],
)
def test_reports_apply_dimension_filters(spark, awkward_dir, query, sql):
    filtered_sql = f"""
        WITH dim_cause AS (FROM main.dim_cause WHERE cause_name IN ('Stroke', 'location_id')),
             dim_measure AS (FROM main.dim_measure WHERE measure_name = 'YLLs'),
             fact_burden AS (FROM main.fact_burden WHERE year = 2023 AND sex_id = 1)
        {sql}"""
    filters = {
        "cause": ["Stroke", "location_id"],
        "measure": "YLLs",
        "sex": "Both",
        "year": 2023,
    }
    result_df = query(spark, awkward_dir, **filters)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, filtered_sql, awkward_dir)


def test_filters_intersect_and_reject_unknown_dimensions(spark, awkward_dir):
    star = Star.from_folder(spark, awkward_dir)
    assert star.only(metric="Rate").only(metric="Number").facts().isEmpty()
    assert star.only(cause=[]).facts().isEmpty()
    with pytest.raises(ValueError, match="cannot slice by country"):
        star.only(country="Niger")


def test_location_filter_does_not_affect_global_baseline(spark, awkward_dir):
    result_df = compare_to_global(
        Star.from_folder(spark, awkward_dir), locations=["Niger"]
    )
    sql = f"FROM ({reports_sql.RATES_VS_GLOBAL}) WHERE location_name = 'Niger'"
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, awkward_dir)


def test_select_map_layer_filters_by_measure_and_cause(spark, awkward_dir):
    result_df = maps.select_map_layer(
        spark, awkward_dir, measure="Deaths", cause="stroke"
    )
    sql = f"""SELECT iso3_code, measure_name, cause_name, location_name, val,
                     max(val) OVER () AS layer_max
              FROM ({maps_sql.LAYER_LOOKUP})
              WHERE measure_name = 'Deaths' AND cause_name = 'stroke'"""
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, awkward_dir)


def test_select_map_layer_defaults_to_first_measure(spark, sample_dir):
    layers_df = maps.list_map_layers(spark, sample_dir)
    deaths_only_cause = (
        layers_df.filter("measure_pos = 1 AND n_facts = 0").first().cause_name
    )
    assert maps.select_map_layer(spark, sample_dir, cause=deaths_only_cause).isEmpty()


def test_audit_detects_each_constraint_violation_type(spark, tmp_path):
    tables = awkward.generate_tables()
    tables["dim_sex"] += [{"sex_id": 1, "sex_name": "x" * 21}, {}]
    tables["dim_location"][0] |= {"iso3_code": "FOUR"}
    tables["fact_burden"] += [
        tables["fact_burden"][0] | {"val": float("nan"), "age_id": None}
    ]
    tables["country_cluster"] += [{"location_id": 999}]
    input_dir = write_tables(tmp_path, tables)
    audit_df = audit_star(Star.from_folder(spark, input_dir))
    violations = {row[:2] for row in audit_df.filter("n_violations > 0").collect()}
    assert violations >= {
        ("dim_sex", "sex_id: not_a_key"),
        ("dim_sex", "sex_name: too_long"),
        ("dim_location", "iso3_code: too_long"),
        ("fact_burden", "fact_id: not_a_key"),
        ("fact_burden", "val: not_finite"),
        ("fact_burden", "age_id: null"),
        ("fact_burden", "location_id: orphaned"),
        ("country_cluster", "cluster_id: null"),
    }
    assert_matches_sql(audit_df, CONSTRAINT_VIOLATIONS, input_dir)
