"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from starprofile.operators import layers, reports
from starprofile.operators.groups import with_group_totals
from starprofile.operators.joins import skew_aware_join, prefilter_by_keys
from starprofile.operators.star import Star
from starprofile.plans.dashboard import refresh_dashboard
from starprofile.queries import (
    checks,
    clusters,
    maps,
)
from starprofile.schema import STAR_TABLES
from starprofile.sources.warehouse import create_temp_warehouse
from tests.support import capture_executed_plans, override_spark_conf, to_sorted_tuples

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, run=False):
        if run:
            df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        maps.classify_location_rates,
        maps.top_locations_per_layer,
        maps.audit_layer_overwrites,
        maps.build_cluster_map,
        checks.check_foreign_keys,
        checks.find_repeated_facts,
        clusters.cluster_rosters,
        clusters.cluster_exemplars,
        clusters.silhouette_by_location,
        clusters.approx_similar_locations,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_report_prunes_columns_and_partitions(spark, sample_dir, plan_of):
    plan = plan_of(
        reports.rank_causes(
            Star(create_temp_warehouse(spark, sample_dir, *STAR_TABLES))
        )
    )
    assert re.search(r"PartitionFilters: .*\(metric_id#\d+L = \d+\)", plan)
    assert (
        "struct<cause_id:bigint,age_id:bigint,sex_id:bigint,year:smallint,val:double>"
        in plan
    )


def test_year_filter_is_pushed_down(spark, sample_dir, plan_of):
    star = Star.from_folder(spark, sample_dir).only(year=2023)
    assert "EqualTo(year,2023)" in plan_of(reports.kpi_totals(star))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        maps.top_locations_per_layer(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "report", [layers.classify_locations, reports.compare_to_global]
)
def test_group_totals_avoid_fact_rescan_and_shuffle(spark, sample_dir, plan_of, report):
    with override_spark_conf(spark, NO_AUTO_BROADCAST_CONF), capture_executed_plans(
        spark
    ) as plans:
        final_plan = plan_of(report(Star.from_folder(spark, sample_dir)), run=True)
    assert count_fact_scans(plans) == 1 and "hashpartitioning" not in final_plan


def test_dashboard_refresh_scans_facts_once_without_expand(
    spark, warehouse, sample_dir
):
    with capture_executed_plans(spark) as plans:
        refresh_dashboard(warehouse, Star.from_folder(spark, sample_dir))
    assert count_fact_scans(plans) == 1 and "Expand" not in "".join(plans)


def test_dimension_id_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(layers.filter_map_rates(Star.from_folder(spark, sample_dir)).facts())
    assert re.search(r"PushedFilters: .*In\(measure_id.*EqualTo\(metric_id", plan)


def count_fact_scans(plans):
    """Count fact table scans, ignoring the initial plan that adaptive execution also reports."""
    total = 0
    for plan in plans:
        final_tree = re.split(r"== Initial Plan ==|\n\(1\) ", plan)[0]
        scan_ids = re.findall(
            r"\n(\(\d+\)) Scan parquet.*\n.*\n.*\nLocation: .*fact_burden", plan
        )
        total += sum(scan_id in final_tree for scan_id in scan_ids)
    return total


def test_fixed_dimensions_are_broadcast_only_below_size_limit(
    spark, sample_dir, plan_of, monkeypatch
):
    star = Star.from_folder(spark, sample_dir)
    with override_spark_conf(spark, NO_AUTO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in plan_of(star.facts("metric"))
        assert "BroadcastHashJoin" not in plan_of(star.facts("location"))
        monkeypatch.setattr("starprofile.operators.joins.MAX_BROADCAST_FILE_BYTES", 100)
        assert "BroadcastHashJoin" not in plan_of(star.facts("metric"))


def test_broadcast_prefilter_is_skipped_for_large_key_sets(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter_by_keys(df, keys_df, n_keys=3).count() == 3
    assert prefilter_by_keys(df, keys_df, n_keys=10**9) is df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_key_is_salted_without_changing_join_result(spark, how):
    left_df = spark.range(9000).selectExpr(
        "int(nullif(IF(id % 3 = 0, 2, id % 500), 7)) AS key", "id"
    )
    right_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS found")
    no_aqe_conf = {**NO_AUTO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    with override_spark_conf(spark, no_aqe_conf):
        joined_df = skew_aware_join(left_df, right_df, ["key"], salt_by="id", how=how)
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            left_df.join(right_df, "key", how)
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 2000


def test_group_totals_use_skew_join_when_not_broadcast(spark, plan_of):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS val"
    )
    low_skew_threshold_conf = {
        **NO_AUTO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_spark_conf(spark, low_skew_threshold_conf):
        plan = plan_of(with_group_totals(df, ["key"], F.max("val")), run=True)
    assert "skew=true" in plan
