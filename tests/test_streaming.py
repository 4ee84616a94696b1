"""Test that streaming output is unaffected by arrival order, replayed batches and restarts."""

import pytest
from pyspark.sql import functions as F

from starprofile.operators.centres import ClusterModel
from starprofile.operators.profiles import build_profiles
from starprofile.operators.star import Star
from starprofile.queries import streams_sql
from starprofile.queries.common_sql import IS_VALID
from starprofile.runtime import create_dataframe
from starprofile.schema import EXPORT_ROWS
from starprofile.sources.tables import read_table
from starprofile.streaming import intake, revisions
from starprofile.streaming.job import read_landing_stream, replay
from starprofile.streaming.keyed_table import KeyedTable
from tests.support import assert_matches_sql, override_spark_conf, to_sorted_tuples


def make_cluster_scoring_job(warehouse, star):
    model = ClusterModel.learn(build_profiles(star), star.assignments())
    return revisions.ClusterScoringJob(warehouse, star, model)


def make_new_locations_job(warehouse, star):
    return revisions.NewLocationsJob(warehouse, star, star.source.table("gazetteer"))


def make_latest_estimates_job(warehouse, star):
    return revisions.LatestEstimatesJob(warehouse)


FOREACH_BATCH_JOB_SQL = {
    make_latest_estimates_job: streams_sql.LATEST_ESTIMATES,
    revisions.KpiTotalsJob: streams_sql.LATEST_TOTALS,
    revisions.MapLayersJob: streams_sql.LATEST_MAP_CLASSES,
    make_cluster_scoring_job: streams_sql.STREAMED_PROFILE_CLUSTERS,
    make_new_locations_job: streams_sql.NEW_LOCATIONS,
}


@pytest.mark.parametrize("make_job", FOREACH_BATCH_JOB_SQL)
def test_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_dir, make_job
):
    star = Star.from_folder(spark, awkward_dir)
    records_df = read_table(spark, awkward_dir, EXPORT_ROWS)
    job = make_job(warehouse, star)
    job.apply(records_df.filter("export_id >= 3"), 0)
    job.apply(records_df.filter("export_id <= 3"), 1)
    restarted_job = make_job(warehouse.reopened(), star)
    restarted_job.apply(records_df.filter("export_id <= 3"), 1)
    assert_matches_sql(
        restarted_job.result(), FOREACH_BATCH_JOB_SQL[make_job], awkward_dir
    )


def test_unmatched_new_locations_are_retained(spark, warehouse, awkward_dir):
    job = make_new_locations_job(warehouse, Star.from_folder(spark, awkward_dir))
    job.apply(read_table(spark, awkward_dir, EXPORT_ROWS), 0)
    assert not job.unmatched().isEmpty()
    unmatched_sql = f"FROM ({streams_sql.NEW_LOCATIONS}) WHERE iso3_code IS NULL"
    assert_matches_sql(job.unmatched(), unmatched_sql, awkward_dir)


def test_ingest_deduplicates_across_restarts(spark, warehouse, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, EXPORT_ROWS)
    landing_dir = str(tmp_path)
    for batch_df in (records_df.filter(F.col("export_id") > 3), records_df):
        batch_df.write.mode("append").parquet(landing_dir)
        job = intake.IngestJob(warehouse.reopened())
        query = job.start(read_landing_stream(spark, landing_dir))
        query.awaitTermination()
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert_matches_sql(job.result(), streams_sql.INGESTED_RECORDS, awkward_dir)
    quarantined_with_reason_df = (
        job.quarantine().filter("reason LIKE '%: %'").select("record_id")
    )
    invalid_sql = f"SELECT DISTINCT record_id FROM export_rows WHERE NOT {IS_VALID}"
    assert_matches_sql(quarantined_with_reason_df, invalid_sql, awkward_dir)


def test_release_dates_are_independent_of_session_time_zone(
    spark, warehouse, awkward_dir
):
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        records_df = read_table(spark, awkward_dir, EXPORT_ROWS)
        daily_quality_df = replay(
            intake.DeliveryQualityJob(warehouse), records_df, waves=2
        )
    assert_matches_sql(daily_quality_df, streams_sql.DAILY_QUALITY, awkward_dir)


@pytest.fixture
def versions(warehouse):
    schema = "id bigint, version int"
    return KeyedTable(
        warehouse, "versions", schema, ["id"], ["version"], "id", compact_every=3
    )


def test_compaction_keeps_latest_rows_and_does_not_rewrite_other_buckets(
    spark, warehouse, versions
):
    row_counts, file_sets = [], []
    for row in [(2, 1), (1, 5), (1, 9), (1, 7), (1, 8)]:
        versions.upsert(create_dataframe(spark, [row], id="bigint", version="int"))
        row_counts.append(warehouse.table("versions").count())
        file_sets.append(set(warehouse.table("versions").inputFiles()))
    assert row_counts == [1, 2, 3, 2, 3]
    assert (
        file_sets[0]
        < file_sets[-1]
        == set(warehouse.reopened().table("versions").inputFiles())
    )
    assert to_sorted_tuples(versions.current()) == [(1, 9), (2, 1)]


@pytest.mark.parametrize(
    ("n_wanted", "is_pushed_down"), [(0, False), (20, True), (10_001, False)]
)
def test_key_filter_is_pushed_down_only_for_small_key_sets(
    spark, versions, capsys, n_wanted, is_pushed_down
):
    versions.upsert(spark.range(12_000).withColumn("version", F.lit(1)))
    matched_df = versions.current_among(spark.range(n_wanted))
    matched_df.explain("formatted")
    assert ("In(id, [" in capsys.readouterr().out) == is_pushed_down
    assert matched_df.count() == n_wanted
