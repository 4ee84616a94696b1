"""Queries that replay export records through the streaming jobs in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starprofile.operators.centres import ClusterModel
from starprofile.operators.profiles import build_profiles
from starprofile.operators.star import Star
from starprofile.schema import EXPORT_ROWS, GAZETTEER
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import Warehouse
from starprofile.streaming import intake, revisions
from starprofile.streaming.job import replay


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records exactly once, despite duplicate deliveries and restarts."""
    job = intake.IngestJob(Warehouse.temporary(spark))
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct records, invalid records and late records per release day."""
    job = intake.DeliveryQualityJob(Warehouse.temporary(spark))
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_latest_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest estimate for each cell (combination of dimension keys and year)."""
    job = revisions.LatestEstimatesJob(Warehouse.temporary(spark))
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI totals, with each revision replacing the previous value."""
    job = revisions.KpiTotalsJob(
        Warehouse.temporary(spark), Star.from_folder(spark, data_dir)
    )
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest map values with their colour classes."""
    job = revisions.MapLayersJob(
        Warehouse.temporary(spark), Star.from_folder(spark, data_dir)
    )
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_new_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming locations missing from the location dimension, with their country codes."""
    star = Star.from_folder(spark, data_dir)
    gazetteer = read_table(spark, data_dir, GAZETTEER)
    job = revisions.NewLocationsJob(Warehouse.temporary(spark), star, gazetteer)
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))


def stream_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to the nearest existing cluster once its profile is complete."""
    star = Star.from_folder(spark, data_dir)
    model = ClusterModel.learn(build_profiles(star), star.assignments())
    job = revisions.ClusterScoringJob(Warehouse.temporary(spark), star, model)
    return replay(job, read_table(spark, data_dir, EXPORT_ROWS))
