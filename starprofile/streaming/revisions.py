"""Streaming jobs for tables in which revised estimates supersede earlier ones.

These jobs keep their state in tables rather than the state store. Each batch is first reduced to
one row per key, so a hot location or cell cannot skew a join or overload a single task.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starprofile.functions.rounding import round_hundredths
from starprofile.operators import layers, records
from starprofile.operators.centres import ClusterModel
from starprofile.operators.groups import first_per_key, last_per_key
from starprofile.operators.profiles import filter_complete_profiles, pivot_rates
from starprofile.operators.records import RELEASE_ORDER
from starprofile.operators.resolve import resolve_codes
from starprofile.operators.star import Star
from starprofile.runtime import cached, scratch_scope
from starprofile.schema import (
    GRAIN_COLUMNS,
    DALYS,
    ESTIMATE,
    NUMBER,
    RATE,
    STRATUM_COLUMNS,
    VALUE_COLUMNS,
)
from starprofile.sources.warehouse import Warehouse
from starprofile.streaming.job import StreamJob
from starprofile.streaming.keyed_table import KeyedTable

_RELEASE_SCHEMA = "record_id bigint, released_at timestamp"


def _to_schema_ddl(*columns: str) -> str:
    return ", ".join(f"{column} {ESTIMATE.columns[column]}" for column in columns)


def _get_latest_rates(batch_df: DataFrame, star: Star) -> DataFrame:
    """Return the latest finite value per location, measure name and cause name in a star slice."""
    valid_df = batch_df.filter(
        "location_id IS NOT NULL AND abs(val) < double('Infinity')"
    )
    key = ("location_id", *layers.LAYER_KEY)
    enriched_df = star.with_names(
        valid_df.select(*GRAIN_COLUMNS, "val", *RELEASE_ORDER),
        "metric",
        "measure",
        "cause",
    )
    return last_per_key(
        enriched_df.select(*key, "val", *RELEASE_ORDER), key, RELEASE_ORDER
    )


class ForeachBatchJob(StreamJob):
    """A job that applies each micro-batch to its tables. ``apply`` must be idempotent."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                self.apply(batch_df, batch_id)

        return rows.writeStream.foreachBatch(apply_with_cleanup)


class LatestEstimatesJob(ForeachBatchJob):
    """Maintain the latest valid estimate per cell, by release order rather than arrival order."""

    name = "latest_estimates"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema_ddl = f"{_to_schema_ddl(*GRAIN_COLUMNS)}, {_RELEASE_SCHEMA}, {_to_schema_ddl(*VALUE_COLUMNS)}"
        self.cells = KeyedTable(
            warehouse, self.name, schema_ddl, GRAIN_COLUMNS, RELEASE_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cells.upsert(records.get_latest_per_cell(batch_df))

    def result(self) -> DataFrame:
        return self.cells.current()


class KpiTotalsJob(ForeachBatchJob):
    """Maintain the sum of the latest ``NUMBER`` metric values per measure and stratum.

    Subtotals are stored per range of location IDs, and each batch recomputes only those it
    affects. Subtracting superseded values instead would accumulate floating-point error.
    """

    name = "live_kpi_totals"
    _GROUP = ("measure_id", *STRATUM_COLUMNS)
    _PART = (*_GROUP, "location_range")
    _LOCATIONS_PER_RANGE = 1024

    def __init__(self, warehouse: Warehouse, star: Star) -> None:
        super().__init__(warehouse)
        self.star = star.only(metric=NUMBER)
        cell_ddl = f"{_to_schema_ddl(*GRAIN_COLUMNS, 'val')}, {_RELEASE_SCHEMA}, location_range bigint"
        total_ddl = f"{_to_schema_ddl(*self._GROUP)}, total double, n_cells bigint"
        subtotal_ddl = f"{total_ddl}, location_range bigint, batch_id bigint"
        create_range_table = partial(KeyedTable, warehouse, sorted_by="location_range")
        self.cells = create_range_table(
            f"{self.name}_cells", cell_ddl, GRAIN_COLUMNS, RELEASE_ORDER
        )
        self.parts = create_range_table(
            f"{self.name}_parts", subtotal_ddl, self._PART, ["batch_id"]
        )
        warehouse.create(self.name, total_ddl)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        number_metric_df = (
            records.filter_valid_records(batch_df)
            .join(self.star.join_side("metric"), "metric_id", "left_semi")
            .selectExpr(
                "*", f"location_id div {self._LOCATIONS_PER_RANGE} AS location_range"
            )
        )
        with cached(self.cells.winners(number_metric_df)) as updates_df:
            self.cells.upsert(updates_df)
            subtotals_df = (
                self.cells.current_among(updates_df.select(*self._PART))
                .groupBy(*self._PART)
                .agg(F.sum("val").alias("total"), F.count("*").alias("n_cells"))
            )
            self.parts.upsert(subtotals_df.withColumn("batch_id", F.lit(batch_id)))
        totals_df = (
            self.parts.current()
            .groupBy(*self._GROUP)
            .agg(F.sum("total").alias("total"), F.sum("n_cells").alias("n_cells"))
        )
        self.warehouse.replace(self.name, totals_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name)


class MapLayersJob(ForeachBatchJob):
    """Maintain the latest rate and its color class per layer and country code.

    The table does not grow with input volume, so each batch reclassifies and overwrites all of it.
    """

    name = "live_map_layers"
    _KEY = (*layers.LAYER_KEY, "iso3_code")

    def __init__(self, warehouse: Warehouse, star: Star) -> None:
        super().__init__(warehouse)
        self.star = layers.filter_map_rates(star)
        entry_ddl = (
            f"iso3_code string, {_to_schema_ddl('location_id', 'val')}, class_idx int"
        )
        warehouse.create(
            self.name,
            f"{_to_schema_ddl(*layers.LAYER_KEY)}, {entry_ddl}, {_RELEASE_SCHEMA}",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        target_df = self.warehouse.table(self.name)
        existing_df = target_df.drop("class_idx")
        updates_df = (
            layers.filter_layer_entries(
                self.star.with_names(_get_latest_rates(batch_df, self.star), "location")
            )
            .withColumn("val", round_hundredths(F.col("val")))
            .select(*existing_df.columns)
        )
        with cached(
            last_per_key(existing_df.union(updates_df), self._KEY, RELEASE_ORDER)
        ) as latest_df:
            self.warehouse.replace(
                self.name,
                layers.assign_color_classes(latest_df).select(*target_df.columns),
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.name).drop(*RELEASE_ORDER)


class ClusterScoringJob(ForeachBatchJob):
    """Score a location with a fixed model once all its causes arrive, and again on revisions."""

    name = "live_cluster_scores"

    def __init__(
        self,
        warehouse: Warehouse,
        star: Star,
        model: ClusterModel,
        measure: str = DALYS,
    ) -> None:
        super().__init__(warehouse)
        self.star = star.only(metric=RATE, measure=measure)
        self.model = model
        key = ("location_id", "cause_name")
        rate_ddl = f"{_to_schema_ddl(*key, 'val')}, {_RELEASE_SCHEMA}"
        score_ddl = (
            "location_id bigint, cluster_id bigint, distance double, batch_id bigint"
        )
        self.rates = KeyedTable(
            warehouse, f"{self.name}_rates", rate_ddl, key, RELEASE_ORDER
        )
        self.scores = KeyedTable(
            warehouse, self.name, score_ddl, ["location_id"], ["batch_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self.rates.winners(_get_latest_rates(batch_df, self.star))
        ) as updates_df:
            self.rates.upsert(updates_df)
            rates_df = self.rates.current_among(updates_df.select("location_id"))
            profiles_df = filter_complete_profiles(
                pivot_rates(rates_df, ["location_id"], self.model.scaling.causes)
            )
            scores_df = self.model.place(profiles_df).select(
                "location_id", "cluster_id", "distance"
            )
            self.scores.upsert(scores_df.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.scores.current().drop("batch_id")


class NewLocationsJob(ForeachBatchJob):
    """Track locations missing from the dimension, with their first-seen name and its ISO3 code."""

    name = "new_locations"

    def __init__(self, warehouse: Warehouse, star: Star, gazetteer: DataFrame) -> None:
        super().__init__(warehouse)
        self.star, self.gazetteer = star, gazetteer
        self.locations = KeyedTable(
            warehouse,
            self.name,
            "location_id bigint, location_name string, first_received_at timestamp, "
            "iso3_code string, record_id bigint",
            key=["location_id"],
            order=["first_received_at", "record_id"],
            pick=first_per_key,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        locations_df = batch_df.dropna(
            subset=["location_id", "location_name"]
        ).selectExpr(
            "location_id",
            "location_name",
            "received_at AS first_received_at",
            "record_id",
        )
        first_seen_df = first_per_key(
            locations_df, self.locations.key, self.locations.order
        )
        with cached(
            first_seen_df.join(
                self.star.dimension("location"), "location_id", "left_anti"
            )
        ) as new_locations_df:
            if new_locations_df.isEmpty():
                return
            resolved_df = resolve_codes(new_locations_df, self.gazetteer)
            self.locations.upsert(
                resolved_df.withColumnRenamed("resolved_code", "iso3_code")
            )

    def result(self) -> DataFrame:
        return self.locations.current().drop("record_id")

    def unmatched(self) -> DataFrame:
        """Return new locations whose name did not resolve to a code and needs an override."""
        return self.result().filter("iso3_code IS NULL")
