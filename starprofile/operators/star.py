"""Join the fact table to its dimensions and filter it by dimension member names."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.operators.joins import broadcast_if_small, skew_aware_join
from starprofile.runtime import (
    collect_distinct_values,
    materialize,
    materialize_and_count,
)
from starprofile.schema import (
    CLUSTER_ASSIGNMENTS,
    GRAIN_COLUMNS,
    DIMENSIONS,
    ESTIMATE,
    FACTS,
    ID_COLUMNS,
)
from starprofile.sources.tables import (
    FolderTableSource,
    TableSource,
    OverlayTableSource,
)

# A single name or year, a collection of them, or ``None`` for no filter.
MemberFilter = str | int | Collection[str] | Collection[int] | None


@dataclass(frozen=True)
class Star:
    """A star schema, or a filtered slice of one.

    Every report takes a ``Star``, so dashboard filters are applied by slicing it::

        kpi_totals(star.only(cause=["Stroke", "Road injuries"], year=2023))

    Member names are resolved to ids up front to enable partition pruning and file skipping. The
    location dimension grows with the data, so it is joined instead, after operators have
    aggregated the facts and thereby reduced any location skew.
    """

    source: TableSource
    filters: tuple[tuple[str, tuple], ...] = ()

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> Star:
        return cls(FolderTableSource(spark, path))

    def only(self, **filters: MemberFilter) -> Star:
        """Return a slice further filtered by exact member names or ``year`` values."""
        if unknown_fields := filters.keys() - {*DIMENSIONS, "year"}:
            raise ValueError(f"cannot slice by {', '.join(sorted(unknown_fields))}")
        new_filters = tuple(
            (field, (values,) if isinstance(values, str | int) else tuple(values))
            for field, values in filters.items()
            if values is not None
        )
        return replace(self, filters=self.filters + new_filters)

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension table with the slice's filters applied."""
        return self._narrow(
            self.source.table(DIMENSIONS[name].name), name, f"{name}_name"
        )

    def member_names(self, name: str) -> list[str]:
        """Return the distinct names of a fixed dimension in the slice, sorted by code point."""
        names = self.dimension(name).select(f"{name}_name")
        return sorted(
            {
                member_name
                for (member_name,) in collect_distinct_values(
                    names, f"members of {name}"
                )
            }
        )

    def join_side(self, name: str) -> DataFrame:
        """Return a dimension for joining, with a broadcast hint where appropriate.

        Shuffling by metric would send all facts to two tasks, so fixed dimensions are broadcast
        regardless of the session's threshold, provided their files are small.
        """
        members = self.dimension(name)
        return members if name == "location" else broadcast_if_small(members)

    def facts(self, *dimensions: str) -> DataFrame:
        """Return the facts in the slice, joined to the given ``dimensions``."""
        facts = self._narrow(self.source.table(FACTS.name), "year", "year")
        filtered_dims = [name for name in DIMENSIONS if name in dict(self.filters)]
        if fixed_dims := [name for name in filtered_dims if name != "location"]:
            members = collect_distinct_values(
                get_dimension_ids(self, fixed_dims).coalesce(1), "members"
            )
            for name in fixed_dims:
                ids = [
                    member_id for dimension, member_id in members if dimension == name
                ]
                facts = facts.filter(F.col(f"{name}_id").isin(ids))
        if "location" in filtered_dims and "location" not in dimensions:
            facts = facts.join(self.join_side("location"), "location_id", "left_semi")
        return self.with_names(facts, *dimensions)

    def fetch(
        self, cause_id: int | None = None, location_id: int | None = None
    ) -> DataFrame:
        """Return the facts for a cause, a location or both, with data skipping on a warehouse."""
        facts = self.facts()
        for column, member_id in {
            "cause_id": cause_id,
            "location_id": location_id,
        }.items():
            if member_id is not None:
                facts = facts.filter(F.col(column) == member_id)
        return facts

    def summed(self) -> Star:
        """Pre-aggregate the slice to one row per grain key, summing ``n_facts`` values as ``val``.

        The result is materialized, so reports on sums and means can reuse it without rescanning
        the facts.
        """
        aggregated = (
            self.facts().groupBy(*GRAIN_COLUMNS).agg(F.sum("val"), F.count("*"))
        )
        materialized = materialize(
            aggregated.toDF(*GRAIN_COLUMNS, "val", "n_facts"), "cell-sums"
        )
        return replace(
            self, source=OverlayTableSource(self.source, FACTS.name, materialized)
        )

    def with_names(self, df: DataFrame, *dimensions: str) -> DataFrame:
        """Inner join ``df`` to the given dimensions on their ids, dropping unmatched rows."""
        for name in dimensions:
            df = df.join(self.join_side(name), f"{name}_id")
        return df

    def assignments(self) -> DataFrame:
        """Return the stored cluster assignment of each location."""
        return self.source.table(CLUSTER_ASSIGNMENTS.name)

    def _narrow(self, df: DataFrame, field: str, column: str) -> DataFrame:
        for filter_field, values in self.filters:
            if filter_field == field:
                df = df.filter(F.col(column).isin(*values))
        return df


def get_last_loaded(facts: DataFrame, key: Sequence[str], *columns: str) -> DataFrame:
    """Deduplicate by key, keeping the given columns of the fact with the highest ``fact_id``."""
    return facts.groupBy(*key).agg(*(F.max_by(c, "fact_id").alias(c) for c in columns))


def flatten(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Denormalize ``facts`` (default: the star's) to ``fact_id`` and the sixteen export columns."""
    facts = star.facts() if facts is None else facts
    # Only the location join may need a shuffle, so run it first, while the rows are narrow.
    with_location = skew_aware_join(
        facts, star.dimension("location"), ["location_id"], salt_by="fact_id"
    )
    denormalized = star.with_names(
        with_location, *(name for name in DIMENSIONS if name != "location")
    )
    return denormalized.select("fact_id", *ESTIMATE.columns)


def preview_facts(star: Star, n: int = 10) -> DataFrame:
    """Return the first ``n`` facts that join to a cause, location, measure and metric name."""
    dimensions = ("cause", "location", "measure", "metric")

    def build_preview(facts: DataFrame) -> DataFrame:
        joined = star.with_names(facts, *dimensions).orderBy("fact_id").limit(n)
        return joined.select("fact_id", *(f"{name}_name" for name in dimensions), "val")

    # Avoid joining the full table unless one of the first n facts is an orphan.
    first_facts = star.facts().orderBy("fact_id").limit(n)
    preview, n_matched = materialize_and_count(build_preview(first_facts), "preview")
    return preview if n_matched == n else build_preview(star.facts())


def get_dimension_ids(
    star: Star, dimensions: Collection[str] = DIMENSIONS
) -> DataFrame:
    """Return ``dimension, member_id`` for every member of the given dimensions."""
    member_dfs = (
        star.dimension(name).selectExpr(
            f"'{name}' AS dimension", f"{name}_id AS member_id"
        )
        for name in dimensions
    )
    return reduce(DataFrame.union, member_dfs)


def unpivot_dimension_ids(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot the six id columns into six ``dimension, member_id`` rows in a single pass."""
    stack_args = ", ".join(f"'{name}', {name}_id" for name in DIMENSIONS)
    return df.selectExpr(
        *passthrough_columns,
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_id)",
    )


def get_referenced_ids(facts: DataFrame) -> DataFrame:
    """Return the distinct ``dimension, member_id`` pairs referenced by the facts."""
    # The five non-location ids have few combinations, so deduplicate them before unpivoting.
    combinations = facts.withColumn("location_id", F.lit(None).cast("bigint")).select(
        *ID_COLUMNS
    )
    fixed_ids = unpivot_dimension_ids(combinations.distinct()).filter(
        "dimension <> 'location'"
    )
    return fixed_ids.union(facts.selectExpr("'location'", "location_id")).distinct()


def count_table_rows(star: Star) -> DataFrame:
    """Count each table's rows and how many of them are not referenced by any fact."""
    table_dimensions = [(table, name) for name, table in DIMENSIONS.items()] + [
        (CLUSTER_ASSIGNMENTS, "location")
    ]
    members = reduce(
        DataFrame.union,
        (
            star.source.table(table.name).selectExpr(
                f"'{table.name}' AS table_name",
                f"'{dimension}' AS dimension",
                f"{table.key} AS member_id",
            )
            for table, dimension in table_dimensions
        ),
    )
    referenced_ids = get_referenced_ids(star.facts()).withColumn("used", F.lit(True))
    member_counts = members.join(
        referenced_ids, ["dimension", "member_id"], "left"
    ).selectExpr("table_name", "1L AS n_rows", "IF(used, 0L, 1L) AS n_unused")
    # Add a zero-count row per table so that empty tables still appear in the result.
    zero_rows = ", ".join(f"'{table.name}', 0L, 0L" for table, _ in table_dimensions)
    baseline = (
        star.facts()
        .selectExpr("count(1) AS n_facts")
        .selectExpr(
            f"stack({len(table_dimensions) + 1}, {zero_rows}, '{FACTS.name}', n_facts, NULL)"
        )
    )
    return (
        member_counts.union(baseline)
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_unused").alias("n_unused"))
    )
