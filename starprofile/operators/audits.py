"""Data quality checks on stored facts that table constraints do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators.joins import broadcast_by_row_count
from starprofile.operators.star import Star
from starprofile.runtime import (
    collect_distinct_values,
    nested_literal,
    create_dataframe,
)
from starprofile.schema import (
    GRAIN_COLUMNS,
    DALYS,
    STRATUM_COLUMNS,
    VALUE_COLUMNS,
    YLDS,
    YLLS,
)

_INDICATOR_KEY = ("cause_id", "measure_id", "metric_id")


def find_duplicate_cells(facts: DataFrame) -> DataFrame:
    """Find cells with duplicate facts. The map shows ``last_val``; clustering uses ``mean_val``."""
    conflict_expr = " OR ".join(
        f"min({column}) <> max({column})" for column in VALUE_COLUMNS
    )
    return (
        facts.groupBy(*GRAIN_COLUMNS)
        .agg(
            F.count("*").alias("n_facts"),
            F.max("fact_id").alias("last_fact_id"),
            F.max_by("val", "fact_id").alias("last_val"),
            F.avg("val").alias("mean_val"),
            F.expr(conflict_expr).alias("conflicting"),
        )
        .filter("n_facts > 1")
    )


def find_missing_cells(facts: DataFrame) -> DataFrame:
    """Find the missing indicators for each location and stratum that has at least one fact.

    An indicator is any combination of cause, measure and metric present in the data. Each
    location and stratum is aggregated to a bitmap of indicators, which avoids a full cross join.
    """
    indicators = sorted(
        collect_distinct_values(facts.select(*_INDICATOR_KEY).distinct(), "indicators")
    )
    bit_positions = create_dataframe(
        facts.sparkSession,
        ((*ids, *divmod(index, 64)) for index, ids in enumerate(indicators)),
        **dict.fromkeys(_INDICATOR_KEY, "bigint"),
        word="int",
        bit="int",
    )
    bitmap_exprs = (
        f"bit_or(IF(word = {word}, shiftleft(1L, bit), 0L))"
        for word in range(len(indicators) // 64 + 1)
    )
    missing_expr = "filter(expected, (ids, number) -> getbit(seen[number div 64], number % 64) = 0)"
    return (
        facts.join(
            broadcast_by_row_count(bit_positions, len(indicators)), list(_INDICATOR_KEY)
        )
        .groupBy("location_id", *STRATUM_COLUMNS)
        .agg(F.expr(f"array({', '.join(bitmap_exprs)}) AS seen"))
        .withColumn("expected", nested_literal(indicators, "array<array<bigint>>"))
        .selectExpr("location_id", *STRATUM_COLUMNS, f"{missing_expr} AS missing")
        .selectExpr(
            "*", "bigint(size(missing)) AS n_missing", "explode_outer(missing) AS ids"
        )
        .filter("ids IS NOT NULL")
        .withColumns(
            {column: F.col("ids")[i] for i, column in enumerate(_INDICATOR_KEY)}
        )
        .select(*GRAIN_COLUMNS, "n_missing")
    )


def find_bound_violations(facts: DataFrame) -> DataFrame:
    """Find facts that violate ``lower <= val <= upper``, with the violation type and magnitude."""
    return facts.filter("val < lower OR val > upper").selectExpr(
        "fact_id",
        "location_id",
        *VALUE_COLUMNS,
        """CASE WHEN lower > upper THEN 'bounds_swapped' WHEN val > upper THEN 'above_upper'
                ELSE 'below_lower' END AS violation""",
        """CASE WHEN lower > upper THEN lower - upper WHEN val > upper THEN val - upper
                ELSE lower - val END AS excess""",
    )


def find_daly_mismatches(star: Star, tolerance: float = 0.01) -> DataFrame:
    """Find where the last loaded DALYs differ from YLDs plus YLLs by more than ``tolerance``."""
    measures = {"dalys": DALYS, "ylds": YLDS, "ylls": YLLS}
    latest_values = (
        F.max_by("val", F.when(F.col("measure_name") == name, F.col("fact_id"))).alias(
            column
        )
        for column, name in measures.items()
    )
    return (
        star.only(measure=measures.values())
        .facts("measure")
        .groupBy("cause_id", "location_id", "metric_id", *STRATUM_COLUMNS)
        .agg(*latest_values)
        .selectExpr("*", "dalys - (ylds + ylls) AS gap")
        .filter(F.abs("gap") > tolerance)
    )
