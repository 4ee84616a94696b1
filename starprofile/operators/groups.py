"""Per-group operations that tolerate data skew.

No operation sorts a whole group in one task: each input partition is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprofile.operators.joins import materialize_for_join, skew_aware_join
from starprofile.runtime import MAX_CATEGORIES, materialize, nested_literal

# Whole-stage codegen supports at most 100 fields, and most aggregates use two buffer fields.
_MAX_SINGLE_STEP_CATEGORIES = 40


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the largest ``order`` values."""
    return _select_row_per_key(rows, key, order, F.max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the smallest ``order`` values."""
    return _select_row_per_key(rows, key, order, F.min_by)


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in key]
    # Structs need sort-based aggregation, which is fastest with a high-cardinality first column.
    grouped = rows.groupBy(*sorted(key, key=lambda column: column != "location_id"))
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def with_group_totals(
    rows: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The group columns must not be null.

    Uses a join because a window would shuffle each group into a single task.
    """
    return rows.join(
        materialize_for_join(rows.groupBy(*group_cols).agg(*agg_exprs)),
        list(group_cols),
    )


def with_category_totals(
    rows: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Like :func:`with_group_totals`, for location-level rows grouped by fixed categories.

    These groups are few and very large, so the aggregates are broadcast to avoid shuffling the
    rows. If the aggregates are too large to broadcast, the hot keys are salted instead.
    """
    rows = materialize(rows, "group-members")
    group_totals = materialize(
        rows.groupBy(*group_cols).agg(*agg_exprs), "group-totals"
    )
    return skew_aware_join(rows, group_totals, group_cols, salt_by="location_id")


def pivot_to_array(
    rows: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    categories: Sequence[str],
    agg_expr: str,
) -> DataFrame:
    """Pivot to a ``values`` array per ``index_cols``, with one element per category.

    ``agg_expr`` is a numeric SQL aggregate. Categories are identified by position because their
    names may contain any character or differ only in case.
    """
    positions = range(1, len(categories) + 1)
    position = F.array_position(
        nested_literal(list(categories), "array<string>"), F.col(pivot_col)
    )
    grouped = rows.withColumn("slot", position).groupBy(*index_cols)

    def build_array_expr(template: str) -> str:
        return f"CAST(array({', '.join(map(template.format, positions))}) AS array<double>) AS values"

    # One filtered aggregate per category needs a single, smaller shuffle, but tests each row
    # against every category. Spark's pivot avoids those tests but shuffles twice.
    if len(categories) <= _MAX_SINGLE_STEP_CATEGORIES:
        return grouped.agg(
            F.expr(build_array_expr(agg_expr + " FILTER (WHERE slot = {})"))
        )
    pivoted = grouped.pivot("slot", list(positions)).agg(F.expr(agg_expr))
    return pivoted.selectExpr(*index_cols, build_array_expr("`{}`"))


def cross_join_categories(rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``categories`` without shuffling ``rows``."""
    return rows.select("*", F.inline(collect_category_array(categories)))


def collect_category_array(categories: DataFrame) -> Column:
    """Return a small table as a scalar subquery holding a sorted array of structs.

    The query fails if the table has more than ``MAX_CATEGORIES`` rows.
    """
    collected = categories.limit(MAX_CATEGORIES + 1).selectExpr(
        "sort_array(collect_list(struct(*))) AS members"
    )
    error_message = (
        f"more than {MAX_CATEGORIES} values of {', '.join(categories.columns)}"
    )
    size_check = F.when(
        F.size("members") > MAX_CATEGORIES, F.raise_error(error_message)
    )
    return collected.select(size_check.otherwise(F.col("members"))).scalar()
