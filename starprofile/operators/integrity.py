"""SQL-style integrity constraints, implemented as queries that return the violating rows.

Parquet tables do not enforce constraints, so the load jobs run these checks before writing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.operators.joins import skew_aware_join
from starprofile.operators.star import Star, unpivot_dimension_ids
from starprofile.runtime import create_dataframe
from starprofile.schema import (
    CLUSTER_ASSIGNMENTS,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    TableSpec,
)


class IntegrityError(Exception):
    """Raised when a write would violate a constraint. No data has been written."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise :class:`IntegrityError` with a few examples unless ``violations`` is empty."""
    if examples := violations.take(5):
        raise IntegrityError(f"{message}: {[row.asDict() for row in examples]}")


def require_sequential_keys(rows: DataFrame, key: str, start: int) -> int:
    """Check that ``key`` is sequential from ``start`` and return the row count.

    Only the range and sum of the keys are checked, which avoids shuffling the rows.
    """
    offset = F.col(key) - start
    agg_exprs = (
        F.count("*"),
        F.min(offset),
        F.max(offset),
        F.sum(offset.cast("decimal(38, 0)")),
    )
    n, *offset_stats = rows.agg(*agg_exprs).first()
    if n and offset_stats != [0, n - 1, n * (n - 1) // 2]:
        raise IntegrityError(f"{key} does not count from {start} without gaps")
    return n


def _iter_constraints(table: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield each constraint's column, violation name and SQL predicate, which must not be false."""
    for column, sql_type in table.columns.items():
        if column not in table.optional:
            yield column, "null", f"{column} IS NOT NULL"
        if sql_type == "double":
            # Spark orders NaN above infinity, so this also rejects NaN.
            yield column, "not_finite", f"abs({column}) < double('Infinity')"
        if sql_type == "smallint":
            yield column, "out_of_range", f"{column} BETWEEN -32768 AND 32767"
        if column in table.max_lengths:
            yield column, "too_long", f"length({column}) <= {table.max_lengths[column]}"


def satisfies_constraints(table: TableSpec) -> Column:
    """Return a predicate for whether a row satisfies all of the table's column constraints."""
    predicates = (
        f"({predicate}) IS NOT FALSE" if column in table.optional else predicate
        for column, _, predicate in _iter_constraints(table)
    )
    return F.expr(" AND ".join(predicates))


def _violated_constraints(table: TableSpec) -> Column:
    check_structs = ", ".join(
        f"struct('{column}' AS column_name, '{violation}' AS violation, {predicate} AS met)"
        for column, violation, predicate in _iter_constraints(table)
    )
    return F.expr(f"filter(array({check_structs}), rule -> NOT rule.met)")


def rejection_reason(table: TableSpec) -> Column:
    """Text such as ``year: out_of_range; val: null``, or null for a row that fits."""
    messages = F.transform(
        _violated_constraints(table),
        lambda check: F.concat_ws(": ", check.column_name, check.violation),
    )
    return F.when(~satisfies_constraints(table), F.array_join(messages, "; "))


def find_column_violations(
    rows: DataFrame, table: TableSpec, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per violation: ``passthrough_cols``, ``column_name`` and ``violation``."""
    return (
        rows.filter(~satisfies_constraints(table))
        .select(*passthrough_cols, F.inline(_violated_constraints(table)))
        .drop("met")
    )


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find null or duplicate primary key values, with their row counts in ``n_rows``."""
    is_null = " OR ".join(f"{column} IS NULL" for column in key)
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("n_rows"))
        .filter(f"n_rows > 1 OR {is_null}")
    )


def find_orphan_keys(
    rows: DataFrame, star: Star, row_id_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per foreign key value that is missing from its dimension.

    The output columns are ``row_id_col``, ``dimension``, ``member_id`` and ``passthrough_cols``.
    Each dimension join nulls out the keys it matches, so a single pass checks all six.
    """
    # Join the location dimension first: it is the only one that can be too large to broadcast.
    for name in sorted(DIMENSIONS, key=lambda name: name != "location"):
        key = DIMENSIONS[name].key
        # Deduplicate: a dimension under audit may have duplicate keys, which would fan out the join.
        dimension_keys = (
            star.dimension(name).select(key).distinct().withColumn("known", F.lit(True))
        )
        rows = skew_aware_join(
            rows, dimension_keys, [key], salt_by=row_id_col, how="left"
        )
        rows = rows.withColumn(key, F.expr(f"IF(known, NULL, {key})")).drop("known")
    orphans = unpivot_dimension_ids(rows, row_id_col, *passthrough_cols).filter(
        "member_id IS NOT NULL"
    )
    return orphans.select(row_id_col, "dimension", "member_id", *passthrough_cols)


def audit_star(star: Star) -> DataFrame:
    """Count the violations of each constraint in the eight stored tables, including zero counts.

    Constraints are named by column and violation type, such as ``cause_id: orphaned``.
    """

    def label_violations(
        table: TableSpec, violations: DataFrame, constraint_expr: str
    ) -> DataFrame:
        return violations.selectExpr(f"'{table.name}'", constraint_expr, "1L")

    constraints = [(FACTS.name, f"{name}_id: orphaned") for name in DIMENSIONS]
    violation_dfs = [
        label_violations(
            FACTS,
            find_orphan_keys(star.facts(), star, FACTS.key),
            "dimension || '_id: orphaned'",
        )
    ]
    for table in (*STAR_TABLES, CLUSTER_ASSIGNMENTS):
        rows = star.source.table(table.name)
        key_constraint = f"{table.key}: not_a_key"
        constraints.append((table.name, key_constraint))
        constraints += [
            (table.name, f"{column}: {violation}")
            for column, violation, _ in _iter_constraints(table)
        ]
        violation_dfs.append(
            label_violations(
                table, find_key_violations(rows, [table.key]), f"'{key_constraint}'"
            )
        )
        column_violations = find_column_violations(rows, table, [])
        violation_dfs.append(
            label_violations(
                table, column_violations, "column_name || ': ' || violation"
            )
        )
    zero_counts = create_dataframe(
        violation_dfs[0].sparkSession,
        constraints,
        table_name="string",
        constraint_name="string",
    ).selectExpr("*", "0L AS n")
    return (
        reduce(DataFrame.union, violation_dfs, zero_counts)
        .groupBy("table_name", "constraint_name")
        .agg(F.sum("n").alias("n_violations"))
    )
