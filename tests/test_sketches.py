import numpy as np
import pytest

from starprofile.operators.records import estimate_cardinalities
from starprofile.queries import checks, maps
from starprofile.queries.common_sql import FACTS_WITH_NAMES
from starprofile.schema import GRAIN_COLUMNS
from tests.support import run_duckdb_sql, to_sorted_tuples


def test_quantiles_are_within_one_percentage_point(spark, any_dir):
    sql = f"""SELECT measure_name, cause_name, list(val) FROM {FACTS_WITH_NAMES}
              WHERE metric_name = 'Rate' GROUP BY ALL"""
    values_by_layer = {
        row[:2]: np.array(row[2])
        for row in to_sorted_tuples(run_duckdb_sql(sql, any_dir))
    }
    rows = to_sorted_tuples(maps.approx_layer_quantiles(spark, any_dir))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in values_by_layer for p in (16, 33, 50, 66, 83)
    ]
    for measure, cause, pct, n_facts, value in rows:
        values = values_by_layer[measure, cause]
        assert n_facts == len(values) and value in values
        assert 100 * (values < value).mean() <= pct + 1
        assert 100 * (values <= value).mean() >= pct - 1


def test_cardinality_estimates_are_exact_for_small_deliveries(spark, any_dir):
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in GRAIN_COLUMNS)
    key_count_sql = (
        f"count(DISTINCT ({', '.join(GRAIN_COLUMNS)})) FILTER ({not_null_sql})"
    )
    sql = f"""SELECT export_id, count(*), count(DISTINCT location_id), {key_count_sql},
                     (SELECT {key_count_sql} FROM export_rows)
              FROM export_rows GROUP BY export_id"""
    estimates_df = checks.approx_export_cardinalities(spark, any_dir)
    assert to_sorted_tuples(estimates_df) == to_sorted_tuples(
        run_duckdb_sql(sql, any_dir)
    )


def test_large_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    constant_exprs = (
        f"1L AS {column}" for column in GRAIN_COLUMNS if column != "location_id"
    )
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id div 150000 AS export_id", "id % 200000 AS location_id", *constant_exprs
    )
    estimates = to_sorted_tuples(estimate_cardinalities(df).drop("n_rows"))
    assert estimates == [
        pytest.approx((n, 150_000, 150_000, 200_000), rel=0.05) for n in (0, 1)
    ]
    duplicated_df = df.union(df.sample(0.5, seed=1)).repartition(7)
    assert (
        to_sorted_tuples(estimate_cardinalities(duplicated_df).drop("n_rows"))
        == estimates
    )


def test_delivery_with_null_keys_has_zero_cardinality(spark):
    df = spark.range(1).selectExpr(
        "id AS export_id", *(f"bigint(NULL) AS {c}" for c in GRAIN_COLUMNS)
    )
    assert to_sorted_tuples(estimate_cardinalities(df)) == [(0, 1, 0, 0, 0)]
