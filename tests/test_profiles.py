"""Tests for profile and cluster operators using small, hand-computed examples."""

import pytest

from starprofile.operators import clusters, profiles
from starprofile.operators.groups import pivot_to_array
from starprofile.operators.star import Star
from starprofile.runtime import create_dataframe
from starprofile.schema import CLUSTER_ASSIGNMENTS, DALYS
from tests.support import to_sorted_tuples, write_tables


def build_star_from_rates(spark, data_dir, rates, uncoded=()):
    """Build a star schema from DALYs rates given as ``(location_id, cause_id, val)``."""
    tables = {
        "fact_burden": [
            {
                "location_id": location_id,
                "cause_id": cause_id,
                "measure_id": 1,
                "metric_id": 1,
                "val": val,
            }
            for location_id, cause_id, val in rates
        ],
        "dim_location": [
            {
                "location_id": location_id,
                "iso3_code": None if location_id in uncoded else "ABC",
            }
            for location_id in {rate[0] for rate in rates}
        ],
        "dim_cause": [{"cause_id": i, "cause_name": f"Cause ({i})"} for i in (1, 2, 3)],
        "dim_measure": [{"measure_id": 1, "measure_name": DALYS}],
        "dim_metric": [{"metric_id": 1, "metric_name": "Rate"}],
    }
    return Star.from_folder(spark, write_tables(data_dir, tables))


def test_locations_without_iso3_code_are_dropped_before_completeness_check(
    spark, tmp_path
):
    rates = [(1, 1, 1), (1, 1, 3), (1, 2, 5), (2, 3, 7), (3, 1, 9)]
    star = build_star_from_rates(spark, tmp_path, rates, uncoded=[2])
    wide_df = profiles.to_wide_table(*profiles.build_cause_matrix(star)).drop(
        "location_name", "iso3_code"
    )
    assert wide_df.columns == ["location_id", "c1_cause_1", "c2_cause_2"]
    assert to_sorted_tuples(wide_df) == [(1, 2, 5), (3, 9, None)]
    result = profiles.build_profiles(star)
    assert (result.n_kept, result.n_incomplete) == (1, 1)


def test_z_scores_use_population_stddev_and_ignore_floating_point_noise(
    spark, tmp_path
):
    constant_rates = [(location_id, 2, 0.1) for location_id in (1, 2, 3, 3, 3)]
    result = profiles.build_profiles(
        build_star_from_rates(
            spark, tmp_path, [(1, 1, 1), (2, 1, 2), (3, 1, 3), *constant_rates]
        )
    )
    features = [row[0] for row in to_sorted_tuples(result.points.select("features"))]
    assert features == [
        pytest.approx([z, 0], abs=1e-6) for z in (-1.224745, 0, 1.224745)
    ]


def test_mean_rates_are_rounded_half_to_even(spark, tmp_path):
    star = build_star_from_rates(spark, tmp_path, [(i, 1, i + 0.5) for i in range(3)])
    assignments_df = create_dataframe(
        spark, [(i, i) for i in range(3)], **CLUSTER_ASSIGNMENTS.columns
    )
    means_df = clusters.compute_rate_profiles(
        profiles.build_profiles(star), assignments_df
    )
    assert [row[-1] for row in to_sorted_tuples(means_df)] == [0, 2, 2]


def test_member_list_is_truncated_only_above_ten_members(spark):
    members_df = spark.range(21).selectExpr(
        "id AS location_id", "bigint(id >= 10) AS cluster_id"
    )
    names_df = members_df.selectExpr(
        "location_id", "chr(97 + location_id) AS location_name"
    )
    assert to_sorted_tuples(
        clusters.summarize_cluster_members(members_df, names_df)
    ) == [
        (0, 10, "a, b, c, d, e, f, g, h, i, j"),
        (1, 11, "k, l, m, n, o, p, q, r, s, t ..."),
    ]


@pytest.mark.parametrize(
    "n_unused", [0, 100], ids=["few categories", "many categories"]
)
@pytest.mark.parametrize(
    ("aggregate", "repeated"), [("avg(val)", 2), ("max_by(val, no)", 1)]
)
def test_pivot_to_array_aggregates_values_in_category_order(
    spark, n_unused, aggregate, repeated
):
    rows = [
        (1, "a", 3, 1),
        (1, "a", 1, 2),
        (1, "A", 5, 3),
        (2, "A", 7, 4),
        (2, "?", 9, 5),
    ]
    df = create_dataframe(spark, rows, id="int", name="string", val="double", no="int")
    unused_categories = dict.fromkeys(map(str, range(n_unused)))
    assert to_sorted_tuples(
        pivot_to_array(df, ["id"], "name", ["A", "a", *unused_categories], aggregate)
    ) == [
        (1, [5, repeated, *unused_categories.values()]),
        (2, [7, None, *unused_categories.values()]),
    ]
