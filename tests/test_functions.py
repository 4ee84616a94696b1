import random

import pytest
from pyspark.sql import functions as F

from starprofile.functions.colors import DEFAULT_SCALE, ColorScale
from starprofile.functions.csv_fields import parse_as, split_fields
from starprofile.functions.rounding import (
    format_decimal,
    round_half_ceiling,
    round_hundredths,
)
from starprofile.functions.text import normalize_text
from starprofile.runtime import create_dataframe


def evaluate_expression(spark, expression, values, sql_type="double"):
    """Evaluate the expression with each value as column ``x`` and return the results."""
    df = create_dataframe(spark, [(value,) for value in values], x=sql_type)
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases, sql_type="double"):
    assert evaluate_expression(spark, expression, cases, sql_type) == list(
        cases.values()
    )


def test_round_hundredths_matches_python_round(spark):
    rng = random.Random(0)
    values = [n / 1000 for n in range(-20_000, 20_000)] + [1e308, -1e300, 5e-324]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(18) for _ in range(20_000)]
    values += [
        rng.randrange(10 ** rng.randrange(1, 16)) / 100 + 0.005 for _ in range(20_000)
    ]
    assert evaluate_expression(spark, round_hundredths(F.col("x")), values) == [
        round(v, 2) for v in values
    ]


def test_round_half_ceiling_rounds_ties_toward_positive_infinity(spark):
    cases = {
        0.5: 1,
        2.5: 3,
        -2.5: -2,
        -2.6: -3,
        0.49999999999999994: 0,
        2.0**52 + 1: 2**52 + 1,
    }
    assert_evaluates_to(spark, round_half_ceiling(F.col("x")), cases)


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    cases = {
        120.0: "120",
        7.5: "7.5",
        0.05: "0.05",
        -0.0: "0",
        1e15: "1000000000000000",
    }
    assert_evaluates_to(spark, format_decimal(F.col("x")), cases)


def test_color_class_upper_bound_is_inclusive(spark):
    cases = {
        0.0: 0,
        0.16: 0,
        0.1601: 1,
        0.33: 1,
        0.5: 2,
        0.66: 3,
        0.83: 4,
        1.0: 5,
        None: 0,
    }
    assert_evaluates_to(spark, DEFAULT_SCALE.class_of(F.col("x")), cases)


def test_legend_labels(spark):
    labels = ["0–8", "8–17", "17–25", "25–33", "33–42", "42+"]
    assert_evaluates_to(
        spark, DEFAULT_SCALE.legend_bins(F.col("x")).label, {50.0: labels}
    )


def test_color_scale_requires_one_color_per_class():
    with pytest.raises(ValueError, match="one more colour"):
        ColorScale(breaks=(0.5,))


def test_normalize_text(spark):
    cases = {" Côte ": "cote", "e\N{COMBINING TILDE}": "e", "ﬁJİ": "fiji", "\tØ": "\tø"}
    assert_evaluates_to(
        spark, normalize_text("x"), cases | {"": "", None: None}, "string"
    )


def test_split_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""",,c': ['a,"b"', "", "c"],
        'a,"open': None,
        '"' + 'a"",' * 50_000 + '"': ['a",' * 50_000],
    }
    assert_evaluates_to(spark, split_fields("x"), cases, "string")


def test_parse_as_returns_null_for_invalid_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", " 1", "1\n", "1,5", "٣"]
    )
    double_cases = {"1.5E+2": 150.0, "-.5": -0.5, "3.": 3.0}
    assert_evaluates_to(
        spark, parse_as("x", "double"), double_cases | invalid_cases, "string"
    )
    int_cases = {"007": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}
    assert_evaluates_to(
        spark, parse_as("x", "int"), int_cases | invalid_cases, "string"
    )
