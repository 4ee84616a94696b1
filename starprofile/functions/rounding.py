"""Rounding modes that Spark's ``round`` and ``bround`` do not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VELTKAMP_SPLITTER = 2.0**27 + 1
# At or above this magnitude doubles are spaced more than 0.01 apart, so rounding is a no-op.
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46


def round_hundredths(value: Column) -> Column:
    """Round a double to two decimals using its exact binary value, like Python's ``round``.

    2.675 is stored as 2.67499... and rounds to 2.67, whereas Spark rounds the decimal string and
    returns 2.68. The result is only ambiguous when ``100 * value`` is an exact tie. In that case
    the product's rounding error, recovered with Dekker's splitting (1971), breaks the tie.
    """
    scaled = value * 100
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * 100 - scaled) + (value - high) * 100
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (error != 0)
    return (
        F.when(F.abs(value) >= _HUNDREDTHS_PRECISION_LIMIT, value)
        .when(is_false_tie, (scaled + F.signum(error) / 2) / 100)
        .otherwise(F.rint(scaled) / 100)
    )


def round_half_ceiling(value: Column) -> Column:
    """Round to the nearest integer, with ties towards positive infinity: -2.5 becomes -2."""
    floored = F.floor(value)
    return F.try_add(floored, (value - floored >= 0.5).cast("bigint"))


def format_decimal(value: Column) -> Column:
    """Format a value with at most two decimals, without exponent or trailing zeros: 120, 7.5."""
    without_negative_zero = value + 0.0
    return F.regexp_replace(
        F.format_string("%.2f", without_negative_zero), r"\.00$|0$", ""
    )
