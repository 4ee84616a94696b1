"""Gapless surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.runtime import materialize, nested_literal

# ``monotonically_increasing_id`` stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    where: str = "true",
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by the unique columns ``order``.

    Rows that do not satisfy the ``where`` condition get null.

    An unpartitioned window would sort all rows in one task. Instead, rows are range partitioned
    and numbered within each partition, and only the partition sizes are collected to compute
    offsets. The partitions are materialized first so that task retries cannot change a row's
    number. Spark reads ``df`` twice, the first time to sample the range boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .withColumn("_skipped", F.expr(f"({where}) IS NOT TRUE"))
        .sortWithinPartitions("_skipped", *order)
        .selectExpr(
            "*",
            "IF(_skipped, -1, spark_partition_id()) AS _range",
            f"monotonically_increasing_id() & {2**_POSITION_BITS - 1} AS _position",
        ),
        "ranges",
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    row_number = F.get(offsets, "_range") + F.col("_position")
    return partitioned_df.select(row_number.alias(output_col), *df.columns)
