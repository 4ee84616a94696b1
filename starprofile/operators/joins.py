"""Join helpers for skewed data. Every broadcast is guarded by a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.runtime import is_file_size_within

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_FILE_BYTES = 8 * 2**20
# Less frequent keys each cover under 0.1% of the rows and are left to adaptive query execution.
_MAX_HOT_KEYS = 1000


def broadcast_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame with few rows, otherwise a sort-merge join."""
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def broadcast_by_byte_size(df: DataFrame, n_bytes: int) -> DataFrame:
    """Like :func:`broadcast_by_row_count`, but based on in-memory size, for rows of any width."""
    return df.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its source table files are small, otherwise let Spark choose."""
    return F.broadcast(df) if is_file_size_within(df, MAX_BROADCAST_FILE_BYTES) else df


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Force a stage boundary after an aggregation, before it is joined to skewed data.

    This lets adaptive query execution see the aggregate's actual size and broadcast it if it is
    small. Otherwise it can split skewed partitions, which is not possible when the aggregation
    and the join share a stage.
    """
    return agg_df.hint("rebalance")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Drop unmatched rows ahead of a shuffle, if ``keys_df`` is small enough to broadcast.

    The caller must still join, because ``df`` is returned unfiltered if there are too many keys.
    """
    if n_keys > MAX_BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join rows that cannot be pre-aggregated to a possibly large lookup table.

    A small lookup table is broadcast. Otherwise a top-k sketch finds the hot keys that would
    overload a shuffle partition. Their rows are salted across all partitions using the
    ``salt_by`` column, and only the lookup rows with those keys are replicated for each salt.
    """
    if is_file_size_within(lookup_df, MAX_BROADCAST_FILE_BYTES):
        return df.join(F.broadcast(lookup_df), list(key), how)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_replicas = (
        F.when(_is_hot_key(df, key, 1 / n_salts), n_salts).otherwise(1).cast("bigint")
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), n_replicas))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _is_hot_key(df: DataFrame, key: Sequence[str], min_fraction: float) -> Column:
    """Return a predicate matching keys that occur in more than ``min_fraction`` of the rows."""
    # Cast to string so that both join sides hash the same even if their integer types differ.
    key_hash = F.xxhash64(*(F.col(column).cast("string") for column in key))
    sketch = F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    n_rows, top_keys = df.agg(F.count("*"), sketch).first()
    return key_hash.isin(
        [item for item, count in top_keys if count > min_fraction * n_rows]
    )
