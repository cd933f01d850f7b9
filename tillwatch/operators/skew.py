"""Utilities for joins on skewed keys.

Adaptive Query Execution (AQE) splits skewed partitions automatically, but only if both sides of the
join read directly from a shuffle. These helpers handle joins that AQE cannot split because one side
is an aggregate over the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import any_of, assign

ROWS_PER_SALT = 10_000
MAX_SALTS = 65_536

# Limits the broadcast size. Any key outside this limit accounts for less than 1/10,000 of
# the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def repartition_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Add a shuffle after a narrow aggregate so that AQE can apply skew join optimization."""
    return aggregate.hint("rebalance")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the input only if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < parallelism else df


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, with each key's number of salt buckets in ``salts``."""
    return hot_keys_from_counts(df.groupBy(*key).count(), key, "count")


def hot_keys_from_counts(groups: DataFrame, key: Sequence[str], size: str) -> DataFrame:
    """Return hot keys like ``find_hot_keys``, using precomputed counts in the ``size`` column."""
    hot_groups = groups.filter(f"{size} > {ROWS_PER_SALT}").orderBy(F.desc(size), *key)
    salt_count_expr = f"least(ceil({size} / {ROWS_PER_SALT}), {MAX_SALTS}) AS salts"
    return hot_groups.limit(MAX_HOT_KEYS).selectExpr(*key, salt_count_expr)


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys to distribute them across tasks.

    Args:
        spread_by: columns of ``many`` hashed into the salt; they should vary within a join key.
        how: ``inner``, ``left`` or ``right``. A right join may emit extra unmatched copies of
            a hot-key row from ``one``.
        hot: precomputed hot keys of ``many``, if available.
    """
    key = list(key)
    hot = F.broadcast(find_hot_keys(many, key) if hot is None else hot)
    # Null join keys never match, so those rows can be spread across all salt buckets.
    salt_count_expr = f"IF({any_of(f'{name} IS NULL' for name in key)}, {MAX_SALTS}, coalesce(salts, 1))"
    salt_expr = f"pmod(xxhash64({', '.join(spread_by)}), {salt_count_expr})"
    salted = assign(many.join(hot, key, "left"), salt=salt_expr)
    all_salts_expr = "explode(sequence(0L, coalesce(salts, 1) - 1))"
    replicated = assign(one.join(hot, key, "left"), salt=all_salts_expr)
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*key, "salt"], how)
        .drop("salt")
    )
