"""Key-based deduplication, filtering and surrogate id generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, columns
from tillwatch.operators.sieve import split_by_bloom_filter

# Number of hash buckets used to generate new ids, each with an independent counter.
_ID_COUNTERS = 8192


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, with all columns or only the key and ``keep``.

    Partial aggregation means each task emits one row per key, however often the key occurs.
    """
    value_cols = ", ".join(
        f"`{name}`" for name in keep or df.columns if name not in key_cols
    )
    first_row_sql = f"min_by(struct({value_cols}), struct({', '.join(order)}))"
    return (
        df.groupBy(*key_cols)
        .agg(*columns(first=first_row_sql))
        .selectExpr(*key_cols, "first.*")
    )


def unseen(df: DataFrame, stored: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored``. Expects unique keys in ``df``.

    Semi-joining from the stored side first lets Spark broadcast the keys of a small batch, so a
    large table is scanned but not shuffled.
    """
    existing_keys = stored.select(*key_cols).join(
        df.select(*key_cols), list(key_cols), "left_semi"
    )
    return df.join(existing_keys, list(key_cols), "left_anti")


def matching(df: DataFrame, criteria: str | DataFrame) -> DataFrame:
    """Filter rows by a SQL predicate, or by a semi join on all columns of a DataFrame."""
    return (
        df.filter(criteria)
        if isinstance(criteria, str)
        else df.join(criteria, criteria.columns, "semi")
    )


def exclude_matching(df: DataFrame, criteria: str | DataFrame) -> DataFrame:
    """Return the complement of ``matching``. Only candidate matches are shuffled."""
    if isinstance(criteria, str):
        return df.filter(f"({criteria}) IS NOT TRUE")
    candidates, unmatched = split_by_bloom_filter(df, criteria)
    return candidates.join(criteria, criteria.columns, "left_anti").unionByName(
        unmatched
    )


def highest_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if there are no positive ids."""
    return df.selectExpr("greatest(max(id), 0)").first()[0]


def assign_missing_ids(
    df: DataFrame, max_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Assign an ``id`` greater than ``max_id`` to each row that lacks one.

    Rows are hashed by their unique key into buckets, each counting from its own offset with a fixed
    stride. This leaves gaps but avoids a global sort and is deterministic across task retries.
    """
    key_sql = ", ".join(key_cols)
    bucket = f"pmod(xxhash64({key_sql}), {_ID_COUNTERS})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key_sql}) - 1"
    new_id = f"{max_id + 1}L + {bucket} + {_ID_COUNTERS}L * ({row_index})"
    return assign(df, id=f"coalesce(id, {new_id})" if "id" in df.columns else new_id)
