"""Ranks, running aggregates and medians that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.expressions import assign, columns
from tillwatch.runtime.scratch import materialize

Order = Sequence[Column | str]


def rank_top_n(df: DataFrame, order: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number per group, or across all rows if ``group_cols`` is empty."""
    return running_sum(df, group_cols, order, value="1L", name=name)


def running_sum(
    df: DataFrame, group_cols: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group. Values must be non-null."""
    return _running_aggregate(
        df, group_cols, order, F.expr(value), name, F.sum, "_own + coalesce(_carry, 0)"
    )


def running_min(
    df: DataFrame, group_cols: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative minimum of ``value`` within each group, ignoring nulls."""
    return _running_aggregate(
        df, group_cols, order, F.expr(value), name, F.min, "least(_own, _carry)"
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median as a double, ignoring nulls and omitting all-null groups.

    A group of n values starts at a balance of -n, and each value in ascending order adds 2. The
    middle values are those at which the balance touches or crosses zero.
    """
    values = df.selectExpr(*group_cols, f"{value} AS value").filter("value IS NOT NULL")
    entries = values.selectExpr(
        *group_cols, "stack(2, value, 2L, NULL, -1L) AS (value, weight)"
    )
    weights = entries.groupBy(*group_cols, "value").agg(*columns(weight="sum(weight)"))
    balances = running_sum(
        weights, group_cols, [F.asc_nulls_first("value")], "weight", "balance"
    )
    middle_values = balances.filter(
        "value IS NOT NULL AND balance >= 0 AND balance - weight <= 0"
    )
    return middle_values.groupBy(*group_cols).agg(
        *columns(**{name: "avg(CAST(value AS double))"})
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    agg_func: Callable[[Column | str], Column],
    combine_sql: str,
) -> DataFrame:
    """Compute a running aggregate over evenly sized partitions. ``order`` must have no ties.

    Range partitioning can split a large group across partitions. Each partition computes a local
    running aggregate and combines it with the group's carry-over from preceding partitions. Range
    boundaries are sampled, so the partitioned rows are materialized before being read twice.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order)
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_cols = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = with_partition_id.groupBy(*partition_cols).agg(
        agg_func(value).alias("_total")
    )
    carryovers = totals.select(
        *partition_cols, agg_func("_total").over(preceding_window).alias("_carry")
    )
    # At most one row per partition is broadcast: only its first group can have a carry-over.
    carryovers = F.broadcast(carryovers.filter("_carry IS NOT NULL"))

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggregates = with_partition_id.withColumn(
        "_own", agg_func(value).over(running_window)
    )
    result = assign(
        local_aggregates.join(carryovers, partition_cols, "left"), **{name: combine_sql}
    )
    return result.drop("_slice", "_own", "_carry")
