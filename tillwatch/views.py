"""Expose the store's tables and two predefined views to Spark SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.reports.findings import get_active_high_value
from tillwatch.reports.lookups import recent_daily_stats
from tillwatch.sources.store import Store
from tillwatch.tables import FINDINGS, SALES, STORE_TABLES, SUMMARIES


def register_views(
    sales: DataFrame, findings: DataFrame, summaries: DataFrame, run_at: datetime
) -> None:
    """Register the ``active_high_value_findings`` and ``recent_daily_stats`` temporary views."""
    get_active_high_value(findings, sales).createOrReplaceTempView(
        "active_high_value_findings"
    )
    recent_daily_stats(summaries, run_at).createOrReplaceTempView("recent_daily_stats")


def run_sql(
    spark: SparkSession, store_dir: str, statement: str, run_at: datetime
) -> DataFrame:
    """Run a Spark SQL statement against the store's current snapshot and its two views."""
    store = Store(spark, store_dir)
    for table in STORE_TABLES:
        if store.has(table) or table.starts_empty:
            store.read(table).createOrReplaceTempView(table.name)
    register_views(
        store.read(SALES), store.read(FINDINGS), store.read(SUMMARIES), run_at
    )
    return spark.sql(statement)
