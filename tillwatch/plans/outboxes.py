"""Queries that render outbox messages for a data store without sending them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import outboxes
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.sources.folders import create_scratch_store
from tillwatch.tables import FINDINGS, PRICING_RULES, SALES


def alert_outbox(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Render a chat alert per critical or high-severity commission finding on a pending sale."""
    return outboxes.queue_alerts(
        spark, create_scratch_store(spark, data_dir, SALES, PRICING_RULES), run_at
    )


def report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a report message for each day on which a sale or finding was created."""
    return outboxes.queue_reports(
        spark, create_scratch_store(spark, data_dir, SALES, FINDINGS)
    )


def task_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an HTML task message for each assigned finding under investigation."""
    return outboxes.queue_tasks(
        spark, create_scratch_store(spark, data_dir, FINDINGS)
    ).drop("task_key")
