"""Daily and hourly reporting queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DateRange
from tillwatch.jobs import reporting
from tillwatch.operators import summaries
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.reports import lookups, sales
from tillwatch.sources.folders import read_table, create_scratch_store
from tillwatch.tables import ALL_FINDINGS, FINDINGS, SALES, SUMMARIES

_METRIC_COLUMNS = (
    "total_transactions",
    "transactions_with_leakage",
    "leakage_percentage",
    "total_leakage_amount",
    "total_findings",
    "critical_findings",
    "high_findings",
    "medium_findings",
    "low_findings",
    "top_leakage_category",
    "top_leakage_seller",
)


def daily_report_job(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Run the daily report job and return the summary it saves for the day before ``run_at``."""
    store_dir = create_scratch_store(spark, data_dir, SALES, FINDINGS, SUMMARIES)
    summary_df = reporting.report_yesterday(spark, store_dir, run_at)
    return summary_df.selectExpr("report_date", "display_date", *_METRIC_COLUMNS)


def daily_summary_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Backfill the data's full date range and return the updated summary table."""
    store_dir = create_scratch_store(spark, data_dir, SALES, FINDINGS, SUMMARIES)
    summaries_df = reporting.backfill_summaries(spark, store_dir, run_at)
    return summaries_df.selectExpr("report_date", *_METRIC_COLUMNS, "recomputed")


def recent_daily_stats(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Backfill only the last 30 days and return the stats from their stored summaries."""
    store_dir = create_scratch_store(spark, data_dir, SALES, FINDINGS, SUMMARIES)
    summaries_df = reporting.backfill_summaries(
        spark, store_dir, run_at, run_at - timedelta(days=30)
    )
    return lookups.recent_daily_stats(summaries_df, run_at)


def stored_summary_report(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the summaries saved by the daily runs, reading only the summary table."""
    return lookups.get_stored_summaries(read_table(spark, data_dir, SUMMARIES), run_at)


def remove_daily_summary(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Delete the summary for the day before ``run_at`` and return the remaining summaries."""
    store_dir = create_scratch_store(spark, data_dir, SUMMARIES)
    remaining_df = reporting.remove_summary(
        spark, store_dir, DateRange.before(run_at).first
    )
    return remaining_df.selectExpr("id", "report_date", *_METRIC_COLUMNS, "created_at")


def daily_leakage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finding counts and amounts by day and leakage type."""
    by_type_df = summaries.leakage_by_type(read_table(spark, data_dir, ALL_FINDINGS))
    return by_type_df.selectExpr(
        "report_date", "leakage_type", "finding_count", "leakage_amount"
    )


def daily_top_sellers(
    spark: SparkSession, data_dir: str, limit: int = summaries.TOP_SELLER_COUNT
) -> DataFrame:
    """Return the top sellers by leakage amount for each day."""
    return summaries.top_sellers(read_table(spark, data_dir, SALES), limit)


def leakage_trend(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT, days: int = 30
) -> DataFrame:
    """Recompute leakage metrics for the last ``days`` complete days from sales and findings."""
    return lookups.get_daily_trend(
        _recompute_summaries(spark, data_dir, DateRange.before(run_at, days))
    )


def weekly_summaries(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Recompute the summaries for the last seven complete days and format them for display."""
    return lookups.format_summaries(
        _recompute_summaries(spark, data_dir, DateRange.before(run_at, 7))
    )


def transactions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested sales per calendar day to reveal ingestion gaps and spikes."""
    return sales.count_by_day(read_table(spark, data_dir, SALES))


def hourly_throughput(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return hourly audit volume and processing latency since the start of the run date."""
    return sales.hourly_throughput(
        read_table(spark, data_dir, SALES, DateRange.since(run_at)), run_at
    )


def _recompute_summaries(
    spark: SparkSession, data_dir: str, days: DateRange
) -> DataFrame:
    summaries_df = summaries.build_daily_summaries(
        read_table(spark, data_dir, SALES, days),
        read_table(spark, data_dir, ALL_FINDINGS, days),
    )
    return summaries.fill_missing_days(
        summaries_df, summaries.build_calendar(spark, days)
    )
