"""Queries that summarize leakage overall and by severity, type, category and seller."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DateRange
from tillwatch.operators.findings import regrade_severity
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.policy import RELAXED_THRESHOLDS, STANDARD_THRESHOLDS, SeverityThresholds
from tillwatch.reports import findings, sales
from tillwatch.sources.folders import read_table, read_tables
from tillwatch.tables import ALL_FINDINGS, FINDINGS, SALES


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finding counts and leakage amounts by severity."""
    return findings.summarize_by_severity(read_table(spark, data_dir, ALL_FINDINGS))


def findings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finding counts and leakage amounts by leakage type."""
    return findings.by_type(read_table(spark, data_dir, ALL_FINDINGS))


def findings_by_type_and_severity(
    spark: SparkSession,
    data_dir: str,
    test_patterns: Sequence[str] = ("test_%", "assign_%"),
) -> DataFrame:
    """Count findings by type and severity, both overall and for test sales only."""
    return findings.summarize_by_type_and_severity(
        read_table(spark, data_dir, ALL_FINDINGS), test_patterns
    )


def severity_regrade(
    spark: SparkSession,
    data_dir: str,
    standard: SeverityThresholds = STANDARD_THRESHOLDS,
    relaxed: SeverityThresholds = RELAXED_THRESHOLDS,
) -> DataFrame:
    """Recompute each finding's severity under the standard and relaxed amount thresholds."""
    stored_findings = read_table(spark, data_dir, FINDINGS)
    return regrade_severity(
        stored_findings, standard_severity=standard, relaxed_severity=relaxed
    )


def approx_leakage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loss quantiles per leakage type to help set severity thresholds."""
    return findings.estimate_loss_quantiles(read_table(spark, data_dir, ALL_FINDINGS))


def approx_affected_parties(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct sellers and buyers with leakage over a rolling window ending each day."""
    return sales.estimate_affected_parties(read_table(spark, data_dir, SALES), days)


def leaking_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales flagged with leakage, along with their finding counts."""
    return sales.get_sales_with_leakage(
        *read_tables(spark, data_dir, SALES, ALL_FINDINGS)
    )


def leakage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of sales with leakage and the leakage amount per category."""
    return sales.summarize_by_category(read_table(spark, data_dir, SALES))


def recent_transactions(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT, limit: int = 20
) -> DataFrame:
    """Return the most recent sales from the last 24 hours."""
    since_yesterday = DateRange.since(run_at - timedelta(days=1))
    return sales.recent(
        read_table(spark, data_dir, SALES, since_yesterday), run_at, limit
    )


def top_leaking_sellers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top sellers by leakage amount, along with their leakage rates."""
    return sales.top_leaking_sellers(read_table(spark, data_dir, SALES), limit)


def financial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, commission, detected leakage and amount recovered."""
    return sales.financial_impact(*read_tables(spark, data_dir, SALES, ALL_FINDINGS))


def financial_impact_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy report totals, where join fan-out sums a sale once per finding."""
    return sales.financial_impact(
        *read_tables(spark, data_dir, SALES, ALL_FINDINGS), legacy=True
    )
