"""Queries that stream an input table to completion and return the stored output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.expressions import columns
from tillwatch.functions.money import as_money
from tillwatch.operators.findings import LOSS_KEY
from tillwatch.operators.ingest import PAYLOAD_COLUMNS
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.schema import Table
from tillwatch.sources.folders import read_table, create_scratch_store
from tillwatch.sources.store import Store
from tillwatch.streaming import audits, chain, totals
from tillwatch.tables import (
    ALERT_OUTBOX,
    DISCOUNT_COUNTERS,
    DAILY_TOTALS,
    DISCOUNT_ISSUES,
    DISCOUNT_RULES,
    FINDINGS,
    PRICING_RULES,
    SALES,
)


def stream_transaction_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture stream and return the sales it inserts into the store."""
    store = _run_stream(spark, data_dir, audits.start_capture, SALES)
    return store.read_written(SALES).selectExpr(*PAYLOAD_COLUMNS, "created_at")


def stream_commission_audit(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Stream the validation requests and return the new findings with their alert counts."""
    start = partial(audits.start_commission_audit, run_at=run_at)
    store = _run_stream(spark, data_dir, start, SALES, PRICING_RULES, FINDINGS)
    alert_counts = store.read(ALERT_OUTBOX).groupBy(*LOSS_KEY).count()
    findings_with_alerts = store.read_written(FINDINGS).join(
        alert_counts, LOSS_KEY, "left"
    )
    return findings_with_alerts.selectExpr(
        *LOSS_KEY,
        "severity",
        f"{as_money('leakage_amount')} AS leakage_amount",
        "expected_amount",
        "actual_amount",
        "coalesce(count, 0) AS alerts",
    )


def stream_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the discount requests and return the recorded issues."""
    store = _run_stream(spark, data_dir, audits.start_discount_audit, DISCOUNT_RULES)
    return store.read(DISCOUNT_ISSUES).drop("description", "evidence")


def stream_live_audit(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Run the live audit and return new sales with their finding count, leakage and alert flag."""
    start = partial(audits.start_live_audit, run_at=run_at)
    store = _run_stream(spark, data_dir, start, SALES, PRICING_RULES, DISCOUNT_RULES)
    finding_counts = (
        store.read(FINDINGS).selectExpr("transaction_id AS id").groupBy("id").count()
    )
    alerts = store.read(ALERT_OUTBOX).selectExpr("transaction_id AS id", "subject")
    audited = (
        store.read_written(SALES)
        .join(finding_counts, "id", "left")
        .join(alerts, "id", "left")
    )
    return audited.selectExpr(
        "id",
        "created_at",
        "coalesce(count, 0) AS finding_count",
        "has_leakage",
        "leakage_amount",
        "subject IS NOT NULL AS needs_alert",
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final daily totals."""
    return _run_stream(spark, data_dir, totals.start_daily_totals).read(DAILY_TOTALS)


def stream_discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final usage counter for each discount code."""
    return _run_stream(
        spark, data_dir, totals.start_discount_usage, DISCOUNT_RULES
    ).read(DISCOUNT_COUNTERS)


def stream_chained_audit_job(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Run the chained streams and return daily and per-code totals with new record counts."""
    start = partial(chain.start_chained_audit, run_at=run_at)
    store = _run_stream(spark, data_dir, start, SALES, PRICING_RULES, DISCOUNT_RULES)
    daily_totals = store.read(DAILY_TOTALS).selectExpr(
        "'day' AS counter", "CAST(report_date AS string) AS counter_key", "*"
    )
    code_counters = store.read(DISCOUNT_COUNTERS).selectExpr(
        "'code' AS counter",
        "code AS counter_key",
        "new_uses AS total_transactions",
        "*",
    )

    # The queue starts empty, so the chain writes only new sales. Null-id sales also count as new.
    null_id_sales = read_table(spark, data_dir, SALES).filter("id IS NULL")
    new_sales = store.read_written(SALES).unionByName(null_id_sales)
    for name, table in {"findings": FINDINGS, "alerts": ALERT_OUTBOX}.items():
        counts = store.read(table).groupBy("transaction_id").count().toDF("id", name)
        new_sales = new_sales.join(counts, "id", "left")
    unpivot_expr = "stack(2, 'day', string(date(created_at)), 'code', discount_code)"
    new_counts = (
        new_sales.selectExpr("*", f"{unpivot_expr} AS (counter, counter_key)")
        .groupBy("counter", "counter_key")
        .agg(*columns(sales="count(*)", findings="sum(findings)", alerts="sum(alerts)"))
    )
    counters = daily_totals.unionByName(code_counters, allowMissingColumns=True)
    return counters.join(new_counts, ["counter", "counter_key"], "left").selectExpr(
        "counter",
        "counter_key",
        "total_transactions",
        "coalesce(sales, 0) AS new_transactions",
        "coalesce(findings, 0) AS new_findings",
        "coalesce(alerts, 0) AS new_alerts",
        "transactions_with_leakage",
        "total_leakage_amount",
        "total_uses",
        "uses_over_cap",
    )


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[SparkSession, str, str], StreamingQuery],
    *stored: Table,
) -> Store:
    store_dir = create_scratch_store(spark, data_dir, *stored)
    start(spark, data_dir, store_dir).awaitTermination()
    return Store(spark, store_dir)
