"""Jobs that populate the outboxes from the current store state, such as after an initial load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import commission, messages, summaries
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ALERT_OUTBOX,
    ALL_FINDINGS,
    FINDINGS,
    PRICING_RULES,
    REPORT_OUTBOX,
    SALES,
    TASK_OUTBOX,
)


def queue_alerts(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Queue an alert for each severe commission finding on a pending sale. Returns the outbox."""
    with Store(spark, store_dir) as store:
        pending_sales = commission.pending(store.read(SALES))
        findings = commission.commission_findings(
            pending_sales, store.read(PRICING_RULES), run_at, policy
        )
        store.append_new(ALERT_OUTBOX, messages.alerts(findings, policy.dashboard_url))
    return store.read(ALERT_OUTBOX)


def queue_reports(
    spark: SparkSession, store_dir: str, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert a report for each day with a sale or finding. Returns the outbox."""
    with Store(spark, store_dir) as store:
        daily_summaries = summaries.build_daily_summaries(
            store.read(SALES), store.read(ALL_FINDINGS)
        )
        store.upsert(
            REPORT_OUTBOX, messages.reports(daily_summaries, policy.dashboard_url)
        )
    return store.read(REPORT_OUTBOX)


def queue_tasks(
    spark: SparkSession, store_dir: str, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Queue any missing tasks for assigned findings under investigation. Returns the outbox."""
    with Store(spark, store_dir) as store:
        store.append_new(
            TASK_OUTBOX,
            messages.build_task_emails(store.read(FINDINGS), policy.dashboard_url),
        )
    return store.read(TASK_OUTBOX)
