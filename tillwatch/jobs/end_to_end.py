"""The full pipeline as one job, from raw posts to assigned findings."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import DateRange
from tillwatch.jobs.audits import capture_and_audit
from tillwatch.jobs.recovery import run_assignment_round
from tillwatch.jobs.reporting import rebuild_summaries
from tillwatch.operators import messages
from tillwatch.operators.findings import LOSS_KEY
from tillwatch.operators.recovery import ROUND_SIZE, recovery_queue
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.reports.findings import with_daily_totals
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import read_table
from tillwatch.sources.store import Store
from tillwatch.tables import (
    FINDINGS,
    POSTS,
    REPORT_OUTBOX,
    SALES,
    STALE_DAYS,
    SUMMARIES,
)


def audit_end_to_end(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest and audit the input posts, refresh their daily summaries and run an assignment round.

    The store only needs its rules and recovery team loaded. The audit is committed before the later
    stages, and every stage is idempotent. Returns every finding with its seller and its daily
    totals.
    """

    def refresh_summaries() -> None:
        store.create(SUMMARIES)
        start_date, end_date = (
            store.read(STALE_DAYS).selectExpr("min(day)", "max(day)").first()
        )
        if start_date:
            daily_summaries = rebuild_summaries(
                store, run_at, DateRange(start_date, end_date)
            )
            store.upsert(
                REPORT_OUTBOX, messages.reports(daily_summaries, policy.dashboard_url)
            )
            store.clear(STALE_DAYS)

    def assign_findings() -> None:
        # Finding ids are unordered within a batch, so they cannot be used as a tiebreaker.
        build_queue = partial(recovery_queue, ties_by=LOSS_KEY)
        run_assignment_round(store, build_queue, run_at, ROUND_SIZE, policy)

    with Store(spark, store_dir) as store:
        new_sales = capture_and_audit(
            store, read_table(spark, input_dir, POSTS), run_at, policy
        )
        store.append_new(
            STALE_DAYS, new_sales.selectExpr("date(created_at) AS day").distinct()
        )
        store.commit()
        run_in_parallel(spark, refresh_summaries, assign_findings)
    return with_daily_totals(
        store.read(FINDINGS), store.read(SALES), store.read(SUMMARIES)
    )
