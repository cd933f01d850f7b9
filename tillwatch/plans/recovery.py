"""Leakage recovery queries: queues, assignments, status changes and outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import assign
from tillwatch.functions.money import as_money
from tillwatch.jobs import recovery as jobs
from tillwatch.operators import lifecycle, recovery
from tillwatch.operators.recovery import ROUND_SIZE
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.reports import findings as reports
from tillwatch.sources.folders import read_table, read_tables, create_scratch_store
from tillwatch.tables import (
    ALL_FINDINGS,
    FINDINGS,
    SALES,
    STATUS_CHANGES,
    RECOVERY_TEAM,
)


def recovery_assignment_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    limit: int = ROUND_SIZE,
) -> DataFrame:
    """Assign one round of the highest-value queued findings and return the assignments."""
    store_dir = create_scratch_store(spark, data_dir, FINDINGS, RECOVERY_TEAM)
    assignments = jobs.assign_findings(spark, store_dir, run_at, limit)
    return assign(assignments, leakage_amount=as_money("leakage_amount"))


def priority_queue(
    spark: SparkSession, data_dir: str, limit: int = ROUND_SIZE
) -> DataFrame:
    """Return the top queued findings, ranked by severity-weighted leakage amount."""
    return recovery.priority_queue(
        read_table(spark, data_dir, FINDINGS), limit
    ).selectExpr(
        "queue_position",
        "finding_id",
        "transaction_id",
        "leakage_type",
        "severity",
        "leakage_amount",
        "priority_score",
    )


def recovery_backlog_schedule(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    limit: int = ROUND_SIZE,
) -> DataFrame:
    """Return the scheduled assignment round and assignee for each queued finding."""
    return recovery.schedule_backlog(
        *read_tables(spark, data_dir, FINDINGS, RECOVERY_TEAM), run_at, limit
    )


def advance_finding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the team's pending status changes and return all findings."""
    store_dir = create_scratch_store(spark, data_dir, FINDINGS)
    return jobs.apply_status_changes(spark, data_dir, store_dir).selectExpr(
        "id AS finding_id",
        "previous_status",
        "status",
        "resolved_at",
        "resolution_notes",
        "accepted_changes",
    )


def rejected_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status changes that fail lifecycle validation, with the reason and prior status."""
    findings, changes = read_tables(spark, data_dir, FINDINGS, STATUS_CHANGES)
    validated_df = lifecycle.validate_status_changes(
        findings, changes.drop("changed_by", "notes")
    )
    return validated_df.filter("reason IS NOT NULL").drop("changed_at")


def reset_assignments(
    spark: SparkSession, data_dir: str, id_patterns: Sequence[str] = ("test_%",)
) -> DataFrame:
    """Requeue the findings for test sales and return all findings."""
    findings = jobs.reset_assignments(
        spark, create_scratch_store(spark, data_dir, FINDINGS), id_patterns
    )
    return findings.selectExpr(
        "id AS finding_id", "status", "assigned_to", "assigned_at", "was_reset"
    )


def findings_by_status(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the finding count, total leakage and average age for each status."""
    return reports.summarize_by_status(read_table(spark, data_dir, FINDINGS), run_at)


def assignee_workload(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the finding count, total leakage and average assignment age for each assignee."""
    return reports.assignee_workload(read_table(spark, data_dir, FINDINGS), run_at)


def unassigned_urgent_findings(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return critical and high-severity findings awaiting assignment."""
    return reports.get_unassigned_urgent(read_table(spark, data_dir, FINDINGS), run_at)


def active_high_value_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical and high findings in detected or investigating status, with their seller."""
    return reports.get_active_high_value(*read_tables(spark, data_dir, FINDINGS, SALES))


def seller_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, recovered and written-off amounts for each seller."""
    return reports.compute_seller_balances(
        *read_tables(spark, data_dir, ALL_FINDINGS, SALES)
    )


def recovery_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recovery rate and time to close by month and leakage type."""
    return reports.summarize_outcomes_by_month(
        read_table(spark, data_dir, ALL_FINDINGS)
    )
