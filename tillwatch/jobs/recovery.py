"""Jobs that assign findings to the recovery team and track their status."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import lifecycle, messages, recovery
from tillwatch.operators.keys import unseen
from tillwatch.operators.recovery import ROUND_SIZE
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import staged
from tillwatch.runtime.threads import run_in_parallel
from tillwatch.sources.folders import read_table
from tillwatch.sources.store import Store
from tillwatch.tables import (
    ACCEPTED_CHANGES,
    ASSIGNMENTS,
    FINDINGS,
    REJECTED_CHANGES,
    STATUS_CHANGES,
    TASK_OUTBOX,
    RECOVERY_TEAM,
)


def load_team(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Overwrite the store's recovery team with the input members and return the team."""
    with Store(spark, store_dir) as store:
        store.rewrite(RECOVERY_TEAM, read_table(spark, input_dir, RECOVERY_TEAM))
    return store.read(RECOVERY_TEAM)


def assign_findings(
    spark: SparkSession,
    store_dir: str,
    run_at: datetime,
    limit: int = ROUND_SIZE,
    by_priority: bool = False,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign the largest queued findings to the team round-robin and return the assignments.

    ``by_priority`` weights each loss by its severity before ranking. ``run_at`` identifies the
    round, so a rerun returns the existing assignments without creating new ones.
    """
    build_queue = recovery.priority_queue if by_priority else recovery.recovery_queue
    with Store(spark, store_dir) as store:
        return run_assignment_round(store, build_queue, run_at, limit, policy)


def apply_status_changes(
    spark: SparkSession, input_dir: str, store_dir: str
) -> DataFrame:
    """Apply the input status changes that are valid transitions and quarantine the rest.

    Accepted and rejected changes are both recorded, so none is processed twice. Returns every
    finding with its ``previous_status`` and the number of ``accepted_changes``.
    """
    with Store(spark, store_dir) as store:
        findings = store.read(FINDINGS)
        changes = read_table(spark, input_dir, STATUS_CHANGES)
        for history_table in filter(store.has, (ACCEPTED_CHANGES, REJECTED_CHANGES)):
            changes = unseen(changes, store.read(history_table), history_table.key)
        with staged(lifecycle.validate_status_changes(findings, changes)) as validated:
            updated_findings = lifecycle.advance(
                findings, validated.filter("reason IS NULL")
            )
            accepted, _, _ = run_in_parallel(
                spark,
                lambda: store.append(
                    ACCEPTED_CHANGES, validated.filter("reason IS NULL")
                ),
                lambda: store.append(
                    REJECTED_CHANGES, validated.filter("reason IS NOT NULL")
                ),
                lambda: store.upsert(
                    FINDINGS, updated_findings.filter("accepted_changes > 0")
                ),
            )
    return lifecycle.advance(findings, accepted)


def reset_assignments(
    spark: SparkSession, store_dir: str, id_patterns: Sequence[str]
) -> DataFrame:
    """Requeue the findings of matching sales. Returns all findings after the reset."""
    with Store(spark, store_dir) as store:
        findings = recovery.reset_assignments(store.read(FINDINGS), id_patterns)
        store.upsert(FINDINGS, findings.filter("was_reset"))
    return findings


def run_assignment_round(
    store: Store,
    build_queue: Callable[[DataFrame, int], DataFrame],
    run_at: datetime,
    limit: int,
    policy: AuditPolicy,
) -> DataFrame:
    """Assign one round of findings and queue a task for each, unless the round already exists."""
    if store.has(ASSIGNMENTS):
        assignments = store.read(ASSIGNMENTS).filter(
            f"assigned_at = {timestamp_literal(run_at)}"
        )
        if not assignments.isEmpty():
            return assignments
    queue = build_queue(store.read(FINDINGS), limit)
    with staged(
        recovery.assign_round_robin(queue, store.read(RECOVERY_TEAM), run_at, limit)
    ) as assigned:
        assignments, _, _ = run_in_parallel(
            store.spark,
            lambda: store.append(ASSIGNMENTS, assigned),
            lambda: store.upsert(FINDINGS, assigned),
            lambda: store.append_new(
                TASK_OUTBOX, messages.build_task_emails(assigned, policy.dashboard_url)
            ),
        )
    return assignments
