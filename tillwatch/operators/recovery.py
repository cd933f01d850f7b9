"""Queues of unassigned findings and round-robin assignment to the recovery team."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import assign, case_when, like_any, quoted
from tillwatch.functions.money import as_total
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.ordering import Order, with_row_number, rank_top_n

ROUND_SIZE = 20
TIME_BETWEEN_ROUNDS = "INTERVAL 4 HOURS"

# Leakage amount multipliers for the priority score. Other severities have a weight of 1.
PRIORITY_WEIGHTS = {"critical": 10, "high": 5, "medium": 2}


class EmptyTeam(ValueError):
    """Raised when the recovery team has no members to assign findings to."""


def get_unassigned_findings(findings: DataFrame) -> DataFrame:
    """Return the findings still in ``detected`` status, with their ``priority_score``."""
    weights = [
        (f"severity = '{severity}'", str(weight))
        for severity, weight in PRIORITY_WEIGHTS.items()
    ]
    score = as_total(f"leakage_amount * {case_when(weights, otherwise='1')}")
    return assign(
        findings.filter("status = 'detected'"), finding_id="id", priority_score=score
    )


def recovery_queue(
    findings: DataFrame, limit: int = ROUND_SIZE, ties_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the top unassigned findings by leakage amount, oldest first on ties."""
    return _build_queue(findings, _queue_order("leakage_amount", ties_by), limit)


def priority_queue(findings: DataFrame, limit: int = ROUND_SIZE) -> DataFrame:
    """Return the top unassigned findings by priority score (severity-weighted leakage amount)."""
    return _build_queue(findings, _queue_order("priority_score"), limit)


def assign_round_robin(
    queue: DataFrame, team: DataFrame, run_at: datetime, limit: int = ROUND_SIZE
) -> DataFrame:
    """Assign a queue of at most ``limit`` findings round-robin and set them to investigating."""
    return assign(
        queue,
        **_round_robin_assignee_exprs(team, "queue_position - 1", limit),
        status="'investigating'",
        assigned_at=timestamp_literal(run_at),
    )


def schedule_backlog(
    findings: DataFrame, team: DataFrame, run_at: datetime, limit: int = ROUND_SIZE
) -> DataFrame:
    """Compute each unassigned finding's round and assignee, with the first round at ``run_at``."""
    assignee_exprs = _round_robin_assignee_exprs(
        team, f"(queue_position - 1) % {limit}", limit
    )
    backlog = get_unassigned_findings(findings).select(
        "id", "leakage_amount", "created_at"
    )
    round_index = f"((queue_position - 1) div {limit})"
    return with_row_number(
        backlog, [], _queue_order("leakage_amount"), "queue_position"
    ).selectExpr(
        "id AS finding_id",
        "queue_position",
        f"{round_index} + 1 AS round_number",
        f"{timestamp_literal(run_at)} + {round_index} * {TIME_BETWEEN_ROUNDS} AS round_at",
        f"{assignee_exprs['assigned_to']} AS assigned_to",
        "leakage_amount",
    )


def reset_assignments(findings: DataFrame, id_patterns: Sequence[str]) -> DataFrame:
    """Return all findings, unassigning and requeuing those with a matching ``transaction_id``."""
    matches = like_any("transaction_id", id_patterns)
    return assign(
        findings,
        was_reset=matches,
        status=f"IF({matches}, 'detected', status)",
        assigned_to=f"IF({matches}, NULL, assigned_to)",
    )


def _queue_order(sort_col: str, ties_by: Sequence[str] = ("id",)) -> Order:
    return [F.desc(sort_col), F.asc_nulls_last("created_at"), *ties_by]


def _build_queue(findings: DataFrame, order: Order, limit: int) -> DataFrame:
    ranked = rank_top_n(
        get_unassigned_findings(findings), order, limit, "queue_position"
    )
    return assign(ranked, queue_position="CAST(queue_position AS bigint)")


def _round_robin_assignee_exprs(
    team: DataFrame, position_sql: str, limit: int
) -> dict[str, str]:
    """Build SQL expressions for the assignee's email and name at a 0-based position in a round.

    Every round starts with the first member, so only the first ``limit`` members can be assigned.
    """
    if limit < 1:
        raise ValueError(f"a round must take at least 1 finding, not {limit}")
    members = team.orderBy("slot").take(limit)
    if not members:
        raise EmptyTeam("the recovery team has no members")

    def build_lookup_sql(field: str) -> str:
        choices = ", ".join(quoted(member[field]) for member in members)
        return f"elt(CAST(({position_sql}) % {len(members)} AS int) + 1, {choices})"

    return {
        "assigned_to": build_lookup_sql("email"),
        "assigned_to_name": build_lookup_sql("member_name"),
    }
