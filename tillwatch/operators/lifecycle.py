"""Validate status changes against the recovery lifecycle and apply them to findings.

Processing a finding's changes sequentially would put all of them in one task. Because the
lifecycle only moves forward, each transition is the earliest valid change after the previous
transition. This takes one aggregation per step, however many changes a finding has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, case_when, columns, is_in, quoted
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.runtime.scratch import materialize
from tillwatch.vocabulary import CLOSED_STATUSES, STATUSES

# Allowed target statuses for each open status, in lifecycle order.
ALLOWED_TRANSITIONS = {
    "detected": ("investigating",),
    "investigating": ("recovering",),
    "recovering": CLOSED_STATUSES,
}

_KEY = ["finding_id"]
_TRANSITION_SQL = "struct(changed_at, change_id, new_status)"
_TRANSITIONS_TYPE = (
    "array<struct<changed_at: timestamp_ntz, change_id: bigint, new_status: string>>"
)


def validate_status_changes(findings: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate and validate status changes, adding ``status_before`` and a rejection ``reason``.

    The reason is null for an accepted change. A rejected change does not block later ones.
    """
    changes = materialize(changes.distinct())
    hot_keys = materialize(find_hot_keys(changes, _KEY))
    transitions = _get_accepted_transitions(findings, changes, hot_keys)
    joined = salted_join(changes, transitions, _KEY, ["change_id"], "left", hot_keys)
    reason = case_when(
        [
            ("moves IS NULL", "'unknown_finding'"),
            ("array_contains(moves.change_id, change_id)", "NULL"),
            (is_in("new_status", STATUSES), "'illegal_move'"),
        ],
        otherwise="'unknown_status'",
    )
    status_before = _status_after(f"filter(moves, move -> move < {_TRANSITION_SQL})")
    return joined.select(
        *changes.columns, *columns(status_before=status_before, reason=reason)
    )


def advance(findings: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Return all findings with accepted changes applied, their count and ``previous_status``.

    Closing a finding records the timestamp and notes of the closing change.
    """
    latest_change = (
        "max_by(struct(new_status, changed_at, notes), struct(changed_at, change_id))"
    )
    aggregations = columns(accepted_changes="count(*)", last=latest_change)
    updates = accepted_changes.groupBy(*columns(id="finding_id")).agg(*aggregations)
    is_closed = is_in("last.new_status", CLOSED_STATUSES)
    return assign(
        findings.join(updates, "id", "left"),
        previous_status="status",
        status="coalesce(last.new_status, status)",
        resolved_at=f"IF({is_closed}, last.changed_at, resolved_at)",
        resolution_notes=f"IF({is_closed}, last.notes, resolution_notes)",
        accepted_changes="coalesce(accepted_changes, 0)",
    ).drop("last")


def _get_accepted_transitions(
    findings: DataFrame, changes: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return ``stored_status`` and accepted transitions (``moves``) for findings with changes."""
    transitions = findings.selectExpr(
        "id AS finding_id",
        "status AS stored_status",
        f"CAST(array() AS {_TRANSITIONS_TYPE}) AS moves",
    ).join(changes.select(*_KEY).distinct(), _KEY, "left_semi")
    requested = changes.select(*_KEY, "changed_at", "change_id", "new_status")

    for source_status, target_statuses in ALLOWED_TRANSITIONS.items():
        candidates = requested.filter(is_in("new_status", target_statuses))
        is_later = f"coalesce({_TRANSITION_SQL} > try_element_at(moves, -1), true)"
        is_valid = f"{_status_after('moves')} = {quoted(source_status)} AND {is_later}"
        earliest_change = f"min({_TRANSITION_SQL}) FILTER (WHERE change_id IS NOT NULL AND {is_valid})"
        with_next_step = (
            salted_join(candidates, transitions, _KEY, ["change_id"], "right", hot_keys)
            .groupBy(*transitions.columns)
            .agg(*columns(step=earliest_change))
        )
        transitions = assign(
            with_next_step, moves="IF(step IS NULL, moves, concat(moves, array(step)))"
        )
        transitions = transitions.drop("step")
    return transitions


def _status_after(transitions_sql: str) -> str:
    return f"coalesce(try_element_at({transitions_sql}, -1).new_status, stored_status)"
