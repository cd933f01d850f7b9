"""Deduplication and severity classification of stored findings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import case_when, columns, is_in
from tillwatch.operators.keys import first_per_key
from tillwatch.operators.skew import hot_keys_from_counts, salted_join
from tillwatch.policy import SeverityThresholds
from tillwatch.runtime.scratch import materialize
from tillwatch.vocabulary import POLICY_VIOLATIONS

# Deduplication key: findings that match on these columns report the same loss, regardless of id.
LOSS_KEY = ["transaction_id", "leakage_type"]


def deduplicate_findings(findings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the finding with the lowest id per loss key, selecting the key and ``keep_cols``."""
    return first_per_key(findings, LOSS_KEY, order=["id"], keep=keep_cols)


def find_duplicates(findings: DataFrame) -> DataFrame:
    """Return duplicate findings, each with the id of the original finding."""
    duplicate_groups = materialize(
        findings.groupBy(*LOSS_KEY)
        .agg(
            *columns(
                copies="count(*)",
                first_id="min(id)",
                amount="min_by(leakage_amount, id)",
            )
        )
        .filter("copies > 1")
    )
    hot_keys = hot_keys_from_counts(duplicate_groups, LOSS_KEY, "copies")
    return (
        salted_join(
            findings, duplicate_groups, LOSS_KEY, spread_by=["id"], hot=hot_keys
        )
        .filter("id != first_id")
        .selectExpr(
            "id AS finding_id",
            "first_id AS original_finding_id",
            *LOSS_KEY,
            "leakage_amount",
            "status",
            "leakage_amount = amount AS same_amount",
        )
    )


def severity_by_amount(thresholds: SeverityThresholds) -> str:
    """Build a SQL expression for a finding's severity under the given thresholds.

    Missing commission is critical at any amount, and a policy violation is at least medium.
    """
    is_violation = is_in("leakage_type", POLICY_VIOLATIONS)
    return case_when(
        [
            ("leakage_type = 'missing_commission'", "'critical'"),
            (f"leakage_amount > {thresholds.high_above}BD", "'high'"),
            (
                f"leakage_amount > {thresholds.medium_above}BD OR {is_violation}",
                "'medium'",
            ),
        ],
        otherwise="'low'",
    )


def regrade_severity(
    findings: DataFrame, **thresholds: SeverityThresholds
) -> DataFrame:
    """Return each finding's stored severity and a recomputed column per named set of thresholds."""
    severity_exprs = {
        name: severity_by_amount(limits) for name, limits in thresholds.items()
    }
    return findings.select(
        *columns(finding_id="id", stored_severity="severity", **severity_exprs)
    )
