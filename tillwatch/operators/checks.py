"""Applying checks to rows.

The conditions are tested once and give the number of a check. Each column of the finding is then
an expression of its own over that number, so a description that nobody reads is never built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, case_when, prevent_inlining, quoted
from tillwatch.functions.money import as_money, as_total
from tillwatch.functions.text import render_template
from tillwatch.policy import LeakageCheck

# What an audit says about one finding.
FINDING_COLUMNS = (
    "transaction_id",
    "leakage_type",
    "severity",
    "leakage_amount",
    "expected_amount",
    "actual_amount",
    "description",
    "evidence",
)


def apply_first_matching_check(
    rows: DataFrame, checks: Sequence[LeakageCheck], only_if: str = "true"
) -> DataFrame:
    """Add to each row the finding of the first check that holds, or nulls if none does."""
    first = case_when(
        (check.condition, str(place)) for place, check in enumerate(checks)
    )
    matches = rows.selectExpr(
        "*", prevent_inlining(_check=f"IF({only_if}, {first}, NULL)")
    )
    return _with_finding(matches, checks)


def explode_matching_checks(
    rows: DataFrame, checks: Sequence[LeakageCheck]
) -> DataFrame:
    """One row, with its finding, for each row and each check that holds for it."""
    held = ", ".join(
        f"IF({check.condition}, {place}, NULL)" for place, check in enumerate(checks)
    )
    matches = rows.selectExpr("*", f"explode(array({held})) AS _check").filter(
        "_check IS NOT NULL"
    )
    return _with_finding(matches, checks)


def summarize_matching_checks(
    rows: DataFrame, checks: Sequence[LeakageCheck]
) -> DataFrame:
    """Add to each row what ``every_match`` would find for it, summed up without a shuffle.

    ``issues`` joins the leakage types with commas; ``issue_count`` and ``issue_amount`` are their
    number and the sum of their rounded amounts.
    """
    types = (
        f"IF({check.condition}, {quoted(check.leakage_type)}, NULL)" for check in checks
    )
    counts = (f"IF({check.condition}, 1L, 0L)" for check in checks)
    amounts = (
        f"IF({check.condition}, {as_total(check.amount)}, 0)" for check in checks
    )
    return assign(
        rows,
        issues=f"concat_ws(',', {', '.join(types)})",
        issue_count=" + ".join(counts),
        issue_amount=as_total(" + ".join(amounts)),
    )


def _with_finding(matches: DataFrame, checks: Sequence[LeakageCheck]) -> DataFrame:
    findings = [_finding_exprs(check) for check in checks]
    chosen = {
        name: case_when(
            (f"_check = {place}", finding[name])
            for place, finding in enumerate(findings)
        )
        for name in findings[0]
    }
    return assign(matches, **chosen).drop("_check")


def _finding_exprs(check: LeakageCheck) -> dict[str, str]:
    severity = quoted(check.severity)
    if check.high_above is not None:
        severity = f"IF(({check.amount}) > {check.high_above}BD, 'high', {severity})"
    return {
        "leakage_type": quoted(check.leakage_type),
        "severity": severity,
        "leakage_amount": as_total(check.amount),
        "expected_amount": as_money(check.expected),
        "actual_amount": as_money(check.actual),
        "description": render_template(check.description),
    }
