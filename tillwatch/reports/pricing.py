"""Reports on commission leakage, pricing rule coverage and the impact of rule changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import (
    assign,
    case_when,
    columns,
    is_in,
    named_struct,
)
from tillwatch.functions.money import (
    TOTAL_TYPE,
    UNROUNDED_TYPE,
    as_money,
    percent_of,
    percentage,
    sum_amounts,
)
from tillwatch.operators import commission
from tillwatch.operators.commission import RULE_KEY
from tillwatch.operators.rate_history import with_effective_rate
from tillwatch.operators.rules import edited_rules
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.runtime.scratch import materialize
from tillwatch.tables import PRICING_RULES
from tillwatch.vocabulary import URGENT_SEVERITIES

CANDIDATE_TOLERANCES = (Decimal("0.001"), Decimal("0.01"), Decimal("0.05"))


def summarize_loss_by_category(findings: DataFrame) -> DataFrame:
    """Aggregate commission audit findings by category and type, largest leakage first."""
    aggregates = columns(
        finding_count="count(*)",
        serious_count=f"count_if({is_in('severity', URGENT_SEVERITIES)})",
        sellers="count(DISTINCT seller_id)",
        leakage_amount=sum_amounts("leakage_amount"),
    )
    losses = findings.groupBy("category", "leakage_type").agg(*aggregates)
    return losses.orderBy(F.desc("leakage_amount"), "category", "leakage_type")


def find_commission_shortfalls(
    sales: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return sales that paid less than the base rate on their gross amount, largest shortfall first.

    Unlike the audit, this ignores discounts and includes inactive rules.
    """
    expected_commission = percent_of("base_take_rate", "gross_amount")
    shortfalls = sales.join(
        rules.select(*RULE_KEY, "base_take_rate"), RULE_KEY
    ).selectExpr(
        "id",
        "seller_id",
        "category",
        "gross_amount",
        "commission_amount",
        "base_take_rate AS expected_rate",
        f"{expected_commission} AS expected_commission",
        f"CAST({expected_commission} - commission_amount AS {UNROUNDED_TYPE}) AS shortfall",
    )
    return shortfalls.filter(f"shortfall > {policy.tolerance}BD").orderBy(
        F.desc("shortfall"), "id"
    )


def find_rule_coverage_gaps(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize sales volume for each category and product type that has no active rule."""
    rule_statuses = rules.selectExpr(
        *RULE_KEY, "coalesce(is_active, false) AS is_active"
    )
    uncovered_sales = sales.join(rule_statuses, RULE_KEY, "left").filter(
        "NOT coalesce(is_active, false)"
    )
    reason = columns(reason="IF(is_active IS NULL, 'no_rule', 'inactive_rule')")
    aggregates = columns(
        total_transactions="count(*)",
        sellers="count(DISTINCT seller_id)",
        gross_amount=sum_amounts("gross_amount"),
        commission_amount=sum_amounts("commission_amount"),
        effective_rate=percentage(
            "sum(commission_amount)", "sum(gross_amount)", 2, TOTAL_TYPE
        ),
    )
    return uncovered_sales.groupBy(*RULE_KEY, *reason).agg(*aggregates)


def compute_tolerance_sensitivity(
    sales: DataFrame,
    rules: DataFrame,
    tolerances: Sequence[Decimal] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Compute the leakage each tolerance would flag per category, in one pass over the sales."""
    outcome_structs = ", ".join(
        named_struct(
            gap_tolerance=f"CAST({tolerance} AS decimal(4,3))",
            audited_transactions="count(*)",
            leaking_transactions=f"count_if(commission_gap > {tolerance}BD)",
            leakage_amount=sum_amounts(
                "commission_gap", where=f"commission_gap > {tolerance}BD"
            ),
        )
        for tolerance in tolerances
    )
    matched_sales = commission.match_pricing_rule(sales, rules).filter(
        "expected_rate IS NOT NULL"
    )
    return (
        commission.commission_gap(matched_sales)
        .groupBy("category")
        .agg(*columns(outcomes=f"array({outcome_structs})"))
        .selectExpr("category", "inline(outcomes)")
    )


def compute_rule_change_impact(
    sales: DataFrame,
    rules: DataFrame,
    edits: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """For each rule with a pending edit, compare its sales' findings before and after the edit.

    Both audits are evaluated on the same row, so the sales are scanned once and never shuffled.
    """
    updated_rules = materialize(edited_rules(rules, edits, PRICING_RULES, run_at))
    rule_keys = updated_rules.select(*RULE_KEY)
    affected_sales = sales.join(rule_keys, RULE_KEY, "left_semi")
    baseline = commission.audit_commission(
        affected_sales, rules, run_at, policy
    ).selectExpr(
        *sales.columns, "leakage_type AS type_before", "leakage_amount AS amount_before"
    )
    aggregates = columns(
        total_transactions="count(*)",
        findings_before="count(type_before)",
        findings_after="count(leakage_type)",
        leakage_before=sum_amounts("amount_before"),
        leakage_after=sum_amounts("leakage_amount"),
        newly_flagged="count_if(type_before IS NULL AND leakage_type IS NOT NULL)",
        newly_cleared="count_if(type_before IS NOT NULL AND leakage_type IS NULL)",
    )
    comparison = commission.audit_commission(baseline, updated_rules, run_at, policy)
    return rule_keys.join(
        comparison.groupBy(*RULE_KEY).agg(*aggregates), RULE_KEY, "left"
    ).fillna(0)


def compare_historical_shortfalls(
    sales: DataFrame,
    rules: DataFrame,
    rate_history: DataFrame,
    findings: DataFrame,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return sales with a shortfall at their historical or current rate, each with a ``verdict``.

    The verdict is ``rate_raised_since`` if there was no shortfall at the time of sale. Otherwise it
    is ``reported`` if a finding exists, ``pending`` if the sale is unaudited, or else ``missed``.
    """

    def shortfall_sql(rate: str) -> str:
        gap = f"{percent_of(rate, 'commission_base')} - commission_amount"
        return as_money(f"IF({gap} > {policy.tolerance}BD, {gap}, 0)")

    matched_sales = commission.match_pricing_rule(sales, rules).filter(
        "expected_rate IS NOT NULL"
    )
    historical_rate = "coalesce(rate_in_force, expected_rate)"
    output_cols = columns(
        transaction_id="id",
        rate_then=historical_rate,
        rate_now="expected_rate",
        shortfall_then=shortfall_sql(historical_rate),
        shortfall_now=shortfall_sql("expected_rate"),
    )
    gaps = commission.commission_gap(with_effective_rate(matched_sales, rate_history))
    shortfalls = gaps.select(*output_cols, "processed_at").filter(
        "shortfall_then > 0 OR shortfall_now > 0"
    )
    commission_findings = findings.filter(
        "leakage_type IN ('missing_commission', 'wrong_rate')"
    )
    reported_ids = commission_findings.selectExpr(
        "transaction_id", "true AS has_finding"
    ).distinct()
    verdict = case_when(
        [
            ("shortfall_then = 0", "'rate_raised_since'"),
            ("has_finding", "'reported'"),
            (commission.IS_PENDING, "'pending'"),
        ],
        otherwise="'missed'",
    )
    joined = shortfalls.join(reported_ids, "transaction_id", "left")
    return assign(joined, has_finding="has_finding IS TRUE", verdict=verdict).drop(
        "processed_at"
    )
