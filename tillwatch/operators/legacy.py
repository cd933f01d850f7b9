"""Legacy audit logic, for teams that need to reconcile against its historical findings.

It prices a sale by category alone, charges commission on the undiscounted price, and treats a
null number or date as zero. Use it to explain old results, not to produce new ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, columns
from tillwatch.functions.money import as_money, percent_of, sum_amounts
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import commission, discounts
from tillwatch.operators.checks import apply_first_matching_check
from tillwatch.operators.keys import first_per_key
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy, LeakageCheck

_EPOCH = datetime(1970, 1, 1)

_UNEXPLAINED = LeakageCheck(
    None,
    condition="true",
    severity="low",
    description="${commission_amount} was kept of the ${expected_commission} due.",
)


def audit_commission(
    sales: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return all sales, flagging commission shortfalls against the category's oldest active rule.

    The leakage amount is always the shortfall. If no check explains it, the finding has a null
    type and low severity.
    """
    active_rules = rules.filter("is_active").selectExpr(
        "category", "id AS rule_id", "base_take_rate AS expected_rate", "minimum_price"
    )
    oldest_rules = first_per_key(active_rules, ["category"], order=["rule_id"])
    expected_commission = percent_of("expected_rate", "gross_amount")
    priced = assign(
        sales.drop("expected_rate").join(oldest_rules, "category", "left"),
        transaction_id="id",
        expected_commission=as_money(expected_commission),
        commission_gap=f"{expected_commission} - commission_amount",
    )
    rate_is_low = "coalesce(commission_rate, 0) < expected_rate"
    checks = [
        commission.missing_commission(policy),
        replace(commission.wrong_rate(policy), condition=rate_is_low),
        replace(commission.underpriced(), **commission.LOST_COMMISSION),
        replace(_UNEXPLAINED, **commission.LOST_COMMISSION),
    ]
    audited = apply_first_matching_check(
        priced, checks, only_if=f"commission_gap > {policy.tolerance}BD"
    )
    return assign(audited, leakage_amount=as_money("leakage_amount"))


def commission_findings(
    sales: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the sales flagged by the legacy commission audit, with their finding columns."""
    return audit_commission(sales, rules, policy).filter(
        f"commission_gap > {policy.tolerance}BD"
    )


def mark_sales(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return sales with legacy findings, marked as processed. Clean sales stay pending forever."""
    flagged_sales = commission_findings(sales, rules, policy)
    return assign(
        flagged_sales, has_leakage="true", processed_at=timestamp_literal(run_at)
    )


def compare_with_current_audit(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate sale counts and leakage amounts by legacy and current audit verdict.

    This shows a migrating team where its numbers will change. A sale without a finding is
    ``clean``, and a legacy finding without a type is ``unexplained``.
    """
    old_verdict = "IF(severity IS NULL, 'clean', coalesce(leakage_type, 'unexplained'))"
    legacy_results = audit_commission(sales, rules, policy).selectExpr(
        *sales.columns, f"{old_verdict} AS old_verdict", "leakage_amount AS old_amount"
    )
    combined_results = commission.audit_commission(
        legacy_results, rules, run_at, policy
    )
    aggregations = columns(
        sales="count(*)",
        old_amount=sum_amounts("old_amount"),
        new_amount=sum_amounts("leakage_amount"),
    )
    new_verdict = columns(new_verdict="coalesce(leakage_type, 'clean')")
    return combined_results.groupBy("old_verdict", *new_verdict).agg(*aggregations)


def discount_findings(
    uses: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return discount findings, checking validity dates against ``run_at``, not the time of use.

    Inactive codes are treated as unknown, codes without a usage limit as exhausted, and codes
    without an end date as expired.
    """
    active_rules = assign(
        rules.filter("is_active"),
        **_coalesce_exprs("0", "minimum_purchase", "max_uses", "current_uses"),
        **_coalesce_exprs(timestamp_literal(_EPOCH), "valid_from", "valid_until"),
    )
    amount_exprs = _coalesce_exprs(
        "0", "gross_amount", "commission_amount", "net_to_seller"
    )
    uses_at_run_time = assign(uses, used_at=timestamp_literal(run_at), **amount_exprs)
    return discounts.discount_findings(uses_at_run_time, active_rules, policy)


def _coalesce_exprs(default: str, *names: str) -> dict[str, str]:
    return {name: f"coalesce({name}, {default})" for name in names}
