"""Commission audit: compare the commission collected on each sale with its pricing rule.

A sale gets at most one commission finding, from the first matching check. The audit is a single
join to the rules plus a projection, so it runs unchanged on streaming DataFrames.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import (
    assign,
    prevent_inlining,
    is_in,
    named_struct,
)
from tillwatch.functions.json_text import json_object
from tillwatch.functions.money import (
    RATE_TYPE,
    as_money,
    format_dollars,
    percent_of,
    percentage,
    short_number,
)
from tillwatch.functions.text import render_template
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.checks import apply_first_matching_check
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy, LeakageCheck
from tillwatch.tables import PRICING_RULES

RULE_KEY = list(PRICING_RULES.key)
IS_PENDING = "processed_at IS NULL"
IS_UNPAID_TRIAL = "is_free_trial AND gross_amount = 0"

LOST_COMMISSION = {
    "amount": "commission_gap",
    "expected": "expected_commission",
    "actual": "commission_amount",
}


def pending(sales: DataFrame) -> DataFrame:
    """Return the sales that have not been audited yet."""
    return sales.filter(IS_PENDING)


def match_pricing_rule(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each sale to its active pricing rule. ``expected_rate`` is null if unmatched."""
    active_rules = rules.filter("is_active").selectExpr(
        *RULE_KEY, "base_take_rate AS expected_rate", "minimum_price", "maximum_price"
    )
    return sales.drop("expected_rate").join(active_rules, RULE_KEY, "left")


def match_flat_rate(
    sales: DataFrame, rate: Decimal | str, only_if: str = "true"
) -> DataFrame:
    """Like ``match_pricing_rule``, but with a constant rate or rate column and no price limits."""
    return assign(
        sales,
        expected_rate=f"IF({only_if}, CAST({rate} AS {RATE_TYPE}), NULL)",
        minimum_price=as_money("NULL"),
        maximum_price=as_money("NULL"),
    )


def commission_gap(matched: DataFrame) -> DataFrame:
    """Add ``commission_base``, ``expected_commission`` and the unrounded ``commission_gap``.

    With a discount code, commission is due only on what the buyer paid. The discount itself is
    validated by the discount audit.
    """
    amount_paid = "least(gross_amount, net_to_seller + commission_amount)"
    with_base = assign(
        matched,
        commission_base=f"IF(discount_code IS NULL, gross_amount, {amount_paid})",
    )
    commission_due = percent_of("expected_rate", "commission_base")
    return assign(
        with_base,
        expected_commission=as_money(commission_due),
        commission_gap=f"{commission_due} - commission_amount",
    )


def missing_commission(policy: AuditPolicy) -> LeakageCheck:
    """Build the check for sales where commission was due but none was collected."""
    return LeakageCheck(
        "missing_commission",
        condition=f"commission_amount = 0 AND commission_gap > {policy.tolerance}BD",
        severity="critical",
        description="Nothing was kept of a ${gross_amount} sale; ${expected_commission} was due.",
        **LOST_COMMISSION,
    )


def wrong_rate(policy: AuditPolicy) -> LeakageCheck:
    """Build the check for a commission shortfall where the stated rate is below the rule's."""
    return LeakageCheck(
        "wrong_rate",
        condition=(
            "commission_amount != 0 AND commission_rate < expected_rate"
            f" AND commission_gap > {policy.tolerance}BD"
        ),
        severity="medium",
        high_above=policy.high_commission_loss,
        description=(
            "The sale was charged {commission_rate}% where the rule asks for {expected_rate}%:"
            " ${commission_amount} was kept of the ${expected_commission} due."
        ),
        **LOST_COMMISSION,
    )


def miscalculated_commission_check(policy: AuditPolicy) -> LeakageCheck:
    """Build the check for a commission shortfall where the stated rate is sufficient or null."""
    return LeakageCheck(
        "wrong_rate",
        condition=(
            "commission_amount != 0 AND coalesce(commission_rate >= expected_rate, true)"
            f" AND commission_gap > {policy.tolerance}BD"
        ),
        severity="medium",
        high_above=policy.high_commission_loss,
        description=(
            "The stated rate is {coalesce(concat(commission_rate, '%'), 'missing')}, but the"
            " ${commission_amount} kept is {round(100 * commission_amount / commission_base, 2)}%"
            " where the rule asks for {expected_rate}%, or ${expected_commission}."
        ),
        **LOST_COMMISSION,
    )


def unpaid_free_trial_check() -> LeakageCheck:
    """Build the check for free trials that generated no revenue."""
    return LeakageCheck(
        "free_trial_unpaid",
        condition=IS_UNPAID_TRIAL,
        severity="medium",
        description="A free trial in {category} was given to {buyer_id} and earned nothing.",
        actual="0",
    )


def underpriced() -> LeakageCheck:
    """Build the check for sales priced below the rule's minimum."""
    return LeakageCheck(
        "underpriced",
        condition="gross_amount < minimum_price",
        severity="medium",
        description="Sold for ${gross_amount} where {category} starts at ${minimum_price}.",
        expected="minimum_price",
        actual="gross_amount",
    )


def commission_checks(policy: AuditPolicy) -> list[LeakageCheck]:
    """Return all commission checks in evaluation order, with custom checks last."""
    return [
        missing_commission(policy),
        wrong_rate(policy),
        miscalculated_commission_check(policy),
        unpaid_free_trial_check(),
        underpriced(),
        *policy.custom_checks,
    ]


def is_in_grace_period(policy: AuditPolicy, run_at: datetime) -> str:
    """Return a SQL predicate matching unpaid trials that are still within the audit grace period."""
    if not policy.trial_grace_days:
        return "false"
    within_grace_days = (
        f"datediff({timestamp_literal(run_at)}, created_at) < {policy.trial_grace_days}"
    )
    return f"coalesce({IS_UNPAID_TRIAL} AND {within_grace_days}, false)"


def is_audited(policy: AuditPolicy, run_at: datetime) -> str:
    """Return a SQL predicate excluding sales with no rule, exempt sellers and grace-period trials."""
    is_exempt = is_in("seller_id", policy.exempt_sellers)
    return f"expected_rate IS NOT NULL AND NOT {is_exempt} AND NOT {is_in_grace_period(policy, run_at)}"


def classify_sales(
    matched: DataFrame, run_at: datetime, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the finding columns to each matched sale, or nulls if it passes or is not audited."""
    checks = commission_checks(policy)
    audit_condition = is_audited(policy, run_at)
    classified = apply_first_matching_check(
        commission_gap(matched), checks, only_if=audit_condition
    )
    return assign(
        classified, transaction_id="id", leakage_amount=as_money("leakage_amount")
    )


def audit_commission(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return every sale with its pricing rule columns and its finding, if any."""
    return classify_sales(match_pricing_rule(sales, rules), run_at, policy)


def commission_findings(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return only the sales that have a commission finding, with the finding columns."""
    return audit_commission(sales, rules, run_at, policy).filter(
        "leakage_type IS NOT NULL"
    )


def with_evidence(findings: DataFrame) -> DataFrame:
    """Add three formatted calculation columns and each finding's supporting evidence as JSON."""
    calculation = prevent_inlining(
        calc_expected=_format_calculation("expected_rate", "expected_commission"),
        calc_actual=_format_calculation("commission_rate", "commission_amount"),
        calc_difference=format_dollars("leakage_amount"),
    )
    evidence = json_object(
        transaction=named_struct(
            id="id",
            seller_id="seller_id",
            category="category",
            gross_amount="gross_amount",
            actual_commission="commission_amount",
            actual_rate="commission_rate",
        ),
        rules="struct(category, expected_rate, minimum_price, maximum_price)",
        calculation=named_struct(
            expected="calc_expected", actual="calc_actual", difference="calc_difference"
        ),
    )
    return assign(findings.selectExpr("*", calculation), evidence=evidence)


def find_miscalculated_commissions(
    sales: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return sales whose shortfall suggests an upstream calculation error, not a wrong rate."""
    gaps = commission_gap(match_pricing_rule(sales, rules))
    findings = apply_first_matching_check(
        gaps, [miscalculated_commission_check(policy)]
    ).filter("leakage_type IS NOT NULL")
    return findings.selectExpr(
        "id AS transaction_id",
        "seller_id",
        "commission_rate AS stated_rate",
        "expected_rate",
        f"{percentage('commission_amount', 'commission_base', places=2)} AS effective_rate",
        f"{as_money('leakage_amount')} AS leakage_amount",
        "severity",
    )


def _format_calculation(rate_col: str, result_col: str) -> str:
    return render_template(
        "{base} × {rate}% = {result}",
        base=short_number("commission_base"),
        rate=short_number(rate_col),
        result=format_dollars(result_col),
    )
