"""Discount audit: validate each use of a discount code against its rule.

The audit operates on *uses*: rows with a ``transaction_id``, a ``discount_code``, the sale's gross,
commission and net amounts, and a ``used_at`` timestamp. The checks are independent, so one use can
produce several findings. A check produces no finding if an amount or bound it needs is null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, named_struct
from tillwatch.functions.json_text import json_object
from tillwatch.functions.money import as_money, percent_of
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.checks import (
    explode_matching_checks,
    summarize_matching_checks,
)
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy, LeakageCheck

# Sales do not record the discount, so derive it as the price less the payout and commission.
DISCOUNT_GIVEN = "gross_amount - net_to_seller - commission_amount"

INVALID_CODE = LeakageCheck(
    "invalid_code",
    condition="NOT code_is_active AND NOT out_of_date",
    severity="high",
    description="Code {discount_code} is {IF(discount_type IS NULL, 'unknown', 'switched off')}.",
)

EXPIRED_CODE = LeakageCheck(
    "expired_code",
    condition="out_of_date",
    severity="high",
    description=(
        "Code {discount_code} was used at {used_at},"
        " {IF(used_at < valid_from, 'before its start', 'after its end')}"
        " at {IF(used_at < valid_from, valid_from, valid_until)}."
    ),
)

EXCEEDED_USES = LeakageCheck(
    "exceeded_uses",
    condition="code_is_active AND current_uses >= max_uses",
    severity="medium",
    description="Code {discount_code} allows {max_uses} uses and already had {current_uses}.",
)

BELOW_MINIMUM = LeakageCheck(
    "below_minimum",
    condition="code_is_active AND gross_amount < minimum_purchase",
    severity="medium",
    description="Code {discount_code} needs a sale of ${minimum_purchase}, not ${gross_amount}.",
)


def incorrect_amount_check(policy: AuditPolicy) -> LeakageCheck:
    """Build the check for an incorrect discount amount. Only an excess counts as a loss."""
    return LeakageCheck(
        "incorrect_discount_amount",
        condition=f"code_is_active AND abs(discount_given - discount_due) > {policy.tolerance}BD",
        severity="medium",
        high_above=policy.high_discount_loss,
        amount="greatest(discount_given - discount_due, 0)",
        description=(
            "Code {discount_code} is worth ${round(discount_due, 2)} on this sale,"
            " but ${discount_given} was taken off."
        ),
    )


def discount_checks(policy: AuditPolicy) -> list[LeakageCheck]:
    """Return all discount checks, in the order they are listed in ``issues``."""
    return [
        INVALID_CODE,
        EXPIRED_CODE,
        EXCEEDED_USES,
        BELOW_MINIMUM,
        incorrect_amount_check(policy),
    ]


def get_code_uses(sales: DataFrame, run_at: datetime) -> DataFrame:
    """Convert sales with a discount code to uses. A null timestamp falls back to ``run_at``."""
    return assign(
        sales.filter("discount_code IS NOT NULL"),
        transaction_id="id",
        used_at=f"coalesce(created_at, {timestamp_literal(run_at)})",
    )


def match_discount_rule(uses: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each use to its rule (nulls for unknown codes) and add the discounts given and due.

    There is no broadcast hint because the rules table grows with the business. When it is too large
    to broadcast, AQE splits the skewed partitions of popular codes.
    """
    rule_terms = rules.selectExpr(
        "code AS discount_code",
        "discount_type",
        "discount_value",
        "minimum_purchase",
        "max_uses",
        "current_uses",
        "valid_from",
        "valid_until",
        "is_active AS code_is_active",
    )
    percentage_discount = percent_of("discount_value", "gross_amount")
    return assign(
        uses.join(rule_terms, "discount_code", "left"),
        code_is_active="coalesce(code_is_active, false)",
        out_of_date="coalesce(used_at < valid_from OR used_at > valid_until, false)",
        discount_given=DISCOUNT_GIVEN,
        discount_due=f"IF(discount_type = 'percentage', {percentage_discount}, discount_value)",
    )


def evaluate_discounts(
    uses: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every use with its ``issues``, ``issue_count`` and ``issue_amount``."""
    return summarize_matching_checks(
        match_discount_rule(uses, rules), discount_checks(policy)
    )


def discount_findings(
    uses: DataFrame, rules: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one finding per issue for each use."""
    return build_discount_findings(match_discount_rule(uses, rules), policy)


def build_discount_findings(
    matched: DataFrame, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build findings from uses joined to their rules, with the code and issue as evidence."""
    issue = named_struct(
        type="leakage_type",
        severity="severity",
        description="description",
        leakage_amount="leakage_amount",
    )
    return assign(
        explode_matching_checks(matched, discount_checks(policy)),
        expected_amount=as_money("0"),
        actual_amount=as_money("0"),
        evidence=json_object(discount_code="discount_code", issue=issue),
    )
