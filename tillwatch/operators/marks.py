"""Combine the commission and discount audits and update each sale's audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import assign, columns
from tillwatch.functions.money import as_money, as_total, sum_amounts
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators import commission, discounts
from tillwatch.operators.checks import FINDING_COLUMNS
from tillwatch.operators.findings import deduplicate_findings
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy


def collect_all_findings(
    sales: DataFrame,
    pricing_rules: DataFrame,
    discount_rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Union the findings of both audits, with evidence and the sale timestamp as ``sold_at``."""
    output_cols = (*FINDING_COLUMNS, "created_at AS sold_at")
    commission_findings = commission.commission_findings(
        sales, pricing_rules, run_at, policy
    )
    discount_findings = discounts.discount_findings(
        discounts.get_code_uses(sales, run_at), discount_rules, policy
    )
    return (
        commission.with_evidence(commission_findings)
        .selectExpr(*output_cols)
        .unionByName(discount_findings.selectExpr(*output_cols))
    )


def mark_commission(
    commission_results: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Set each sale's audit columns from the commission audit result alone."""
    return assign(
        commission_results,
        has_leakage="leakage_type IS NOT NULL",
        leakage_amount=as_money("coalesce(leakage_amount, 0)"),
        processed_at=_processed_at_sql(run_at, policy),
    )


def mark_sales(
    sales: DataFrame,
    pricing_rules: DataFrame,
    discount_rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run both audits and set each sale's audit columns and ``finding_count``.

    Any finding sets ``has_leakage``, even one without a loss. The columns are computed on the
    sale's own row, which avoids aggregating findings and joining them back. The many sales
    without a discount code skip the join to the discount rules.
    """
    commission_results = commission.audit_commission(
        sales, pricing_rules, run_at, policy
    )
    discount_results = discounts.evaluate_discounts(
        discounts.get_code_uses(commission_results, run_at), discount_rules, policy
    )
    audited = discount_results.unionByName(
        commission_results.filter("discount_code IS NULL"), allowMissingColumns=True
    )
    count_sql = "IF(leakage_type IS NULL, 0L, 1L) + coalesce(issue_count, 0)"
    return assign(
        audited,
        finding_count=count_sql,
        has_leakage=f"{count_sql} > 0",
        leakage_amount=as_total(
            "coalesce(leakage_amount, 0) + coalesce(issue_amount, 0)"
        ),
        processed_at=_processed_at_sql(run_at, policy),
    )


def repaired_marks(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Return corrected rows for processed sales whose leakage columns do not match their findings.

    The old values are kept as ``previous_has_leakage`` and ``previous_leakage_amount``.
    """
    recomputed = assign(
        sales.filter("processed_at IS NOT NULL").join(
            aggregate_findings_per_sale(findings), "id", "left"
        ),
        previous_has_leakage="has_leakage",
        previous_leakage_amount="leakage_amount",
        has_leakage="found_amount IS NOT NULL",
        leakage_amount=as_total("coalesce(found_amount, 0)"),
    )
    is_unchanged = "has_leakage <=> previous_has_leakage AND leakage_amount <=> previous_leakage_amount"
    return recomputed.filter(f"NOT ({is_unchanged})").drop(
        "found_amount", "finding_count"
    )


def mark_sales_from_findings(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Set each sale's leakage columns and ``finding_count`` from the findings of both audits.

    Flags are never cleared: a flagged sale with no findings keeps its flag and amount.
    """
    matched_findings = findings.join(
        sales.selectExpr("id AS transaction_id"), "transaction_id", "left_semi"
    )
    return assign(
        sales.join(aggregate_findings_per_sale(matched_findings), "id", "left"),
        finding_count="coalesce(finding_count, 0)",
        has_leakage="found_amount IS NOT NULL OR has_leakage IS TRUE",
        leakage_amount=as_total(
            "coalesce(found_amount, IF(has_leakage, leakage_amount, NULL), 0)"
        ),
    ).drop("found_amount")


def aggregate_findings_per_sale(findings: DataFrame) -> DataFrame:
    """Deduplicate findings and compute ``finding_count`` and ``found_amount`` per sale ``id``."""
    aggregations = columns(
        finding_count="count(*)", found_amount=sum_amounts("leakage_amount")
    )
    deduplicated = deduplicate_findings(findings, "leakage_amount")
    return deduplicated.groupBy(*columns(id="transaction_id")).agg(*aggregations)


def _processed_at_sql(run_at: datetime, policy: AuditPolicy) -> str:
    """Build the SQL expression for ``processed_at``.

    Trials in their grace period stay pending (null), so a later backlog audit picks them up.
    """
    return f"IF({commission.is_in_grace_period(policy, run_at)}, NULL, {timestamp_literal(run_at)})"
