"""Queries for the commission audit, its variants and what-if analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.expressions import is_in
from tillwatch.jobs import audits
from tillwatch.operators import commission, legacy
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy, LeakageCheck
from tillwatch.reports import pricing
from tillwatch.reports.sales import find_trial_conversions
from tillwatch.sources.folders import read_table, read_tables, create_scratch_store
from tillwatch.tables import (
    ALL_FINDINGS,
    FINDINGS,
    PRICING_RULE_UPDATES,
    PRICING_RULES,
    RATE_HISTORY,
    SALES,
    VALIDATION_REQUESTS,
)
from tillwatch.vocabulary import COMMISSION_TYPES

IN_HOUSE_SELLERS = ("slr_sandbox", "slr_showroom")

EXAMPLE_CHECKS = (
    LeakageCheck(
        "overpriced",
        condition="gross_amount > maximum_price",
        severity="high",
        description="Sold for ${gross_amount} where {category} ends at ${maximum_price}.",
    ),
    LeakageCheck(
        "overpaid_seller",
        condition="commission_amount + net_to_seller > gross_amount",
        severity="low",
        amount="commission_amount + net_to_seller - gross_amount",
        description="${commission_amount + net_to_seller} was shared out of ${gross_amount}.",
    ),
)

_VERDICT_COLUMNS = ("leakage_type", "severity", "leakage_amount")
_AMOUNT_COLUMNS = ("expected_amount", "actual_amount")


def commission_findings(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect missing commission, wrong rates, unpaid trials and underpricing in pending sales."""
    findings = _pending_findings(spark, data_dir, run_at, policy)
    return findings.selectExpr(
        "transaction_id", *_VERDICT_COLUMNS, *_AMOUNT_COLUMNS, "description"
    )


def commission_evidence(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the evidence and calculation details for each commission finding on a pending sale."""
    return commission.with_evidence(
        _pending_findings(spark, data_dir, run_at, policy)
    ).selectExpr(
        "transaction_id",
        "leakage_type",
        "calc_expected",
        "calc_actual",
        "calc_difference",
        "evidence",
    )


def commission_loss_by_category(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize commission losses on pending sales by category and leakage type."""
    return pricing.summarize_loss_by_category(
        _pending_findings(spark, data_dir, run_at, policy)
    )


def exempt_seller_audit(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    exempt_sellers: Sequence[str] = IN_HOUSE_SELLERS,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Audit commission on pending sales with exemptions and a tolerance to cut false positives."""
    policy = AuditPolicy(tolerance=tolerance, exempt_sellers=tuple(exempt_sellers))
    findings = _pending_findings(spark, data_dir, run_at, policy)
    return findings.selectExpr("transaction_id", "seller_id", *_VERDICT_COLUMNS)


def custom_rule_findings(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    checks: Sequence[LeakageCheck] = EXAMPLE_CHECKS,
) -> DataFrame:
    """Audit commission on pending sales, applying custom checks after the built-in ones."""
    findings = _pending_findings(
        spark, data_dir, run_at, AuditPolicy(custom_checks=tuple(checks))
    )
    is_custom_expr = f"NOT {is_in('leakage_type', COMMISSION_TYPES)} AS is_custom"
    return findings.selectExpr("transaction_id", *_VERDICT_COLUMNS, is_custom_expr)


def commission_findings_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission findings for pending sales using the legacy logic."""
    sales, rules = read_tables(spark, data_dir, SALES, PRICING_RULES)
    findings = legacy.commission_findings(commission.pending(sales), rules)
    return findings.selectExpr(
        "transaction_id", "rule_id", *_VERDICT_COLUMNS, *_AMOUNT_COLUMNS
    )


def commission_logic_differences(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compare legacy and current audit results across all sales."""
    return legacy.compare_with_current_audit(
        *read_tables(spark, data_dir, SALES, PRICING_RULES), run_at
    )


def miscalculated_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending sales with a commission shortfall not explained by a low stated rate."""
    sales, rules = read_tables(spark, data_dir, SALES, PRICING_RULES)
    return commission.find_miscalculated_commissions(commission.pending(sales), rules)


def commission_validation_job(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the commission audit result for each sale with a pending validation request."""
    store_dir = create_scratch_store(
        spark, data_dir, VALIDATION_REQUESTS, SALES, PRICING_RULES, FINDINGS
    )
    return audits.validate_commissions(spark, store_dir, run_at)


def rate_history_audit(
    spark: SparkSession, data_dir: str, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Check shortfalls at point-in-time rates to separate missed findings from later rate rises."""
    tables = read_tables(
        spark, data_dir, SALES, PRICING_RULES, RATE_HISTORY, ALL_FINDINGS
    )
    return pricing.compare_historical_shortfalls(*tables, policy)


def commission_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sales whose commission is below the base rate applied to their gross amount."""
    return pricing.find_commission_shortfalls(
        *read_tables(spark, data_dir, SALES, PRICING_RULES)
    )


def pricing_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales volume the commission audit skips because no active rule applies."""
    return pricing.find_rule_coverage_gaps(
        *read_tables(spark, data_dir, SALES, PRICING_RULES)
    )


def tolerance_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count and leakage amount flagged at each of three rounding tolerances."""
    return pricing.compute_tolerance_sensitivity(
        *read_tables(spark, data_dir, SALES, PRICING_RULES)
    )


def pricing_change_impact(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compare findings for all sales before and after merging the pending pricing rule updates."""
    tables = read_tables(spark, data_dir, SALES, PRICING_RULES, PRICING_RULE_UPDATES)
    return pricing.compute_rule_change_impact(*tables, run_at)


def free_trial_conversions(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return each unpaid free trial with its first subsequent payment, if any."""
    return find_trial_conversions(read_table(spark, data_dir, SALES), run_at)


def _pending_findings(
    spark: SparkSession, data_dir: str, run_at: datetime, policy: AuditPolicy
) -> DataFrame:
    sales, rules = read_tables(spark, data_dir, SALES, PRICING_RULES)
    return commission.commission_findings(
        commission.pending(sales), rules, run_at, policy
    )
