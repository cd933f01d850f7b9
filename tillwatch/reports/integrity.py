"""Referential integrity and consistency checks across a store's tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import case_when, columns, is_in
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.commission import IS_PENDING, RULE_KEY
from tillwatch.operators.findings import LOSS_KEY, deduplicate_findings
from tillwatch.operators.marks import collect_all_findings
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.vocabulary import COMMISSION_TYPES, DISCOUNT_TYPES

RECENT_DAYS = 7


def orphaned_findings(findings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return findings that have no matching sale."""
    orphans = findings.join(
        sales.selectExpr("id AS transaction_id"), "transaction_id", "left_anti"
    )
    return orphans.selectExpr(
        "id AS finding_id", "transaction_id", "leakage_type", "created_at"
    )


def flagged_without_findings(sales: DataFrame, findings: DataFrame) -> DataFrame:
    """Return sales that are flagged for leakage but have no matching finding."""
    ids_with_findings = findings.selectExpr("transaction_id AS id").distinct()
    return (
        sales.filter("has_leakage")
        .join(ids_with_findings, "id", "left_anti")
        .selectExpr(
            "id", "category", "gross_amount", "leakage_amount", "0L AS finding_count"
        )
    )


def inactive_rules_in_use(
    rules: DataFrame,
    sales: DataFrame,
    run_at: datetime,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return inactive pricing rules that have sales within the lookback window."""
    recent_counts = (
        sales.filter(
            f"created_at >= {timestamp_literal(run_at - timedelta(days=lookback_days))}"
        )
        .groupBy(*RULE_KEY)
        .agg(*columns(recent_transactions="count(*)"))
    )
    return recent_counts.join(
        rules.filter("NOT is_active").select(*RULE_KEY), RULE_KEY, "left_semi"
    )


def compute_sale_counts(
    sales: DataFrame,
    rules: DataFrame,
    run_at: datetime,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return one row counting all sales, pending sales and ``inactive_rules_in_use`` in one scan."""
    is_recent = (
        f"created_at >= {timestamp_literal(run_at - timedelta(days=lookback_days))}"
    )
    product_counts = sales.groupBy(*RULE_KEY).agg(
        *columns(
            sold="count(*)",
            pending=f"count_if({IS_PENDING})",
            recent=f"bool_or({is_recent})",
        )
    )
    inactive_rules = (
        rules.filter("NOT is_active")
        .selectExpr(*RULE_KEY, "true AS inactive")
        .distinct()
    )
    return product_counts.join(inactive_rules, RULE_KEY, "left").agg(
        *columns(
            stored_transactions="coalesce(sum(sold), 0)",
            pending_transactions="coalesce(sum(pending), 0)",
            inactive_rules_in_use="count_if(inactive AND recent)",
        )
    )


def compute_finding_counts(
    sales: DataFrame, findings: DataFrame, all_findings: DataFrame
) -> DataFrame:
    """Return one row counting total, detected and orphaned findings, and ``flagged_without_findings``.

    ``all_findings`` includes archived findings, which still account for a sale's leakage flag. The
    tables are unioned and aggregated together, so a sale with many findings is partially aggregated
    before the shuffle.
    """
    sources = [
        sales.selectExpr("id", "true AS stored", "has_leakage"),
        findings.selectExpr("transaction_id AS id", "true AS live", "status"),
        all_findings.selectExpr("transaction_id AS id", "true AS found"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    counts_by_sale = combined.groupBy("id").agg(
        *columns(
            stored="count(stored)",
            flagged="count_if(has_leakage)",
            live="count(live)",
            detected="count_if(status = 'detected')",
            found="count(found)",
        )
    )
    return counts_by_sale.agg(
        *columns(
            leakage_findings="coalesce(sum(live), 0)",
            detected_findings="coalesce(sum(detected), 0)",
            orphaned_findings="coalesce(sum(live) FILTER (WHERE stored = 0), 0)",
            flagged_without_findings="coalesce(sum(flagged) FILTER (WHERE found = 0), 0)",
        )
    )


def reaudit_drift(
    sales: DataFrame,
    findings: DataFrame,
    pricing_rules: DataFrame,
    discount_rules: DataFrame,
    run_at: datetime,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Re-audit processed sales under the current rules and return differences from stored findings.

    Stored findings of a type that no check produces, such as manual entries, are excluded.
    """
    processed_sales = sales.filter("processed_at IS NOT NULL")
    current = collect_all_findings(
        processed_sales, pricing_rules, discount_rules, run_at, policy
    ).selectExpr(*LOSS_KEY, "leakage_amount AS current_amount")
    custom_types = [check.leakage_type for check in policy.custom_checks]
    is_audited_type = is_in(
        "leakage_type", [*COMMISSION_TYPES, *DISCOUNT_TYPES, *custom_types]
    )
    stored = (
        deduplicate_findings(findings.filter(is_audited_type), "leakage_amount")
        .join(
            processed_sales.selectExpr("id AS transaction_id"),
            "transaction_id",
            "left_semi",
        )
        .selectExpr(*LOSS_KEY, "leakage_amount AS stored_amount")
    )
    drift = case_when(
        [
            ("stored_amount IS NULL", "'missed'"),
            ("current_amount IS NULL", "'no_longer_found'"),
        ],
        otherwise="'amount_changed'",
    )
    return (
        current.join(stored, LOSS_KEY, "full")
        .filter("NOT stored_amount <=> current_amount")
        .selectExpr(*LOSS_KEY, f"{drift} AS drift", "stored_amount", "current_amount")
    )
