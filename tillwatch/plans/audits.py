"""Queries that run the commission and discount audits together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import audits
from tillwatch.jobs.corrections import replace_resent_sales
from tillwatch.jobs.end_to_end import audit_end_to_end
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.reports import integrity
from tillwatch.sources.folders import read_tables, create_scratch_store
from tillwatch.tables import (
    ALL_FINDINGS,
    DISCOUNT_RULES,
    FINDINGS,
    PRICING_RULES,
    SALES,
    RECOVERY_TEAM,
)

_AUDIT_TABLES = (SALES, FINDINGS, PRICING_RULES, DISCOUNT_RULES)


def backlog_audit_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Audit the full backlog and return each pending sale with its audit results."""
    return audits.audit_backlog(
        spark, create_scratch_store(spark, data_dir, *_AUDIT_TABLES), run_at, policy
    )


def append_new_findings(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Append and return the findings for pending sales, skipping those already stored."""
    store_dir = create_scratch_store(spark, data_dir, *_AUDIT_TABLES)
    return audits.record_backlog_findings(spark, store_dir, run_at, policy).selectExpr(
        "transaction_id",
        "leakage_type",
        "severity",
        "leakage_amount",
        "expected_amount",
        "actual_amount",
        "status",
        "created_at",
    )


def combined_validation_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run both validators and return the sales processed by either, with their total leakage."""
    store_dir = create_scratch_store(spark, data_dir, *_AUDIT_TABLES)
    return audits.validate_both(spark, data_dir, store_dir, run_at, policy)


def resent_sales_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace, re-audit and return sales that were resent with changed values."""
    store_dir = create_scratch_store(spark, data_dir, *_AUDIT_TABLES)
    return replace_resent_sales(spark, data_dir, store_dir, run_at, policy).selectExpr(
        "id",
        "previous_gross_amount",
        "gross_amount",
        "commission_amount",
        "net_to_seller",
        "created_at",
        "finding_count",
        "has_leakage",
        "leakage_amount",
        "removed_findings",
        "alerts",
    )


def end_to_end_audit_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full pipeline on raw payloads, starting from an empty store, and return findings."""
    store_dir = create_scratch_store(
        spark, data_dir, PRICING_RULES, DISCOUNT_RULES, RECOVERY_TEAM
    )
    return audit_end_to_end(spark, data_dir, store_dir, run_at, policy)


def reaudit_drift(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Re-audit processed sales under current rules and return differences from stored findings."""
    tables = read_tables(
        spark, data_dir, SALES, ALL_FINDINGS, PRICING_RULES, DISCOUNT_RULES
    )
    return integrity.reaudit_drift(*tables, run_at, policy)
