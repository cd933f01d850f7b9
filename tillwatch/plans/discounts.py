"""Queries for discount code audits, usage and cost."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import audits
from tillwatch.operators import code_usage, discounts, ingest, legacy
from tillwatch.operators.commission import pending
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.reports import discounts as reports
from tillwatch.sources.folders import read_table, read_tables, create_scratch_store
from tillwatch.tables import (
    ALL_FINDINGS,
    DISCOUNT_REQUESTS,
    DISCOUNT_RULES,
    FINDINGS,
    SALES,
)

_FINDING_COLUMNS = (
    "transaction_id",
    "leakage_type",
    "discount_code",
    "severity",
    "leakage_amount",
)


def discount_findings(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one finding per discount code issue on each pending sale."""
    sales, rules = read_tables(spark, data_dir, SALES, DISCOUNT_RULES)
    code_uses = discounts.get_code_uses(pending(sales), run_at)
    return discounts.discount_findings(code_uses, rules, policy).selectExpr(
        *_FINDING_COLUMNS
    )


def parse_discount_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed discount validation request into a typed row."""
    parsed_df = ingest.parse_discount_requests(
        read_table(spark, data_dir, DISCOUNT_REQUESTS)
    )
    return ingest.get_requested_uses(parsed_df).drop("used_at")


def discount_request_verdicts(
    spark: SparkSession, data_dir: str, policy: AuditPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ordered issues and total leakage for each well-formed discount request."""
    return discounts.evaluate_discounts(
        *_load_requests_and_rules(spark, data_dir), policy
    ).selectExpr(
        "request_id",
        "transaction_id",
        "discount_code",
        "issue_count > 0 AS has_discount_issues",
        "issues",
        "issue_amount AS total_discount_leakage",
        "gross_amount AS transaction_amount",
    )


def discount_issues_as_coded(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the discount request issues detected by the legacy logic."""
    return legacy.discount_findings(
        *_load_requests_and_rules(spark, data_dir), run_at
    ).selectExpr(
        "request_id", "leakage_type", "transaction_id", "severity", "leakage_amount"
    )


def discount_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending discount requests and return the findings inserted into the store."""
    store_dir = create_scratch_store(spark, data_dir, DISCOUNT_RULES, SALES, FINDINGS)
    return audits.validate_discounts(spark, data_dir, store_dir).selectExpr(
        "transaction_id",
        "leakage_type",
        "request_id",
        "discount_code",
        "severity",
        "leakage_amount",
        "status",
        "created_at",
    )


def discount_running_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each known code's uses chronologically and flag those over its usage limit."""
    return code_usage.compute_running_usage(
        *read_tables(spark, data_dir, SALES, DISCOUNT_RULES)
    )


def discount_findings_by_running_usage(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    policy: AuditPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return discount findings for all sales, checking usage limits against prior uses."""
    sales, rules = read_tables(spark, data_dir, SALES, DISCOUNT_RULES)
    findings = code_usage.findings_by_running_usage(sales, rules, run_at, policy)
    return findings.selectExpr(*_FINDING_COLUMNS, "use_number")


def discount_usage_summary(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Summarize each code's usage against its limit and whether it can still be redeemed."""
    return reports.summarize_code_usage(
        read_table(spark, data_dir, DISCOUNT_RULES), run_at
    )


def invalid_discount_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a stored finding for misuse of a known code."""
    return reports.get_code_misuse_findings(
        *read_tables(spark, data_dir, SALES, ALL_FINDINGS)
    )


def discount_cost_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's actual discount total with the amount its rule allows."""
    return reports.summarize_cost_by_code(
        *read_tables(spark, data_dir, SALES, DISCOUNT_RULES)
    )


def discount_abuse_rings(
    spark: SparkSession, data_dir: str, min_shared_sales: int = 2
) -> DataFrame:
    """Find connected components of buyers and sellers linked by repeated discount misuse."""
    return reports.find_abuse_rings(
        *read_tables(spark, data_dir, SALES, ALL_FINDINGS), min_shared_sales
    )


def _load_requests_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests, rules = read_tables(spark, data_dir, DISCOUNT_REQUESTS, DISCOUNT_RULES)
    return ingest.get_requested_uses(ingest.parse_discount_requests(requests)), rules
