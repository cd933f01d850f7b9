"""Store maintenance queries: setup, rule updates, health checks and data retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import as_money
from tillwatch.functions.times import DateRange
from tillwatch.jobs import maintenance, rules
from tillwatch.jobs.setup import set_up_store
from tillwatch.operators.findings import find_duplicates
from tillwatch.plans import SNAPSHOT_AT
from tillwatch.reports import integrity, lookups
from tillwatch.sources.folders import read_table, read_tables, create_scratch_store
from tillwatch.tables import (
    ALL_FINDINGS,
    CORE_TABLES,
    DISCOUNT_RULES,
    FINDINGS,
    PRICING_RULES,
    SALES,
    SUMMARIES,
)


def store_setup_job(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Load ``data_dir`` into a new store and return the loaded and rejected row counts."""
    return set_up_store(spark, data_dir, create_scratch_store(spark, data_dir), run_at)


def upsert_pricing_rules(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Merge pending updates into the pricing rules and return the result."""
    store_dir = create_scratch_store(spark, data_dir, PRICING_RULES)
    merged = rules.merge_pricing_edits(spark, data_dir, store_dir, run_at)
    return merged.drop("id", "last_update_id")


def upsert_discount_rules(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Merge pending updates into the discount rules and return the result."""
    store_dir = create_scratch_store(spark, data_dir, DISCOUNT_RULES)
    merged = rules.merge_discount_edits(spark, data_dir, store_dir, run_at)
    return merged.drop("id", "last_update_id")


def reset_discount_usage(
    spark: SparkSession, data_dir: str, code_patterns: Sequence[str] = ("TEST%",)
) -> DataFrame:
    """Reset usage for matching codes and return every rule's previous and current count."""
    store_dir = create_scratch_store(spark, data_dir, DISCOUNT_RULES)
    updated_rules = rules.reset_discount_usage(spark, store_dir, code_patterns)
    return updated_rules.selectExpr(
        "code", "previous_uses", "current_uses", "was_reset"
    )


def health_check_job(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return table row counts, backlog sizes and integrity violation counts by type."""
    return maintenance.check_health(
        spark, create_scratch_store(spark, data_dir, *CORE_TABLES), run_at
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each core table, avoiding the joins of a full health check."""
    names = [table.name for table in CORE_TABLES]
    tables = read_tables(spark, data_dir, *CORE_TABLES)
    return lookups.get_row_counts(dict(zip(names, tables)), "table_name")


def purge_test_data_job(
    spark: SparkSession,
    data_dir: str,
    id_patterns: Sequence[str] = ("test_%", "sample_%"),
) -> DataFrame:
    """Purge test and sample sales and their findings, and return the deleted records."""
    store_dir = create_scratch_store(spark, data_dir, SALES, FINDINGS)
    return maintenance.purge_sales(spark, store_dir, id_patterns)


def retention_archive_job(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = SNAPSHOT_AT,
    retention_days: int = maintenance.RETENTION_DAYS,
) -> DataFrame:
    """Archive and return the summaries and closed findings older than the retention period."""
    store_dir = create_scratch_store(spark, data_dir, FINDINGS, SUMMARIES)
    return maintenance.archive_old_records(spark, store_dir, run_at, retention_days)


def leakage_mark_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair incorrect leakage flags and amounts on processed sales; return old and new values."""
    repaired = maintenance.repair_marks(
        spark, create_scratch_store(spark, data_dir, SALES, FINDINGS)
    )
    return repaired.selectExpr(
        "id",
        "previous_has_leakage",
        f"{as_money('previous_leakage_amount')} AS previous_leakage_amount",
        "has_leakage",
        "leakage_amount",
    )


def orphaned_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that reference a sale that no longer exists."""
    return integrity.orphaned_findings(*read_tables(spark, data_dir, FINDINGS, SALES))


def flagged_without_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are flagged for leakage but have no findings."""
    return integrity.flagged_without_findings(
        *read_tables(spark, data_dir, SALES, ALL_FINDINGS)
    )


def inactive_rules_in_use(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_AT, days: int = 7
) -> DataFrame:
    """Return inactive pricing rules that had sales in the last ``days`` days."""
    sales = read_table(
        spark, data_dir, SALES, DateRange.since(run_at - timedelta(days=days))
    )
    pricing_rules = read_table(spark, data_dir, PRICING_RULES)
    return integrity.inactive_rules_in_use(pricing_rules, sales, run_at, days)


def duplicate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate findings for the same sale and type, which must not be recovered."""
    return find_duplicates(read_table(spark, data_dir, FINDINGS))


def active_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active pricing rules and discount codes."""
    return lookups.get_active_rules(
        *read_tables(spark, data_dir, PRICING_RULES, DISCOUNT_RULES)
    )


def records_by_id_pattern(
    spark: SparkSession, data_dir: str, id_patterns: Sequence[str] = ("sample_%",)
) -> DataFrame:
    """Return sales and findings whose transaction id matches any of ``id_patterns``."""
    return lookups.find_records_by_id_pattern(
        *read_tables(spark, data_dir, SALES, FINDINGS), id_patterns
    )


def dataset_overview(
    spark: SparkSession, data_dir: str, id_patterns: Sequence[str] = ("sample_%",)
) -> DataFrame:
    """Return one row counting active rules, active codes and sample records to verify a load."""
    tables = read_tables(
        spark, data_dir, PRICING_RULES, DISCOUNT_RULES, SALES, FINDINGS
    )
    return lookups.build_dataset_overview(*tables, id_patterns)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest findings, sales and summaries."""
    return lookups.get_latest_records(
        *read_tables(spark, data_dir, FINDINGS, SALES, SUMMARIES)
    )
